"""SQL fragments that make ``from_json`` strict and lossless.

By default, ``from_json`` ignores content after the first value, can't distinguish ``20`` from
``"20"`` in a string field, and rewrites ``11.10`` as ``11.1``. To avoid this, the syntax is
validated first, and every scalar is tagged with a pipe before parsing: the string ``"abc"`` becomes
``"|abc"`` and the number ``11.10`` becomes ``"11.10|"``. All fields are declared as strings, and
these helpers recover the text, integer value or JSON type from a tagged value.

The fragments are strings rather than Columns so that they can be nested inside SQL lambdas.
"""

from collections.abc import Collection

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_SCALAR = rf'"({_STRING_BODY})"|(-?\d[\d.eE+-]*+)'
_TAGGED_SCALAR = rf'"([^"|]++)\|"|(")\|({_STRING_BODY}")'
_NO_LIMIT = 2**31 - 1
_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'maxNumLen', '{_NO_LIMIT}', 'maxStringLen', '{_NO_LIMIT}', 'maxNestingDepth', '{_NO_LIMIT}',"
    " 'columnNameOfCorruptRecord', 'error')"
)

# Fast path: valid objects with only string values (nearly all feed lines) need no separate syntax
# check or tagging.
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_STRING_MEMBER = f"{_VALID_STRING}: ?{_VALID_STRING}"
_OBJECT_OF_STRINGS = rf"^\{{{_STRING_MEMBER}(?:, ?{_STRING_MEMBER})*+\}}\z"


def extract_string_fields(text: str, keys: Collection[str]) -> str:
    """Extract ``keys`` into a struct using :func:`as_text`; null unless ``text`` is one object."""
    untagged_schema = ", ".join(f"`{key}` STRING" for key in keys)
    fields_sql = ", ".join(
        f"{as_text(get_field('found', key))} AS `{key}`" for key in keys
    )
    return f"""
        if({text} RLIKE r'{_OBJECT_OF_STRINGS}',
            from_json({text}, '{untagged_schema}'),
            transform({parse(text, object_type(*keys))}, found ->
                if(found IS NULL, NULL, struct({fields_sql})))[0])"""


def extract_field_types(text: str) -> str:
    """List each ``key_name`` with its last ``value_kind``; null unless ``text`` is one object."""
    later_keys = "slice(map_keys(found), place + 2, size(found))"
    deduped_entries = f"filter(map_entries(found), (entry, place) -> NOT array_contains({later_keys}, entry.key))"
    fields_sql = f"{as_text('entry.key')} AS key_name, {json_type_of('entry.value')} AS value_kind"
    return f"""
        if({text} RLIKE r'{_OBJECT_OF_STRINGS}',
            transform(array_distinct(json_object_keys({text})), key ->
                struct(key AS key_name, 'string' AS value_kind)),
            transform({parse(text, "MAP<STRING, STRING>")}, found ->
                transform({deduped_entries}, entry -> struct({fields_sql})))[0])"""


def parse(text: str, value_type: str) -> str:
    """Parse ``text`` into an array containing one tagged value.

    The result is null unless ``text`` is exactly one JSON value of ``value_type``. The text is
    parsed once inside braces and once inside brackets, as trailing content can't be valid in both.
    """
    syntax_check = f"""from_json(concat('{{"value":', {text}, '}}'), 'error STRING', {_STRICT_OPTIONS})"""
    tagged = f"""regexp_replace({text}, r'{_SCALAR}', '"$2|$1"')"""
    value = f"from_json(concat('[', {tagged}, ']'), 'ARRAY<{value_type}>', {_STRICT_OPTIONS})"
    return f"CASE WHEN {syntax_check}.error IS NULL THEN {value} END"


def object_type(*keys: str) -> str:
    """Build the struct type for a tagged object. For duplicate JSON keys, the last value wins."""
    return "STRUCT<" + ", ".join(f"`|{key}`: STRING" for key in keys) + ">"


def get_field(parsed_object: str, key: str) -> str:
    """Return the tagged value for ``key`` from an object parsed with :func:`object_type`."""
    return f"{parsed_object}.`|{key}`"


def as_text(value: str) -> str:
    """Return the content of a tagged string, or the compact JSON text of any other value."""
    return f"""
        CASE
            WHEN startswith({value}, '|') THEN substr({value}, 2)
            WHEN endswith({value}, '|') THEN replace({value}, '|')
            ELSE regexp_replace({value}, r'{_TAGGED_SCALAR}', '$1$2$3')
        END"""


def as_integer(value: str) -> str:
    """Cast a tagged value to BIGINT; null unless it is an integer literal that fits in 64 bits."""
    number = f"try_cast(replace({value}, '|') AS BIGINT)"
    return rf"CASE WHEN {value} RLIKE r'^-?\d+\|' THEN {number} END"


def json_type_of(value: str) -> str:
    """Return the JSON type of a tagged value: string, number, boolean, array, object or null."""
    return f"""
        CASE
            WHEN {value} IS NULL THEN 'null'
            WHEN startswith({value}, '|') THEN 'string'
            WHEN endswith({value}, '|') THEN 'number'
            WHEN startswith({value}, '[') THEN 'array'
            WHEN startswith({value}, '{{') THEN 'object'
            ELSE 'boolean'
        END"""
