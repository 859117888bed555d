"""Parse the JSON array of cloud layers and compute metrics without exploding it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hourcast.functions import strict_json

# A layer forms a ceiling above this cover (percent); a ceiling is low below this height (feet).
CEILING_COVER = 50
LOW_CEILING_FT = 1000

# Convective cloud types: cumulonimbus and towering cumulus.
CONVECTIVE_TYPES = ("CB", "TCU")

# The canonical JSON format, used by nearly all senders.
_UNSIGNED_INT_PATTERN = r"(?:0|[1-9]\d{0,17})"
_CANONICAL_LAYER_PATTERN = rf'\{{"cover":{_UNSIGNED_INT_PATTERN},"baseHeight":{_UNSIGNED_INT_PATTERN},"type":"\w*+"\}}'
_CANONICAL_LIST_PATTERN = (
    rf"^\[(?:{_CANONICAL_LAYER_PATTERN}(?:,{_CANONICAL_LAYER_PATTERN})*+)?\]\z"
)

# Field name -> (JSON key, SQL type, regex for the canonical value, fallback converter).
_FIELDS = {
    "cover": ("cover", "BIGINT", r"(\d+)", strict_json.as_integer),
    "base_height": ("baseHeight", "BIGINT", r"(\d+)", strict_json.as_integer),
    "cloud_type": ("type", "STRING", r'"(\w*)', strict_json.as_text),
}


def parse_layers(column: str, fields: tuple[str, ...] = tuple(_FIELDS)) -> Column:
    """Parse cloud layers into an array of structs with ``fields``, or null if malformed.

    The input must be strictly valid JSON: an array of objects or a single object. A value of the
    wrong type nulls only its own field. Arrays in the canonical format bypass the JSON parser,
    which would otherwise be the largest cost per bulletin.
    """
    return expr(
        f"if({column} RLIKE r'{_CANONICAL_LIST_PATTERN}',"
        f" {_parse_layers_with_regex(column, fields)}, {_parse_layers_with_json(column, fields)})"
    )


def has_invalid_layer(column: str) -> Column:
    """Check whether any layer lacks a cover or base height; null if the input is malformed."""
    layers = _parse_layers_with_json(column, ("cover", "base_height"))
    has_null_field = (
        f"exists({layers}, layer -> layer.cover IS NULL OR layer.base_height IS NULL)"
    )
    return expr(
        f"if({column} RLIKE r'{_CANONICAL_LIST_PATTERN}', false, {has_null_field})"
    )


def _parse_layers_with_regex(column: str, fields: tuple[str, ...]) -> str:
    field_exprs, field_defs = [], []
    for field in fields:
        key, data_type, pattern, _ = _FIELDS[field]
        field_exprs.append(f"""regexp_extract_all({column}, r'"{key}":{pattern}')""")
        field_defs.append(f"{field}: {data_type}")
    return f"CAST(arrays_zip({', '.join(field_exprs)}) AS ARRAY<STRUCT<{', '.join(field_defs)}>>)"


def _parse_layers_with_json(column: str, fields: tuple[str, ...]) -> str:
    keys, field_exprs = [], []
    for field in fields:
        key, _, _, convert = _FIELDS[field]
        keys.append(key)
        field_exprs.append(f"{convert(strict_json.get_field('layer', key))} AS {field}")
    layer_type = strict_json.object_type(*keys)
    array_expr = strict_json.parse(column, f"ARRAY<{layer_type}>")
    single_layer_expr = f"array({strict_json.parse(column, layer_type)})"
    return f"""
        transform(coalesce({array_expr}, {single_layer_expr}), found ->
            CASE WHEN forall(found, layer -> layer IS NOT NULL)
                THEN transform(found, layer -> struct({", ".join(field_exprs)}))
            END)[0]"""


def convective_layers(column: str) -> Column:
    """Extract the convective layers from cloud JSON, with ``base_height`` and ``cloud_type``."""
    layers = parse_layers(column, ("base_height", "cloud_type"))
    return F.filter(layers, lambda layer: layer["cloud_type"].isin(*CONVECTIVE_TYPES))


def max_cover(layers: str) -> Column:
    """Return the maximum cover across all layers."""
    return expr(f"array_max({layers}.cover)")


def ceiling_ft(layers: str) -> Column:
    """Return the lowest non-negative base height among layers covering more than half the sky."""
    forms_ceiling = f"layer.cover > {CEILING_COVER} AND layer.base_height >= 0"
    return expr(f"array_min(filter({layers}, layer -> {forms_ceiling}).base_height)")


def base_height_sum(layers: str) -> Column:
    """Sum the non-null base heights, using a decimal to avoid overflow."""
    return expr(
        f"aggregate({layers}.base_height, CAST(0 AS DECIMAL(38, 0)),"
        " (total, height) -> total + coalesce(height, 0))"
    )


def base_height_count(layers: str) -> Column:
    """Count the non-null base heights."""
    return expr(f"array_size(array_compact({layers}.base_height))")


def is_low_ceiling(ceiling: str) -> Column:
    """Check whether the ceiling is below ``LOW_CEILING_FT``; false if there is no ceiling."""
    return expr(f"coalesce({ceiling} < {LOW_CEILING_FT}, false)")
