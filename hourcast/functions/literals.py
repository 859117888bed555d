"""Render Python values as SQL literals."""

from collections.abc import Iterable


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in_predicate(expression: str, values: Iterable[str | int]) -> str:
    """Build a SQL ``IN`` predicate for ``expression``, or ``false`` if ``values`` is empty."""
    literals = [
        sql_string_literal(value) if isinstance(value, str) else str(value)
        for value in values
    ]
    return f"{expression} IN ({', '.join(literals)})" if literals else "false"
