"""Parse JSON lines from relay gateways into bulletins and monitor the feed's contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from hourcast.functions import parsing, strict_json
from hourcast.operators.reuse import evaluate_once
from hourcast.plans.bulletins import get_rejected_bulletins
from hourcast.sources.schemas import BULLETIN_TEXT_COLUMNS, FEED_KEYS


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop exact duplicates caused by redelivered files."""
    return lines.distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parse ``status`` and the eight raw string fields of its bulletin.

    A line is ``ok`` if it is exactly one valid JSON object, ``blank`` if it is only whitespace,
    and ``corrupt`` otherwise. A number or array in a string field is returned as JSON text.
    """
    bulletin = expr(strict_json.extract_string_fields("raw_line", FEED_KEYS.values()))
    status_sql = r"""
        CASE
            WHEN _bulletin IS NOT NULL THEN 'ok'
            WHEN raw_line RLIKE r'[^ \t\r\n]' THEN 'corrupt'
            ELSE 'blank'
        END"""
    field_exprs = [f"_bulletin.{key} AS {column}" for column, key in FEED_KEYS.items()]
    parsed_lines = evaluate_once(lines, "_bulletin", bulletin)
    return parsed_lines.selectExpr(
        *lines.columns, f"{status_sql} AS status", *field_exprs
    )


def to_bulletins(parsed_lines: DataFrame) -> DataFrame:
    """Return the ``ok`` lines as raw bulletins, using ``line_id`` as ``seq``."""
    return parsed_lines.filter("status = 'ok'").withColumn("seq", col("line_id"))


def get_rejected_lines(
    parsed_lines: DataFrame, columns: Sequence[str], *, need_station: bool = False
) -> DataFrame:
    """Return ``columns`` and a rejection ``reason`` for corrupt lines and unusable bulletins."""
    corrupt = parsed_lines.filter("status = 'corrupt'").selectExpr(
        *columns, "status AS reason"
    )
    rejected = get_rejected_bulletins(
        to_bulletins(parsed_lines), need_station=need_station
    )
    return corrupt.union(rejected.select(*corrupt.columns))


def extract_json_field(key: str) -> Column:
    """Extract any key from an ``ok`` line, using the same parsing rules as the declared fields."""
    return expr(strict_json.extract_string_fields("raw_line", [key]))[key]


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """Summarise each file: valid and corrupt line counts, station count and issue time range."""
    return (
        parse_lines(lines)
        .filter("status != 'blank'")
        .withColumn("issue_time", parsing.parse_time("issue_time"))
        .groupBy("file_name")
        .agg(
            expr("count_if(status = 'ok') AS ok_lines"),
            expr("count_if(status = 'corrupt') AS corrupt_lines"),
            expr("count(DISTINCT station_id) AS station_count"),
            expr("min(issue_time) AS first_issue"),
            expr("max(issue_time) AS last_issue"),
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type, when it was seen, and whether it fits the schema."""
    field_types = expr(strict_json.extract_field_types("raw_line"))
    is_declared = col("key_name").isin(*FEED_KEYS.values())
    return (
        evaluate_once(deduplicate_lines(lines), "members", field_types)
        .selectExpr("file_name", "date(landed_at) AS landed_on", "inline(members)")
        .groupBy("key_name", "value_kind")
        .agg(
            expr("count(*) AS line_count"),
            expr("count(DISTINCT file_name) AS file_count"),
            expr("min(landed_on) AS first_seen"),
            expr("max(landed_on) AS last_seen"),
        )
        .withColumn("conforms", is_declared & expr("value_kind IN ('string', 'null')"))
    )


def match_with_store(valid_lines: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``action``, ``known_seq`` and ``first_line_id`` to parsed lines.

    Bulletins match if all eight raw fields are equal. A line is ``known`` if its bulletin is
    already stored, ``inserted`` if it is the first occurrence of a new one, and ``repeat``
    otherwise. Both inputs are deduplicated into one lookup before the join to avoid fan-out.
    """
    join_key_sql = f"struct({', '.join(BULLETIN_TEXT_COLUMNS)}) AS content"
    first_occurrences = (
        valid_lines.select(*BULLETIN_TEXT_COLUMNS, "line_id")
        .unionByName(
            store.select(*BULLETIN_TEXT_COLUMNS, "seq"), allowMissingColumns=True
        )
        .groupBy(*BULLETIN_TEXT_COLUMNS)
        .agg(expr("min(seq) AS known_seq"), expr("min(line_id) AS first_line_id"))
        .filter("first_line_id IS NOT NULL")
        .selectExpr(join_key_sql, "known_seq", "first_line_id")
    )
    action_sql = """
        CASE
            WHEN known_seq IS NOT NULL THEN 'known'
            WHEN line_id = first_line_id THEN 'inserted'
            ELSE 'repeat'
        END"""
    matched = valid_lines.selectExpr("*", join_key_sql).join(
        first_occurrences, "content"
    )
    return matched.selectExpr("* EXCEPT (content)", f"{action_sql} AS action")
