"""Parse and validate raw bulletins.

Timestamps, wind and clouds are parsed in separate steps. Only the timestamps are needed to select
the latest bulletin for an hour, so wind and clouds are usually parsed after deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode, posexplode_outer, unix_micros
from pyspark.sql.types import IntegralType

from hourcast.functions import clouds, parsing, utc
from hourcast.operators.bloom import split_by_bloom_filter
from hourcast.operators.latest import get_latest_time_and_seq, get_latest_per_key
from hourcast.operators.numbering import with_row_number
from hourcast.operators.reuse import evaluate_once, filter_once
from hourcast.sources.schemas import BULLETIN_TEXT_COLUMNS

# The latest issue time takes precedence; ties go to the bulletin that is later in the input.
RANK_COLUMNS = ("issue_time", "seq")

# A validity period longer than this is treated as a typo.
MAX_VALIDITY_HOURS = 384

# Matches the bulletin types that forecast temporary rather than prevailing conditions.
IS_TEMPORARY = r"coalesce(bulletin_type RLIKE r'(?i)^ *(?:TEMPO|PROB30) *\z', false)"

# SQL expressions on the output of with_times and with_delay.
_VALIDITY_SECONDS = "unix_seconds(valid_to) - unix_seconds(valid_from)"
IS_USABLE = (
    f"coalesce({_VALIDITY_SECONDS} BETWEEN 0 AND {MAX_VALIDITY_HOURS * 3600}, false)"
)
HOURS_COVERED = f"if({IS_USABLE}, ({_VALIDITY_SECONDS}) DIV 3600 + 1, 0)"
IS_LATE = "delay_micros > 3600 * 1000000L"

# A bulletin's rejection reason, or null if it is usable.
VALIDITY_ERROR_REASONS = ("bad_validity", "reversed_validity", "overlong_validity")
VALIDITY_ERROR_SQL = f"""
    CASE
        WHEN valid_from IS NULL OR valid_to IS NULL THEN 'bad_validity'
        WHEN valid_to < valid_from THEN 'reversed_validity'
        WHEN NOT {IS_USABLE} THEN 'overlong_validity'
    END"""

TYPED_COLUMNS = (
    "station_id",
    "issue_time",
    "valid_from",
    "valid_to",
    "wind_direction",
    "wind_speed",
    "cloud_coverage",
    "bulletin_type",
)


def has_integer_seq(bulletins: DataFrame) -> bool:
    """Return whether ``seq`` is an integer rather than a file and line position."""
    return isinstance(bulletins.schema["seq"].dataType, IntegralType)


def with_validity(bulletins: DataFrame) -> DataFrame:
    """Add the ``valid_from`` and ``valid_to`` timestamps, leaving the raw columns unchanged."""
    return bulletins.withColumns(
        {
            "valid_from": parsing.parse_time("forecast_valid_from"),
            "valid_to": parsing.parse_time("forecast_valid_to"),
        }
    )


def with_times(bulletins: DataFrame) -> DataFrame:
    """Parse ``issue_time`` in place, and add ``valid_from`` and ``valid_to``."""
    return with_validity(bulletins).withColumn(
        "issue_time", parsing.parse_time("issue_time")
    )


def with_wind(df: DataFrame) -> DataFrame:
    """Parse ``wind_direction`` and ``wind_speed`` in place."""
    return df.withColumns(
        {
            "wind_direction": parsing.parse_direction("wind_direction"),
            "wind_speed": parsing.parse_speed("wind_speed"),
        }
    )


def with_clouds(df: DataFrame) -> DataFrame:
    """Parse ``cloud_coverage`` into ``layers`` and add cloud metrics; unused ones are pruned."""
    parsed = clouds.parse_layers("cloud_coverage", ("cover", "base_height"))
    return evaluate_once(df, "layers", parsed).withColumns(
        {
            "layer_count": expr("coalesce(array_size(layers), 0)"),
            "max_cover": clouds.max_cover("layers"),
            "ceiling_ft": clouds.ceiling_ft("layers"),
            "base_sum": clouds.base_height_sum("layers"),
            "base_count": clouds.base_height_count("layers"),
        }
    )


def with_delay(df: DataFrame) -> DataFrame:
    """Add ``delay_micros``, the time from the already parsed ``issue_time`` to ``received_at``."""
    received_micros = unix_micros(utc.ntz_to_utc_timestamp("received_at"))
    return df.withColumn("delay_micros", received_micros - unix_micros("issue_time"))


def typed(bulletins: DataFrame) -> DataFrame:
    """Parse timestamps and wind. Unparseable values become null; no rows are dropped."""
    return with_wind(with_times(bulletins)).select("seq", *TYPED_COLUMNS)


def get_valid_bulletins(bulletins: DataFrame) -> DataFrame:
    """Return parsed bulletins whose validity period is well formed, ordered and not too long."""
    return filter_once(typed(bulletins), expr(IS_USABLE))


def get_rejected_bulletins(
    bulletins: DataFrame, *, need_station: bool = False
) -> DataFrame:
    """Return the unusable bulletins in raw form, each with one rejection ``reason``."""
    reason_sql = VALIDITY_ERROR_SQL
    if need_station:
        reason_sql = (
            f"coalesce({reason_sql}, if(station_id IS NULL, 'missing_station', NULL))"
        )
    validated = evaluate_once(with_validity(bulletins), "reason", expr(reason_sql))
    return validated.filter("reason IS NOT NULL").drop("valid_from", "valid_to")


def deduplicate_by_validity(bulletins: DataFrame) -> DataFrame:
    """Keep the latest raw bulletin per validity period, across all stations.

    The combined summary of all stations is unaffected, and all unusable bulletins are retained.
    The usable rows are bounded by the number of distinct validity periods, so the result is cheap
    to cache for multiple writes. When ``seq`` is an integer, a first pass over the timestamps
    pre-filters the input, so few superseded bulletins need sorting.
    """
    keys = ("valid_from", "valid_to", "_own")
    order_by = ("_issued", "seq")
    invalid_row_key = expr(f"if({IS_USABLE}, NULL, seq)")
    helper_cols = {"_issued": parsing.parse_time("issue_time"), "_own": invalid_row_key}
    if has_integer_seq(bulletins):
        latest_keys = get_latest_time_and_seq(
            with_validity(bulletins).withColumns(helper_cols), keys, *order_by
        )
        bulletins, _ = split_by_bloom_filter(bulletins, latest_keys, "seq")
    latest = get_latest_per_key(
        with_validity(bulletins).withColumns(helper_cols), keys, order_by
    )
    return latest.select(*bulletins.columns)


def find_validation_errors(bulletins: DataFrame) -> DataFrame:
    """Return one row per validation error, with the bulletin's raw columns and a ``reason``.

    ``dropped`` is true for errors that exclude a bulletin from every summary, and false for those
    that only invalidate one value. Null wind or cloud values aren't errors; unparseable ones are.
    """
    flagged = evaluate_once(
        bulletins, "_bad_layer", clouds.has_invalid_layer("cloud_coverage")
    )
    parsed = with_validity(flagged).withColumns(
        {
            "_issued": parsing.parse_time("issue_time"),
            "_direction": parsing.parse_direction("wind_direction"),
            "_speed": parsing.parse_speed("wind_speed"),
        }
    )
    error_conditions = {
        "missing_station": "station_id IS NULL",
        "bad_issue_time": "_issued IS NULL",
        "bad_direction": "wind_direction IS NOT NULL AND _direction IS NULL",
        "bad_speed": "wind_speed IS NOT NULL AND _speed IS NULL",
        "bad_clouds": "cloud_coverage IS NOT NULL AND _bad_layer IS NULL",
        "bad_layer": "_bad_layer",
    }
    reason_exprs = [
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in error_conditions.items()
    ]
    reasons = expr(
        f"array_compact(array({VALIDITY_ERROR_SQL}, {', '.join(reason_exprs)}))"
    )
    return (
        evaluate_once(parsed, "_reasons", reasons)
        .selectExpr(*bulletins.columns, "explode(_reasons) AS reason")
        .withColumn("dropped", col("reason").isin(*VALIDITY_ERROR_REASONS))
    )


def explode_cloud_layers(df: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Return one row per cloud layer, with its ``cover``, ``base_height`` and ``cloud_type``.

    ``layer_no`` is 1-based. With ``keep_empty``, a row with no parseable layers is kept as layer 0
    with null values.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    exploded_layers = explode_fn(clouds.parse_layers("cloud_coverage")).alias(
        "_index", "_layer"
    )
    return df.select("*", exploded_layers).selectExpr(
        "* EXCEPT (_index, _layer)", "coalesce(_index + 1, 0) AS layer_no", "_layer.*"
    )


def layers(bulletins: DataFrame) -> DataFrame:
    """Return every bulletin's cloud layers, usable or not, keyed by ``seq`` and ``layer_no``."""
    return explode_cloud_layers(bulletins).select(
        "seq", "layer_no", "cover", "base_height", "cloud_type"
    )


def number_by_issue(bulletins: DataFrame) -> DataFrame:
    """Assign each bulletin a consecutive ``bulletin_no``; higher numbers take precedence."""
    return with_row_number(
        with_times(bulletins).select("seq", "issue_time"), RANK_COLUMNS, "bulletin_no"
    )


def preview(bulletins: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` raw bulletins in input order."""
    return (
        bulletins.select("seq", *BULLETIN_TEXT_COLUMNS).orderBy("seq").limit(num_rows)
    )
