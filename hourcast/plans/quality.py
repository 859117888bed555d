"""Data quality and key skew reports for operating the feed and partitioning its tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hourcast.operators import histograms
from hourcast.operators.day_pieces import explode_hours
from hourcast.plans.bulletins import (
    HOURS_COVERED,
    IS_LATE,
    IS_USABLE,
    with_delay,
    with_times,
    with_validity,
)
from hourcast.plans.hours import (
    STATION_KEYS,
    count_validity_segments,
    drop_missing_stations,
)
from hourcast.sources.schemas import BULLETIN_TEXT_COLUMNS

_DELAY_BUCKET_MICROS = 15 * 60 * 1_000_000


def station_quality(bulletins: DataFrame, stations: DataFrame) -> DataFrame:
    """Reconcile the feed with the station registry and count unusable, resent and late bulletins.

    A station is ``active``, ``silent`` (registered but without bulletins) or ``unregistered``. The
    median delay from issue to arrival is exact.
    """
    station_bulletins = drop_missing_stations(bulletins).withColumn(
        "issue_text", col("issue_time")
    )
    bulletins_with_delay = with_delay(with_times(station_bulletins))
    dedup_columns = [
        "issue_text" if column == "issue_time" else column
        for column in BULLETIN_TEXT_COLUMNS
    ]
    deduplicated = bulletins_with_delay.groupBy(*dedup_columns).agg(
        expr("count(*) AS copies"), expr(f"count_if({IS_LATE}) AS late")
    )
    count_exprs = {
        "bulletin_count": "sum(copies)",
        "unusable_count": f"sum(copies) FILTER (WHERE NOT {IS_USABLE})",
        "resend_count": "sum(copies - 1)",
        "late_count": "sum(late)",
    }
    station_counts = (
        with_validity(deduplicated)
        .groupBy("station_id")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in count_exprs.items()))
    )
    median_delays = histograms.median_per_key(
        bulletins_with_delay, STATION_KEYS, "delay_micros", _DELAY_BUCKET_MICROS
    )
    status_sql = """
        CASE
            WHEN bulletin_count IS NULL THEN 'silent'
            WHEN registered THEN 'active'
            ELSE 'unregistered'
        END"""
    return (
        station_counts.join(median_delays, "station_id", "left")
        .join(
            stations.selectExpr("station_id", "true AS registered"),
            "station_id",
            "full",
        )
        .selectExpr(
            "station_id",
            f"{status_sql} AS status",
            *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
            "median / 1e6 AS median_delay_s",
        )
    )


def profile_key_skew(bulletins: DataFrame) -> DataFrame:
    """Report group counts, sizes and skew for bulletin hours keyed by month, hour or station.

    Groups are aggregated to one row per distinct size before sorting for the exact median. For
    *n* rows there are at most sqrt(2 * *n*) distinct sizes.
    """
    size_histogram = (
        _compute_group_sizes(bulletins)
        .groupBy("key_name", "size")
        .agg(expr("count(*) AS groups"), expr("min(key) AS key"))
    )
    return (
        histograms.with_cumulative_weights(
            size_histogram, ["key_name"], "size", "groups"
        )
        .groupBy("key_name")
        .agg(
            expr("sum(groups) AS group_count"),
            expr("sum(groups * size) AS total_rows"),
            expr("min(size) AS min_rows"),
            histograms.median("size").alias("median_rows"),
            expr("max(size) AS max_rows"),
            expr("max_by(key, size) AS largest_key"),
        )
        .selectExpr("*", "max_rows / total_rows AS largest_share")
    )


def _compute_group_sizes(bulletins: DataFrame) -> DataFrame:
    by_station = with_validity(bulletins).selectExpr(
        "'station_id' AS key_name", "station_id AS key", f"{HOURS_COVERED} AS size"
    )
    by_time = explode_hours(count_validity_segments(bulletins)).selectExpr(
        "explode(map('hour_label', hour_label, 'year_month', year_month))", "count"
    )
    return (
        by_station.union(by_time)
        .groupBy("key_name", "key")
        .agg(expr("sum(size) AS size"))
        .filter("size > 0")
    )
