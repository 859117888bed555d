"""Count the bulletins issued per region over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window

from hourcast.functions import utc
from hourcast.operators.latest import get_latest_per_key
from hourcast.operators.lookup import lookup
from hourcast.operators.reuse import cached, evaluate_once
from hourcast.plans.bulletins import (
    IS_LATE,
    IS_USABLE,
    with_delay,
    with_times,
    with_wind,
)
from hourcast.sources.inputs import scan_stations
from hourcast.sources.schemas import BULLETINS_SCHEMA
from hourcast.storage.tables import Table
from hourcast.streaming.runner import read_inbox, run_stream

_PERIOD_KEYS = ("region_name", "period_start")


def period_counts(bulletins: DataFrame, stations: DataFrame) -> DataFrame:
    """Count total, late and unusable bulletins per region in 6-hour windows with a 3-hour slide."""
    facts = with_delay(with_wind(with_times(bulletins))).selectExpr(
        "seq",
        "station_id",
        "issue_time",
        "wind_speed",
        f"{IS_LATE} AS is_late",
        f"{IS_USABLE} AS is_usable",
    )
    # Evaluate issue_time once; the window's implicit null filter would otherwise parse it again.
    facts = evaluate_once(facts, "issue_time", col("issue_time"))
    regions = stations.select("station_id", "region_name")
    return (
        lookup(facts, regions, ["station_id"], spread_by="seq")
        .groupBy(
            "region_name",
            window("issue_time", "6 hours", "3 hours").alias("period_start"),
        )
        .agg(
            expr("count(*) AS bulletin_count"),
            expr("count_if(is_late) AS late_count"),
            expr("count_if(NOT is_usable) AS unusable_count"),
            expr("max(wind_speed) AS max_wind_speed"),
        )
        .withColumn(
            "period_start", utc.hour_label("unix_seconds(period_start.start) DIV 3600")
        )
    )


def update_issue_counts(
    spark: SparkSession,
    inbox: str,
    register: str,
    table: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the counts of issued, late and unusable bulletins per region and window into a table.

    ``register`` is the location of the stations dataset. The streaming state has one row per region
    and window. Each batch writes totals for the affected windows rather than increments, so retries
    are idempotent. Returns the table's rows.
    """
    counts = period_counts(
        read_inbox(spark, inbox, BULLETINS_SCHEMA), scan_stations(spark, register)
    )
    counts = counts.withColumn("year_month", utc.month_of_label("period_start"))
    target = Table.ensure(spark, table, counts.schema, "year_month")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            months = [
                month for (month,) in batch_df.select("year_month").distinct().collect()
            ]
            combined_df = target.read(months).unionByName(batch_df)
            target.replace_partitions(
                get_latest_per_key(combined_df, _PERIOD_KEYS, ["bulletin_count"])
            )

    run_stream(counts, process_batch, checkpoint, interval)
    return target.read().drop("year_month")
