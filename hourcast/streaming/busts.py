"""Streaming alerts for forecast busts, where observed wind is far from the forecast in effect."""

from pyspark.sql import DataFrame, SparkSession

from hourcast.functions import utc
from hourcast.operators.bloom import split_by_bloom_filter
from hourcast.operators.latest import get_latest_per_key
from hourcast.operators.reuse import cached, cached_adaptively
from hourcast.plans import verification
from hourcast.plans.verification import WIND_COLUMNS
from hourcast.sources.schemas import BULLETINS_SCHEMA, OBSERVATIONS_SCHEMA
from hourcast.storage.tables import Table
from hourcast.streaming.runner import read_inbox, run_stream

BUST_THRESHOLD_KNOTS = 10

_ALERTS_SCHEMA = """
    obs_id BIGINT, station_id STRING, observed_time TIMESTAMP_LTZ, seq BIGINT,
    forecast_speed DECIMAL(3, 1), observed_speed DECIMAL(3, 1), speed_error DECIMAL(4, 1),
    date STRING"""

_STATION_DATE_KEYS = ("station_id", "date")


def update_alerts(
    spark: SparkSession,
    bulletin_inbox: str,
    observation_inbox: str,
    table: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one alert per observation with a large wind speed error, and return the alerts.

    A stream-stream join can't retract a match, which a late bulletin may require. Both inputs are
    therefore stored in ``<table>_history``, and each micro-batch re-evaluates the observations for
    the (station, date) keys it affects. History and alerts are partitioned by date, so other dates
    are pruned. Duplicates in the history don't affect alerts, so replaying a batch is safe.

    A Bloom filter selects the affected keys from both history and alerts without shuffling either.
    A false positive only recomputes the same alerts. The history is read once per batch, before
    the batch is appended to it, so new rows are not read back.
    """
    forecasts_df = verification.prepare_forecast_candidates(
        read_inbox(spark, bulletin_inbox, BULLETINS_SCHEMA), WIND_COLUMNS
    )
    observations_df = verification.prepare_observations(
        read_inbox(spark, observation_inbox, OBSERVATIONS_SCHEMA), WIND_COLUMNS
    )
    stream_df = _with_date(
        forecasts_df.unionByName(observations_df, allowMissingColumns=True)
    )
    history_table = Table.ensure(spark, f"{table}_history", stream_df.schema, "date")
    alerts_table = Table.ensure(spark, table, _ALERTS_SCHEMA, "date")

    def recompute_alerts(
        records_df: DataFrame, affected_keys_df: DataFrame, dates: list[str]
    ) -> None:
        affected_obs_df = records_df.filter("obs_id IS NOT NULL").select(
            *observations_df.columns, "date"
        )
        affected_forecasts_df = records_df.filter("obs_id IS NULL")
        with cached_adaptively(affected_obs_df, eager=True):
            candidates_df, _ = split_by_bloom_filter(
                affected_forecasts_df, affected_obs_df, *_STATION_DATE_KEYS
            )
            new_alerts_df = _detect_busts(
                affected_obs_df.select(*observations_df.columns),
                candidates_df.select(*forecasts_df.columns),
            )
            _, unaffected_alerts_df = split_by_bloom_filter(
                alerts_table.read(dates), affected_keys_df, *_STATION_DATE_KEYS
            )
            columns = alerts_table.schema.names
            merged_df = unaffected_alerts_df.select(*columns).union(
                new_alerts_df.select(*columns)
            )
            alerts_table.replace_partitions(merged_df.hint("rebalance", "date"), dates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached_adaptively(_deduplicate_resends(batch_df)) as new_df,
            cached_adaptively(
                new_df.select(*_STATION_DATE_KEYS).distinct()
            ) as affected_keys_df,
        ):
            dates = [
                date for (date,) in affected_keys_df.select("date").distinct().collect()
            ]
            history_df, _ = split_by_bloom_filter(
                history_table.read(dates), affected_keys_df, *_STATION_DATE_KEYS
            )
            with cached(history_df):
                recompute_alerts(
                    history_df.unionByName(new_df), affected_keys_df, dates
                )
            history_table.append(new_df.hint("rebalance", "date"), into=dates)

    run_stream(stream_df, process_batch, checkpoint, interval)
    return alerts_table.read().drop("date")


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", utc.day_label("day"))


def _deduplicate_resends(df: DataFrame) -> DataFrame:
    return get_latest_per_key(
        df, ("day", "station_id", "hours", "issue_time", "obs_id"), ["seq"]
    )


def _detect_busts(observations_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    joined_df = verification.with_winds(
        verification.join_forecasts_as_of(observations_df, forecasts_df)
    )
    return _with_date(joined_df.filter(f"abs(speed_error) >= {BUST_THRESHOLD_KNOTS}"))
