"""Verify forecasts against observations.

Each observation is paired with the forecast in effect: the latest bulletin from its station that
covers its clock hour and was issued at or before the observation time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from hourcast.functions import clouds, parsing, utc, wind
from hourcast.operators.as_of import as_of_join
from hourcast.operators.reuse import evaluate_once
from hourcast.plans.bulletins import RANK_COLUMNS
from hourcast.plans.hours import STATION_KEYS, STATION_DAY_KEYS, clock_pieces
from hourcast.plans.observed import get_valid_observations
from hourcast.plans.regions import with_region

# Raw weather columns on both sides, mapped to the suffix that follows "forecast_" or "observed_".
WIND_COLUMNS = {"wind_speed": "speed", "wind_direction": "direction"}
CLOUD_COLUMNS = {"cloud_coverage": "clouds"}

_SIDES = ("forecast", "observed")


def prepare_observations(
    observations: DataFrame, weather_columns: dict[str, str]
) -> DataFrame:
    """Return valid observations with their ``day`` and aliased raw ``weather_columns``."""
    weather_exprs = [
        f"{column} AS observed_{suffix}" for column, suffix in weather_columns.items()
    ]
    renamed = observations.selectExpr(
        "obs_id", "station_id", "observed_time", *weather_exprs
    )
    return get_valid_observations(renamed).withColumn(
        "day", utc.epoch_day("observed_time")
    )


def prepare_forecast_candidates(
    bulletins: DataFrame, weather_columns: dict[str, str]
) -> DataFrame:
    """Return clock-hour segments of eligible bulletins with aliased raw ``weather_columns``."""
    weather_exprs = [
        f"{column} AS forecast_{suffix}" for column, suffix in weather_columns.items()
    ]
    segments = clock_pieces(bulletins, need_issue_time=True)
    return segments.selectExpr(
        *STATION_DAY_KEYS, "hours", *RANK_COLUMNS, "bulletin_type", *weather_exprs
    )


def join_forecasts_as_of(
    observations: DataFrame, candidates: DataFrame, leads: Sequence[int] = (0,)
) -> DataFrame:
    """Join each distinct observation, per lead, to the bulletin in effect ``lead_hours`` earlier.

    Takes the output of :func:`prepare_observations` and :func:`prepare_forecast_candidates`. The
    forecast is looked up once per station and second, and adaptive query execution splits skewed
    partitions where many observations share a join key.
    """
    forecasts = as_of_join(
        observations, candidates, STATION_KEYS, "observed_time", RANK_COLUMNS, leads
    )
    pairs = observations.distinct().join(
        forecasts, ["station_id", "observed_time"], "left"
    )
    lead_seconds_sql = "unix_seconds(observed_time) - unix_seconds(issue_time)"
    return pairs.withColumn("lead_seconds", expr(lead_seconds_sql))


def with_winds(pairs: DataFrame) -> DataFrame:
    """Parse the forecast and observed wind, and add ``speed_error`` (forecast minus observed)."""
    parsed_columns = {}
    for side in _SIDES:
        parsed_columns[f"{side}_speed"] = parsing.parse_speed(f"{side}_speed")
        parsed_columns[f"{side}_direction"] = parsing.parse_direction(
            f"{side}_direction"
        )
    speed_error = expr("forecast_speed - observed_speed")
    return evaluate_once(pairs.withColumns(parsed_columns), "speed_error", speed_error)


def with_ceilings(pairs: DataFrame) -> DataFrame:
    """Add the forecast and observed cloud layers, ceilings and low-ceiling flags."""
    for side in _SIDES:
        layers = clouds.parse_layers(f"{side}_clouds", ("cover", "base_height"))
        pairs = (
            evaluate_once(pairs, f"{side}_layers", layers)
            .withColumn(f"{side}_ceiling_ft", clouds.ceiling_ft(f"{side}_layers"))
            .withColumn(f"{side}_low", clouds.is_low_ceiling(f"{side}_ceiling_ft"))
        )
    return pairs


def build_forecast_pairs(observations: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Pair each observation with the forecast in effect; forecast columns are null if unmatched."""
    pairs = join_forecasts_as_of(
        prepare_observations(observations, WIND_COLUMNS | CLOUD_COLUMNS),
        prepare_forecast_candidates(bulletins, WIND_COLUMNS | CLOUD_COLUMNS),
    )
    value_columns = [
        f"{side}_{suffix}"
        for suffix in ("speed", "direction", "ceiling_ft")
        for side in _SIDES
    ]
    return with_ceilings(with_winds(pairs)).select(
        "obs_id", "station_id", "observed_time", "seq", "lead_seconds", *value_columns
    )


def build_wind_pairs(
    observations: DataFrame, bulletins: DataFrame, leads: Sequence[int] = (0,)
) -> DataFrame:
    """Return the pairs where both wind speeds are valid.

    There is no fallback to a superseded bulletin when the one in effect has no speed.
    """
    pairs = join_forecasts_as_of(
        prepare_observations(observations, WIND_COLUMNS),
        prepare_forecast_candidates(bulletins, WIND_COLUMNS),
        leads,
    )
    return with_winds(pairs).filter("speed_error IS NOT NULL")


def build_ceiling_pairs(observations: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Return the pairs where both cloud strings can be parsed; a clear sky counts as valid."""
    pairs = join_forecasts_as_of(
        prepare_observations(observations, CLOUD_COLUMNS),
        prepare_forecast_candidates(bulletins, CLOUD_COLUMNS),
    )
    has_valid_layers = "forecast_layers IS NOT NULL AND observed_layers IS NOT NULL"
    return with_ceilings(pairs).filter(has_valid_layers)


def error_by_lead(pairs: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE per station and lead time from :func:`build_wind_pairs` output."""
    return pairs.groupBy("station_id", "lead_hours").agg(
        expr("count(*) AS pair_count"),
        expr("double(sum(speed_error)) / count(*) AS speed_bias"),
        expr("double(sum(abs(speed_error))) / count(*) AS speed_mae"),
        expr("sqrt(avg(pow(speed_error, 2))) AS speed_rmse"),
        avg(wind.angular_difference("forecast_direction", "observed_direction")).alias(
            "direction_mae"
        ),
    )


def ceiling_skill(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the low-ceiling contingency table and skill scores per region and month.

    Takes the output of :func:`build_ceiling_pairs`.
    """
    outcomes = {
        "hits": "forecast_low AND observed_low",
        "misses": "NOT forecast_low AND observed_low",
        "false_alarms": "forecast_low AND NOT observed_low",
        "correct_negatives": "NOT forecast_low AND NOT observed_low",
    }
    station_counts = pairs.groupBy(
        "station_id", utc.month_of_day("day").alias("year_month")
    ).agg(
        *(
            expr(f"count_if({predicate}) AS {outcome}")
            for outcome, predicate in outcomes.items()
        )
    )
    return (
        with_region(station_counts, stations)
        .groupBy("region_name", "year_month")
        .agg(*(expr(f"sum({outcome}) AS {outcome}") for outcome in outcomes))
        .selectExpr(
            "*",
            "try_divide(hits, hits + misses) AS detection_rate",
            "try_divide(false_alarms, hits + false_alarms) AS false_alarm_ratio",
            "try_divide(hits, hits + misses + false_alarms) AS threat_score",
        )
    )
