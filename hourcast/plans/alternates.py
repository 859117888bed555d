"""Find alternate stations for flight diversions when the destination has a low ceiling."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from hourcast.functions import clouds
from hourcast.operators.day_pieces import explode_hours
from hourcast.operators.latest import resolve_hour_overlaps
from hourcast.operators.reuse import checkpointed
from hourcast.plans.bulletins import with_clouds

MAX_DISTANCE_KM = 200

_EARTH_RADIUS_KM = 6371

# Successive search radii, as fractions of the maximum distance.
_SEARCH_RADIUS_FRACTIONS = (1 / 64, 1 / 8, 1)

_COORDINATE_COLUMNS = ("latitude", "longitude")
_ALTERNATE_COLUMNS = ("alternate_id", "alternate_ceiling_ft", "distance_km")

# A location as a 3D unit vector, which avoids special cases at the poles and the antimeridian.
_UNIT_VECTOR_EXPRS = (
    "cos(radians(latitude)) * cos(radians(longitude))",
    "cos(radians(latitude)) * sin(radians(longitude))",
    "sin(radians(latitude))",
)
_HAVERSINE = """
    pow(sin(radians(to_latitude - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(to_latitude))
        * pow(sin(radians(to_longitude - longitude) / 2), 2)"""
_DISTANCE_KM = f"2 * {_EARTH_RADIUS_KM} * asin(sqrt(least({_HAVERSINE}, 1)))"


def find_nearest_alternates(
    forecast: DataFrame, stations: DataFrame, max_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Find the nearest open station for each low-ceiling hour at stations with valid coordinates.

    A station is open if its cloud coverage can be parsed and its ceiling isn't low. Distances are
    compared in whole metres, with ties broken by the smallest station ID. The alternate columns are
    null if no station within ``max_km`` is open at that hour.

    The search operates on daily bitmasks and distinct locations, and only compares neighbouring
    cells of a 3D grid. The radius starts small and expands only for unmatched hours, so a dense
    network compares no more pairs than a sparse one.
    """
    valid_stations = stations.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    parsed = (
        with_clouds(forecast)
        .filter("layers IS NOT NULL")
        .join(valid_stations, "station_id")
    )
    pieces = checkpointed(
        parsed.select(
            "station_id", *_COORDINATE_COLUMNS, "day", "phase", "hours", "ceiling_ft"
        )
    )
    low_ceiling = pieces.filter(clouds.is_low_ceiling("ceiling_ft"))
    open_stations = resolve_hour_overlaps(
        pieces.filter(~clouds.is_low_ceiling("ceiling_ft")),
        _COORDINATE_COLUMNS,
        ["station_id"],
        lowest=True,
    )

    query_points = low_ceiling.groupBy(*_COORDINATE_COLUMNS, "day", "phase").agg(
        expr("bit_or(hours) AS hours")
    )
    matches = []
    for fraction in _SEARCH_RADIUS_FRACTIONS:
        nearest = checkpointed(
            _find_nearest_within_radius(query_points, open_stations, max_km * fraction)
        )
        matches.append(nearest.filter("alternate_id IS NOT NULL"))
        unmatched = nearest.filter("alternate_id IS NULL")
        query_points = unmatched.drop(*_ALTERNATE_COLUMNS)
    alternates = reduce(DataFrame.union, matches, unmatched).withColumnRenamed(
        "hours", "answered"
    )

    joined = low_ceiling.join(alternates, [*_COORDINATE_COLUMNS, "day", "phase"])
    hourly_df = explode_hours(joined.withColumn("hours", expr("hours & answered")))
    return hourly_df.select(
        "station_id", "hour_label", "ceiling_ft", *_ALTERNATE_COLUMNS
    )


def _find_nearest_within_radius(
    query_points: DataFrame, open_stations: DataFrame, radius_km: float
) -> DataFrame:
    """Split each location's hours by the nearest open station within the radius (null if none)."""
    angular_radius = (radius_km + 0.001) / _EARTH_RADIUS_KM

    def grid_cell_sql(coordinate: str) -> str:
        return f"floor(({coordinate}) / {2 * angular_radius})"

    indexed_stations = open_stations.selectExpr(
        *(
            f"{grid_cell_sql(axis)} AS {name}"
            for axis, name in zip(_UNIT_VECTOR_EXPRS, "xyz", strict=True)
        ),
        "day",
        "hours AS open_hours",
        "station_id AS alternate_id",
        "ceiling_ft AS alternate_ceiling_ft",
        *(f"{coordinate} AS to_{coordinate}" for coordinate in _COORDINATE_COLUMNS),
    )
    probes = query_points
    for axis, name in zip(_UNIT_VECTOR_EXPRS, "xyz", strict=True):
        cells_sql = f"sequence({grid_cell_sql(f'{axis} - {angular_radius}')}, {grid_cell_sql(f'{axis} + {angular_radius}')})"
        probes = probes.withColumn(name, explode(expr(cells_sql)))
    within_radius = (
        probes.join(indexed_stations, [*"xyz", "day"])
        .withColumns(
            {"hours": expr("hours & open_hours"), "distance_km": expr(_DISTANCE_KM)}
        )
        .withColumn("metres", expr("floor(distance_km * 1000 + 0.5)"))
        .filter(f"hours != 0 AND metres <= {radius_km * 1000}")
        .select(*query_points.columns, *_ALTERNATE_COLUMNS, "metres")
    )
    fallback = query_points.withColumn("metres", lit(2**63 - 1))
    candidates = within_radius.unionByName(fallback, allowMissingColumns=True)
    return resolve_hour_overlaps(
        candidates, _COORDINATE_COLUMNS, ["metres", "alternate_id"], lowest=True
    ).drop("metres")
