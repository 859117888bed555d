"""Group low ceilings that are adjacent in space and time into weather systems."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourcast.functions import clouds, utc
from hourcast.operators.components import label_components
from hourcast.operators.day_pieces import explode_hours
from hourcast.operators.reuse import checkpointed
from hourcast.plans.bulletins import with_clouds

# A node is a one-degree cell in one hour; its ID encodes hour, then latitude, then longitude. A
# padding column and row keep neighbour IDs from wrapping, and the minimum hour precedes any year.
_GRID_WIDTH = 362
_GRID_CELL_COUNT = 182 * _GRID_WIDTH
_MIN_EPOCH_HOUR = -20_000_000

# Offsets to a node's higher-ID neighbours: east, north-west, north, north-east and the next hour.
_NEIGHBOUR_OFFSETS = (
    1,
    _GRID_WIDTH - 1,
    _GRID_WIDTH,
    _GRID_WIDTH + 1,
    _GRID_CELL_COUNT,
)


def station_cells(stations: DataFrame) -> DataFrame:
    """Return the whole-degree ``cell_lat`` and ``cell_lon`` of stations with valid coordinates."""
    valid_stations = stations.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    return valid_stations.selectExpr(
        "station_id",
        "int(floor(latitude)) AS cell_lat",
        "int(floor(longitude)) AS cell_lon",
    )


def low_ceiling_systems(forecast: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per system, identified by its first node, with its duration and extent.

    A system is a connected component. Edges link adjacent cells in the same hour, and the same cell
    in consecutive hours. The fixed global grid bounds the node count per day regardless of the
    number of stations, and there is no limit on a system's size or duration.
    """
    cell_id_sql = f"(cell_lat + 90) * {_GRID_WIDTH} + cell_lon + 180"
    low_ceilings = with_clouds(forecast).filter(clouds.is_low_ceiling("ceiling_ft"))
    station_nodes = checkpointed(
        explode_hours(
            low_ceilings.join(station_cells(stations), "station_id")
        ).selectExpr(
            "station_id",
            f"(hour - ({_MIN_EPOCH_HOUR}L)) * {_GRID_CELL_COUNT} + {cell_id_sql} AS node",
        )
    )
    nodes = station_nodes.select("node").distinct()
    neighbours_sql = ", ".join(f"node + {offset}" for offset in _NEIGHBOUR_OFFSETS)
    edges = nodes.selectExpr(
        "node AS source", f"explode(array({neighbours_sql})) AS target"
    ).join(nodes.selectExpr("node AS target"), "target", "left_semi")
    return (
        label_components(
            station_nodes, edges, block_width=24 * _GRID_CELL_COUNT, widening=128
        )
        .groupBy("component")
        .agg(
            expr("max(node) AS last_node"),
            expr("count(DISTINCT node) AS node_count"),
            expr(f"count(DISTINCT node % {_GRID_CELL_COUNT}) AS cell_count"),
            expr("count(DISTINCT station_id) AS station_count"),
        )
        .select(
            utc.hour_label(
                f"component DIV {_GRID_CELL_COUNT} + {_MIN_EPOCH_HOUR}"
            ).alias("first_hour"),
            expr(
                f"int(component % {_GRID_CELL_COUNT} DIV {_GRID_WIDTH}) - 90 AS cell_lat"
            ),
            expr(f"int(component % {_GRID_WIDTH}) - 180 AS cell_lon"),
            utc.hour_label(
                f"last_node DIV {_GRID_CELL_COUNT} + {_MIN_EPOCH_HOUR}"
            ).alias("last_hour"),
            "node_count",
            "cell_count",
            "station_count",
        )
    )
