"""Check every query against reference SQL or brute force on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hourcast.queries import catalog, sql
from hourcast.queries.scoring import TRAINING_CUTOFF
from hourcast.sources.schemas import BULLETIN_TEXT_COLUMNS
from tests import awkward
from tests.made_up import write_data_folder
from tests.plain_sql import assert_same_rows, run_reference_sql

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]

IS_SCORED = pc.field("observed_time") >= datetime.fromisoformat(TRAINING_CUTOFF)


def parametrize_queries(*names):
    """Parametrize a test so that its ``result`` fixture holds the output of each named query."""
    return pytest.mark.parametrize("name", names)


@pytest.fixture(scope="module", params=["awkward", "empty", "sample"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    tables = awkward.generate_tables() if request.param == "awkward" else {}
    return write_data_folder(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Run the selected queries concurrently, since one small query leaves most cores idle."""
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name):
    return running[name].result()


@parametrize_queries(*QUERIES_WITH_SQL)
def test_result_matches_reference_sql(name, result, data_dir):
    assert_same_rows(result, run_reference_sql(name, data_dir))


@parametrize_queries("first_bulletins", "summary_period_read")
def test_result_is_sorted_by_first_column(result):
    assert result[0].to_pylist() == sorted(result[0].to_pylist())


@parametrize_queries("approx_station_coverage")
def test_coverage_estimates_are_within_tolerance(result, data_dir):
    exact = run_reference_sql("exact_station_coverage", data_dir)
    join_keys = ["level", "period", "spine_rows"]
    assert_same_rows(result.select(join_keys), exact.select(join_keys))
    for row in result.join(exact, join_keys).to_pylist():
        assert row["station_estimate"] == pytest.approx(row["stations"], rel=0.03)
        assert row["station_hour_estimate"] == row["station_hours"]


@parametrize_queries("summary_compaction")
def test_compaction_preserves_totals_and_writes_one_file_per_month(result, data_dir):
    totals = run_reference_sql("legacy_month_totals", data_dir)
    assert_same_rows(result.select(totals.column_names), totals)
    for month in result.to_pylist():
        assert (month["files_before"] > 1) == (month["row_count"] > 1)
        assert month["files_after"] == 1


@parametrize_queries("unpartitioned_table_compaction")
def test_unpartitioned_compaction_preserves_totals_and_leaves_only_one_file(
    result, data_dir
):
    totals = run_reference_sql("bulletin_store_totals", data_dir)
    assert_same_rows(result.select(totals.column_names), totals)
    for stats in result.to_pylist():
        assert stats["files_before"] >= min(stats["row_count"], 16)
        assert (stats["files_after"], stats["leftover_files"]) == (1, 0)


@parametrize_queries("stream_bulletin_dedup")
def test_stream_deduplicates_bulletins(result, data_dir):
    assert_same_rows(
        result.select(BULLETIN_TEXT_COLUMNS),
        run_reference_sql("distinct_bulletins", data_dir),
    )
    bulletins = pq.read_table(
        f"{data_dir}/bulletins.parquet", columns=result.column_names
    )
    assert_same_rows(
        result, bulletins.filter(pc.is_in(bulletins["seq"], result["seq"]))
    )


@parametrize_queries("low_ceiling_systems")
def test_weather_systems_match_flood_fill(result, data_dir):
    stations_by_node = {}
    for row in run_reference_sql("low_ceiling_nodes", data_dir).to_pylist():
        node = (row["hour"], row["cell_lat"], row["cell_lon"])
        stations_by_node.setdefault(node, set()).add(row["station_id"])
    offsets = [(0, *offset) for offset in product((-1, 0, 1), repeat=2)] + [
        (-1, 0, 0),
        (1, 0, 0),
    ]

    expected, unvisited = [], set(stations_by_node)
    while unvisited:
        component = [unvisited.pop()]
        for hour, lat, lon in component:
            neighbours = {
                (hour + timedelta(hours=h), lat + y, lon + x) for h, y, x in offsets
            } & unvisited
            unvisited -= neighbours
            component.extend(neighbours)
        first_hour, lat, lon = min(component)
        cells = {node[1:] for node in component}
        station_ids = set().union(*(stations_by_node[node] for node in component))
        counts = (len(component), len(cells), len(station_ids))
        expected.append((str(first_hour), lat, lon, str(max(component)[0]), *counts))
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == sorted(expected)


@parametrize_queries("station_wind_regimes")
def test_stations_are_assigned_to_nearest_regime_centroid(result, data_dir):
    assert_same_rows(
        result.drop_columns("regime"),
        run_reference_sql("station_wind_profiles", data_dir),
    )
    features = result.to_pandas().set_index("regime").drop(columns="station_id")
    features["mean_speed"] /= 20
    centroids = features.groupby("regime").mean()
    assert list(centroids.index) == list(range(min(4, len(features))))
    for regime, point in features.iterrows():
        distances = np.linalg.norm(centroids - point, axis=1)
        assert distances[regime] <= distances.min() + 1e-6


@parametrize_queries("wind_speed_correction")
def test_speed_correction_outperforms_global_linear_baseline(result, data_dir):
    columns = ["obs_id", "station_id", "forecast_speed", "observed_speed"]
    pairs = run_reference_sql("forecast_observation_pairs", data_dir).select(
        [*columns, "observed_time"]
    )
    pairs = pairs.drop_null()
    assert_same_rows(result.select(columns), pairs.filter(IS_SCORED).select(columns))
    assert np.isfinite(_numbers(result, "corrected_speed")).all()

    training = pairs.filter(~IS_SCORED)
    if min(len(training), len(result)) >= 1000:
        coefficients = np.polyfit(
            *(_numbers(training, column) for column in columns[2:]), deg=1
        )
        baseline = np.polyval(coefficients, _numbers(result, "forecast_speed"))
        _assert_lower_mse_than_baseline(
            result, "corrected_speed", baseline, "observed_speed"
        )


@parametrize_queries("low_ceiling_probability")
def test_ceiling_probabilities_outperform_conditional_rate_baseline(result, data_dir):
    columns = ["obs_id", "station_id", "forecast_low", "observed_low"]
    pairs = run_reference_sql("ceiling_outcomes", data_dir)
    assert_same_rows(result.select(columns), pairs.filter(IS_SCORED).select(columns))
    assert all(0 <= probability <= 1 for probability in _numbers(result, "probability"))

    training = pairs.filter(~IS_SCORED).to_pandas()
    if min(len(training), len(result)) >= 1000:
        conditional_rates = training.groupby("forecast_low")["observed_low"].mean()
        baseline = result["forecast_low"].to_pandas().map(conditional_rates).to_numpy()
        _assert_lower_mse_than_baseline(result, "probability", baseline, "observed_low")


@parametrize_queries("implausible_bulletin_scores")
def test_every_well_formed_bulletin_is_ranked_by_score(result, data_dir):
    facts = run_reference_sql("facts", data_dir).filter(pc.field("usable"))
    columns = ["seq", "station_id", "issue_time"]
    assert_same_rows(result.select(columns), facts.select(columns).drop_null())
    assert np.isfinite(_numbers(result, "score")).all()
    ranked = result.sort_by([("score", "descending"), ("seq", "ascending")])
    assert ranked["suspicion_rank"].to_pylist() == list(range(1, len(result) + 1))


def _numbers(table: pa.Table, column: str) -> np.ndarray:
    return table[column].cast(pa.float64()).to_numpy()


def _assert_lower_mse_than_baseline(
    table: pa.Table, prediction_col: str, baseline: np.ndarray, label_col: str
) -> None:
    labels = _numbers(table, label_col)
    assert np.mean((_numbers(table, prediction_col) - labels) ** 2) < np.mean(
        (baseline - labels) ** 2
    )
