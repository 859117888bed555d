"""Test the disk usage of the deduplication operators on synthetic texts."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from hourcast.llm import frames, line_dedup, simhash
from tests.test_scaling import iter_executed_plan_nodes


@pytest.mark.parametrize(
    ("operator", "remaining"),
    [(line_dedup.drop_repeated_lines, 500), (simhash.drop_near_duplicates, 495)],
)
def test_unique_texts_are_not_shuffled(spark, settings, operator, remaining):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id", "md5(string(id % 495)) AS text"
    )
    deduped_df = operator(docs_df)
    shuffles = [
        node
        for node in iter_executed_plan_nodes(deduped_df)
        if node.nodeName() == "Exchange"
    ]
    assert all(
        node.metrics().apply("shuffleRecordsWritten").value() < 50 for node in shuffles
    )
    assert deduped_df.count() == remaining
    assert deduped_df.filter("text != ''").count() == 495


def test_temporary_table_files_are_deleted_on_exit(spark):
    with frames.stored_briefly(spark.range(10)) as df:
        paths = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert df.count() == 10
    assert paths and not any(path.exists() for path in paths)
