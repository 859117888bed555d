"""Test the corpus pipeline and the invariants shared by all document operators."""

import hashlib

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from hourcast.llm import pii, queries
from hourcast.llm.frames import materialize
from hourcast.llm.tokenizing import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_text
from tests.outcomes import listed

BENCHMARK_ITEM = random_text(100, 30)

# Column names that the operators also use, added to the input to catch name collisions.
CONFLICTING_COLUMNS = (
    "doc row copy host kept words lines line count fingerprint removed_lines spans kind item_id ids"
    " size shard position start n_words"
).split()

QUERIES = [
    queries.token_planes,
    queries.simhash_groups,
    queries.repeated_lines,
    queries.host_quality,
    queries.slot_shards,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.bpe_round_trip,
]


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_tables(rows):
        docs_df = make_df(spark, rows, "doc_id long, text string")
        docs_df = docs_df.selectExpr(
            "*", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
        )
        docs_df = docs_df.withColumns(
            {name: lit("own") for name in (*CONFLICTING_COLUMNS, "with.dot")}
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = make_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_drops_only_expected_rows(spark, data_folder):
    long_text = random_text(4, 30_000)
    rows = [
        (None, random_text(9)),
        *[(1, f"{random_text(1)}\nA shared footer.")] * 2,
        (2, f"A shared footer!\n{random_text(2)}"),
        (3, random_text(1)),
        (4, long_text),
        (5, f"{long_text} and three words"),
        (6, f"{random_text(6)} {BENCHMARK_ITEM}"),
        (7, "again and " * 50),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    data_dir = data_folder(rows)
    docs_df = input_df = queries.read_table(spark, data_dir)
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 5, 6],
        [1, 1, 2, 4, 5, 6],
        [1, 2, 4, 6],
        [1, 2, 4],
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert listed(docs_df, "doc_id") == [None, *expected]
        assert docs_df.dtypes == input_df.dtypes
        assert set(listed(docs_df, *CONFLICTING_COLUMNS)) == {
            ("own",) * len(CONFLICTING_COLUMNS)
        }

    texts = {None: random_text(9), 1: rows[1][1], 2: random_text(2), 4: long_text}
    expected_rows = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    assert listed(docs_df, "doc_id", "text", "n_chars") == expected_rows
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    assert len(encoded) == len(texts)
    for row in encoded:
        ids = tokenizer.encode(texts[row.doc_id]).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(ids)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        assert row[1:] == (ids, len(ids), *digests)


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize(
    "others", [[], [*enumerate(EDGE_CASE_TEXTS), (None, random_text(1))]]
)
def test_queries_preserve_row_count_with_conflicting_columns(
    spark, data_folder, query, others
):
    rows = [(None, None), *others] * 2
    assert query(spark, data_folder(rows)).toArrow().num_rows == len(rows)


def test_redaction_preserves_other_columns(spark, data_folder):
    docs_df = queries.read_table(spark, data_folder(enumerate(EDGE_CASE_TEXTS)))
    assert sorted(pii.redact(docs_df).collect()) == sorted(docs_df.collect())


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, data_folder, query):
    assert query(spark, data_folder([])).collect() == []
