"""Test benchmark decontamination with injected leaks and a reference Smith-Waterman alignment."""

import random
import re

import numpy as np
import pytest

from hourcast.llm import decontamination, queries
from hourcast.llm.alignment import align
from hourcast.operators.lookup import lookup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_text,
    read_sample_rows,
)
from tests.outcomes import listed

BENCHMARK_ITEM = random_text(100, 30)
CHINESE_TEXT = "这是一个为了测试而编造的问题"


def make_benchmark_df(spark, *texts):
    return make_df(spark, enumerate(texts), "item_id long, text string")


def reference_score(a, b):
    row, best_score = [0] * (len(b) + 1), 0
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if x == y else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def perturb_words(text, rng, edit_rate):
    """Replace, delete or insert after each word with probability ``edit_rate``."""
    replacements = (rng.choice(["other", "", f"{word} extra"]) for word in text.split())
    word_pairs = zip(text.split(), replacements, strict=True)
    return " ".join(new if rng.random() < edit_rate else old for old, new in word_pairs)


@pytest.mark.parametrize("seed", range(30))
def test_alignment_matches_reference_smith_waterman(seed):
    rng = np.random.default_rng(seed)
    item = rng.integers(0, 5, seed)
    passage = rng.integers(0, 5, rng.integers(0, 60))
    alignment = align(item, passage)
    assert alignment.score == reference_score(item, passage)
    assert alignment.score == reference_score(
        item, passage[alignment.start : alignment.end]
    )


def test_sample_leaks_match_verbatim_search(spark, sample_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [
        (item_id, normalize(text))
        for item_id, text in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in sorted(read_sample_rows(sample_dir))
    ]
    expected = [
        (doc_id, [i for i, item in items if item in text]) for doc_id, text in texts
    ]
    assert (
        listed(queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_ids")
        == expected
    )
    assert any(item_ids for _, item_ids in expected)


def test_fuzzy_match_scores_equal_reference_alignment(spark):
    rng = random.Random(1)
    items = [random_text(100 + i, 20 + i) for i in range(30)]
    texts = [
        f"{random_text(n, 150)} {perturb_words(items[n], rng, 0.2)} {random_text(-n)}"
        for n in range(30)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    matches_df = decontamination.find_benchmark_matches(
        docs_df, make_benchmark_df(spark, *items)
    )
    scores = [
        reference_score(item.split(), text.split()) for item, text in zip(items, texts)
    ]
    expected = [
        (n, n, score) for n, score in enumerate(scores) if score >= min(26, 20 + n)
    ]
    assert listed(matches_df, "doc.doc_id", "item_id", "score") == expected
    assert len(expected) > 25


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_flags_only_injected_leaks_among_edge_cases(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setitem(lookup.__kwdefaults__, "broadcast_limit", broadcast_limit)
    reformatted_item = ", ".join(BENCHMARK_ITEM.title().split()).replace("Ss", "ß")
    leaks = {
        1: (f"😀 {random_text(1, 60_000)} “", reformatted_item, f"” {random_text(2)}"),
        2: ("", " ".join(BENCHMARK_ITEM.split()[5:18]), ""),
        3: ("前言。", CHINESE_TEXT, "结束"),
        None: ("", BENCHMARK_ITEM, ""),
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(BENCHMARK_ITEM.split()[5:13]),
        " ".join(sorted(BENCHMARK_ITEM.split())),
        "Two words",
    ]
    rows = [
        *((doc_id, "".join(parts)) for doc_id, parts in leaks.items()),
        *enumerate(clean_texts, 10),
    ]
    benchmark_df = make_benchmark_df(
        spark, BENCHMARK_ITEM, f"{BENCHMARK_ITEM}!", None, "", "two words", CHINESE_TEXT
    )
    results = decontamination.flag_contaminated(
        make_documents_df(spark, rows * 2), benchmark_df
    ).collect()
    assert len(results) == 2 * len(rows)
    for row in results:
        assert row.contaminated == (row.doc_id in leaks)
        if row.contaminated:
            prefix, leaked_text, _ = leaks[row.doc_id]
            assert (row.start, row.end) == (len(prefix), len(prefix + leaked_text))
            assert (
                row.item_ids
                == [row.item_id]
                == [5 if leaked_text == CHINESE_TEXT else 0]
            )


def test_detects_item_present_in_most_documents(spark):
    rows = [
        (n, f"{random_text(n, 10)} {BENCHMARK_ITEM if n % 4 else ''}")
        for n in range(400, 800)
    ]
    cleaned_df = decontamination.drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEM)
    )
    assert listed(cleaned_df, "doc_id") == list(range(400, 800, 4))


def test_empty_benchmark_keeps_all_documents(spark):
    docs_df = make_documents_df(spark, [(1, BENCHMARK_ITEM)])
    assert (
        decontamination.drop_contaminated(docs_df, make_benchmark_df(spark)).count()
        == 1
    )
