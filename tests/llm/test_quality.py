"""Test document quality measures against brute force, and host-level quality filtering."""

import random
from collections import Counter

import pytest

from hourcast.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_sample_rows,
    split_words,
)
from tests.outcomes import listed

SCHEMA = "doc_id long, text string, source string"


def expected_measures(doc_id, text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    measures = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        *measures,
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def collect_measures(quality_df):
    return listed(quality_df, "doc_id", *quality.MEASURES, "base_failed")


def test_sample_matches_brute_force_and_no_host_is_dropped(spark, sample_dir):
    quality_df = queries.host_quality(spark, sample_dir)
    assert collect_measures(quality_df) == sorted(
        expected_measures(*row) for row in read_sample_rows(sample_dir)
    )
    assert quality_df.filter("kept = base_failed").isEmpty()


def test_edge_cases_and_duplicate_rows_match_brute_force(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n\n \nx\n \nx \n",
        random_text(1, 49),
        random_text(1, 50),
    ]
    texts += [
        half_repeated,
        f"{half_repeated} {random_text(1, 3)}",
        random_text(3, 50_000) + " la" * 50_000,
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] * 2
    actual = collect_measures(quality.evaluate_quality(make_df(spark, rows, SCHEMA)))
    assert actual == sorted(expected_measures(doc_id, text) for doc_id, text, _ in rows)


def test_drops_large_low_quality_host_but_keeps_small_one(spark):
    symbol_heavy_text = random_text(0).replace(" ", "$$ ")
    page_counts = {f"site {i}": (4, 16) for i in range(40)}
    page_counts |= {"farm": (80, 20), "tiny": (2, 1), None: (30, 1)}
    pages = [
        (text, host)
        for host, (num_bad, num_good) in page_counts.items()
        for text in [symbol_heavy_text] * num_bad + [random_text(1)] * num_good
    ]
    docs_df = make_df(
        spark, [(doc_id, *page) for doc_id, page in enumerate(pages)], SCHEMA
    )
    quality_df = quality.evaluate_quality(docs_df)
    assert listed(quality_df.filter("NOT kept"), "host") == ["farm"] * 100
    failure_rates = dict(listed(quality_df, "host", "host_failure_rate"))
    assert (
        failure_rates["site 0"]
        < failure_rates["tiny"]
        < 0.5
        < failure_rates["farm"]
        < 0.8
    )
    assert failure_rates[None] is None
    assert set(
        listed(quality.drop_low_quality(docs_df), "source")
    ) == page_counts.keys() - {"farm"}


def test_fit_prior_recovers_beta_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.randint(1, 60) for _ in range(20_000)]
    host_counts = [
        (rng.binomialvariate(size, rng.betavariate(2, 8)), size) for size in sizes
    ]
    prior = quality.fit_prior(
        make_df(spark, host_counts, "failures long, documents long")
    )
    assert prior == pytest.approx((2, 8), rel=0.1)
