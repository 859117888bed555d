"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from os.path import commonprefix

import pytest

from hourcast.llm import line_dedup, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_rows,
    split_words,
)
from tests.outcomes import listed


def is_within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return any(
        is_within_edit_distance(a[i:], b[j:], max_edits - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def expected_report(rows, max_edits):
    seen_by_length, report = {}, []
    for doc_id, text in sorted(rows):
        retained_lines, removed_indices = [], []
        for i, line in enumerate((text or "").split("\n")):
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            candidates = (
                other for length in lengths for other in seen_by_length.get(length, ())
            )
            if split_words(line) and any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            ):
                removed_indices.append(i)
            else:
                retained_lines.append(line)
            if split_words(line):
                seen_by_length.setdefault(len(line), set()).add(line)
        report.append((doc_id, text and "\n".join(retained_lines), removed_indices))
    return report


def add_typos(line, rng, num_edits):
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), rng.randrange(len(line) + 1)])
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def collect_report(report_df):
    return listed(report_df, "doc_id", "text", "removed_lines")


def test_sample_matches_brute_force(spark, sample_dir):
    actual = collect_report(queries.repeated_lines(spark, sample_dir))
    assert actual == expected_report(read_sample_rows(sample_dir), 1)


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_typos_and_edge_cases_match_brute_force(spark, edits):
    rng = random.Random(edits)
    originals = [
        "".join(rng.choices("aab é😀", k=length)) for length in range(1, 70, 2)
    ]
    lines = [
        add_typos(rng.choice(originals), rng, rng.randint(0, 4)) for _ in range(400)
    ]
    texts = [
        "\n".join(lines[i : i + 8]) for i in range(0, 400, 8)
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-99, 99), len(texts)), texts, strict=True))
    report_df = line_dedup.line_report(make_documents_df(spark, rows), max_edits=edits)
    assert collect_report(report_df) == expected_report(rows, edits)
    assert (sum(listed(report_df, "n_edited")) > 50) == (edits > 0)


def test_detects_single_edit_at_every_position(spark):
    rows = []
    for pos in range(101):
        for i, (inserted, num_deleted) in enumerate([("#", 0), ("#", 1), ("", 1)]):
            line = random_text(3 * pos + i)[:100]
            rows.append(
                (
                    len(rows),
                    f"{line}\n{line[:pos]}{inserted}{line[pos + num_deleted :]}",
                )
            )
    assert (
        listed(line_dedup.line_report(make_documents_df(spark, rows)), "removed_lines")
        == [[1]] * 303
    )


def test_transposition_counts_as_two_edits_despite_shared_variant(spark):
    long_text = random_text(1, 30_000)
    rows = enumerate(
        [
            f"{long_text} ab",
            f"{long_text} ba",
            f"{long_text[:90_000]}#{long_text[90_001:]} ab",
        ]
    )
    report_df = line_dedup.line_report(make_documents_df(spark, rows))
    assert listed(report_df, "doc_id", "n_edited") == [(0, 0), (1, 0), (2, 1)]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [(1, "first line\nsecond line")] * 2 + [(None, "second line!")]
    deduped_df = line_dedup.drop_repeated_lines(make_documents_df(spark, rows))
    assert listed(deduped_df, "doc_id", "text") == [
        (None, "second line!"),
        *[(1, "first line")] * 2,
    ]
