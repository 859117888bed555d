"""Test PII detection and redaction. All names, numbers, addresses and keys here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from hourcast.llm import pii, queries
from hourcast.llm.weak_labels import estimate_reliabilities
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.outcomes import listed


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 16 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def expected_regex_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_detected_spans(spark, texts, model=None):
    rows = sorted(
        pii.detect_pii(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    return [[(span.kind, span.start, span.end) for span in row.spans] for row in rows]


def generate_labelled_texts(seed, count):
    """Yield ``(text, spans)`` pairs with one candidate each; ``spans`` is empty unless it is PII."""
    rng = random.Random(seed)
    for i in range(count):
        key = f"{rng.getrandbits(160):040x}"
        surname = random_text(i, 1).replace("ß", "b").title()
        kind, prefix, candidate = rng.choice(
            [
                (
                    "person",
                    "we met ",
                    f"{rng.choice(['Anna', 'José', 'Klaus'])} {surname}",
                ),
                ("person", "Dear ", f"Zed {surname}"),
                ("secret", "api_key = '", key),
                ("national_id", "SSN: ", f"{rng.randint(100, 600)}-12-{1000 + i}"),
                ("local_phone", "call us on ", f"({rng.randint(200, 999)}) 555-0142"),
                ("street_address", "lives at ", f"{rng.randint(1, 99)} Elm Street"),
                ("spelled_email", "write to ", "zed [at] example [dot] org"),
                (None, "commit ", key),
                (None, "near ", "Saint Paul Hospital"),
                (None, "the ", f"Green {surname}"),
                (None, "order ", f"9{rng.randint(10, 99)}-12-3456"),
                (None, "in ", f"a-long-file-name-of-{i}"),
            ]
        )
        prefix = f"{random_text(i, 8)} {prefix}"
        spans = [(kind, len(prefix), len(prefix + candidate))] if kind else []
        yield f"{prefix}{candidate}, {random_text(-i, 8)}", spans


def test_sample_report_contains_regex_matches_and_secrets(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir))
    report = queries.personal_data(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = expected_regex_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        secret_matches = re.finditer("[0-9a-fA-F]{40}", texts[row.doc_id])
        assert row.spans == ",".join(
            serialized_spans + [f"secret:{m.start()}:{m.end()}" for m in secret_matches]
        )


def test_fuzzed_and_edge_case_texts_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        "4111 1111 1111 1111",
        "1.2",
        "255",
        "256",
        "0",
        "+1",
        "a@b.c",
        "😀",
        *"..@- (x_%+",
    ]
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    texts.append("000000000000001.2.3.4 99999999999.2.3.4 1.2.3.4.5.6.7.8")
    actual = collect_detected_spans(spark, texts)
    regex_spans = [
        sorted(span for span in spans if span[0] in REFERENCE_PATTERNS)
        for spans in actual
    ]
    assert regex_spans == [sorted(expected_regex_spans(text)) for text in texts]
    assert {
        span[0] for spans in regex_spans for span in spans
    } == REFERENCE_PATTERNS.keys()


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "+1" + "(" * 300_000,
    ]
    actual = collect_detected_spans(
        spark, [*long_runs, "a@b" + ".c" * 150_000, "a@b.c " * 20_000]
    )
    assert actual[:5] == [[], [], [], [], [("email", 0, 300_003)]]
    assert actual[5] == [("email", start, start + 5) for start in range(0, 120_000, 6)]


def test_classifier_accuracy_on_held_out_texts(spark):
    train_df = make_documents_df(
        spark, enumerate(text for text, _ in generate_labelled_texts(1, 1500))
    )
    model = pii.fit_span_model(pii.find_candidates(train_df))
    texts, expected = zip(*generate_labelled_texts(2, 400), strict=True)
    actual = collect_detected_spans(spark, texts, model)
    assert sum(a == b for a, b in zip(actual, expected, strict=True)) >= 0.95 * len(
        texts
    )


def test_expectation_maximisation_recovers_labeler_reliabilities():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 5)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_redaction_merges_overlapping_spans_and_handles_duplicate_rows(spark):
    rows = [(None, "😀 Mail 10.0.0.7@example.org or +1 (202) 555-0142.")] * 2
    rows += [(1, None), (2, "ok")]
    redacted = listed(pii.redact(make_documents_df(spark, rows)), "doc_id", "text")
    assert redacted == [(None, "😀 Mail [EMAIL] or [PHONE].")] * 2 + rows[2:]


def test_redacts_every_email_in_long_text(spark):
    lines = [f"😀 {i} écrit à {{}} hier.\n" for i in range(30_000)]
    text = "".join(line.format("a@example.org") for line in lines)
    redacted = listed(pii.redact(make_documents_df(spark, [(1, text)])), "text")
    assert redacted == ["".join(line.format("[EMAIL]") for line in lines)]
