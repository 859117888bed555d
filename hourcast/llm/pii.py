"""Detect and redact PII using a span classifier trained with weak supervision.

Regexes generate candidate spans, and the labelers in :mod:`hourcast.llm.pii_labelers` vote on them.
Votes across the corpus are used to estimate labeler reliability and train the classifier. Valid
email and IP addresses, card numbers and international phone numbers are always reported; the
classifier adds names, secrets, street addresses and other kinds that regexes can't detect reliably.

Texts are scanned once and never shuffled, and no Python runs on the executors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    upper,
    when,
    zip_with,
)

from hourcast.llm import pii_labelers as labelers
from hourcast.llm.frames import extract_spans, keyed_rows, keyed_texts, materialize
from hourcast.llm.weak_labels import estimate_reliabilities, train_classifier

MIN_PROBABILITY = 0.6

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the classifier's weight for each vote and feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a candidate span is PII."""
        all_abstained = 1 - greatest(*(F.abs(name) for name in self.reliabilities))
        inputs = {name: col(name) for name in self.weights} | {"unvoted": all_abstained}
        log_odds = sum(weight * inputs[name] for name, weight in self.weights.items())
        return 1 / (1 + exp(-log_odds))


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return each candidate's ``doc``, ``kind``, ``start``, ``end``, and vote and feature columns.

    Matches of the same kind are leftmost and non-overlapping. Offsets are zero-based code points,
    and ``end`` is exclusive. Candidates from duplicate rows are returned once.
    """
    kinds = labelers.PII_KINDS
    prefilters = sorted({kind.trace for kind in kinds.values()})
    texts = keyed_texts(docs).withColumn(
        "has", array(*map(col("text").rlike, prefilters))
    )

    def extract_matches(name: str) -> Column:
        matches = regexp_extract_all("text", lit(kinds[name].pattern), 0)
        matches = when(col("has")[prefilters.index(kinds[name].trace)], matches)
        return struct(lit(name).alias("kind"), matches.alias("matches"))

    matches_by_kind = texts.select(
        "doc", "text", inline(array(*map(extract_matches, kinds)))
    )
    # The text between matches provides their context, and its length determines their offsets.
    gaps = labelers.per_kind(lambda kind: split("text", kind.pattern)).alias("gaps")
    segments = posexplode_outer(arrays_zip("matches", gaps)).alias("number", "piece")
    matches = (
        matches_by_kind.filter(size("matches") > 0)
        .select("doc", "kind", segments)
        .select(
            "doc",
            "kind",
            "number",
            col("piece.matches").alias("match"),
            length("piece.gaps").alias("skipped"),
            right("piece.gaps", lit(_CONTEXT_CHARS)).alias("before"),
        )
        .filter(isnotnull("match"))
        .distinct()
    )
    window = Window.partitionBy("doc", "kind").orderBy("number")
    spans = matches.withColumn(
        "end", F.sum(col("skipped") + length("match")).over(window)
    )
    model_inputs = labelers.vote_columns() | labelers.feature_columns()
    return spans.filter(
        labelers.per_kind(lambda kind: kind.valid(col("match")))
    ).select(
        "doc",
        "kind",
        (col("end") - length("match")).alias("start"),
        "end",
        *(expr.alias(name) for name, expr in model_inputs.items()),
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the model on all candidates, collecting only counts per vote and feature combination."""
    vote_cols = list(labelers.vote_columns())
    feature_cols = list(labelers.feature_columns())
    pattern_counts = sorted(
        candidates.groupBy(*vote_cols, *feature_cols).count().collect()
    )
    data = np.array(pattern_counts, float).reshape(
        -1, len(vote_cols) + len(feature_cols) + 1
    )
    votes = data[:, : len(vote_cols)]
    features = data[:, len(vote_cols) : -1]
    counts = data[:, -1]
    reliabilities = estimate_reliabilities(votes, counts)
    context_indices = [vote_cols.index(name) for name in labelers.CONTEXT_LABELERS]
    weights = train_classifier(votes, features, counts, reliabilities, context_indices)
    return SpanModel(
        dict(zip(vote_cols, reliabilities.tolist(), strict=True)),
        dict(
            zip([*vote_cols, "unvoted", *feature_cols], weights.tolist(), strict=True)
        ),
    )


def detect_pii(
    docs: DataFrame,
    model: SpanModel | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``start``, ``end``, ``kind``, ``probability``).

    If no ``model`` is given, one is fitted on ``docs``. Spans are sorted, and null or empty texts
    have none. Spans of different kinds may overlap, but the classifier never adds a span that is
    fully contained in another. Duplicate rows get the same spans.
    """
    spans = sort_array(collect_list(struct("start", "end", "kind", "probability")))
    by_doc = (
        _find_accepted_spans(docs, model, min_probability)
        .groupBy("doc")
        .agg(spans.alias("spans"))
    )
    joined = keyed_texts(docs).join(materialize(by_doc), "doc", "left")
    return joined.select("doc.doc_id", coalesce("spans", array()).alias("spans"))


def redact(
    docs: DataFrame,
    model: SpanModel | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace PII spans in ``text`` with placeholders like ``[EMAIL]``, preserving other columns.

    Overlapping spans get a single placeholder, from the first and longest. Null text stays null.
    """
    gap = struct(col("reached").alias("start"), col("start").alias("end"), "kind")
    gaps = sort_array(collect_list(when(col("start") >= col("reached"), gap)))
    by_doc = _find_accepted_spans(docs, model, min_probability).groupBy("doc")
    by_doc = materialize(by_doc.agg(gaps.alias("gaps"), F.max("end").alias("last_end")))

    def append_placeholder(gap_text: Column, gap: Column) -> Column:
        return concat(gap_text, lit("["), upper(gap["kind"]), lit("]"))

    text = col("row.text")
    segments = zip_with(extract_spans(text, col("gaps")), "gaps", append_placeholder)
    redacted = concat(array_join(segments, ""), substr(text, col("last_end") + 1))
    row = col("row").withField("text", when(isnull("gaps"), text).otherwise(redacted))
    return (
        keyed_rows(docs)
        .join(by_doc, "doc", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_accepted_spans(
    docs: DataFrame, model: SpanModel | None, min_probability: float
) -> DataFrame:
    """Return the accepted spans, with the maximum end offset of preceding spans as ``reached``."""
    candidates = materialize(find_candidates(docs))
    probability = (model or fit_span_model(candidates)).probability()
    always_reported = labelers.is_always_reported()
    accepted = candidates.withColumn("probability", F.round(probability, 6))
    accepted = accepted.filter(
        always_reported | (col("probability") >= min_probability)
    )

    window = Window.partitionBy("doc").orderBy(
        "start", desc("end"), ~always_reported, "kind"
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans = accepted.withColumn("reached", coalesce(prev_max_end, lit(0)))
    return spans.filter(always_reported | (col("end") > col("reached")))
