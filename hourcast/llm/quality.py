"""Filter documents by heuristic quality rules, and whole hosts by their document failure rate.

Each host's failure rate is shrunk towards the mean across hosts using a beta prior fitted to the
corpus. This keeps a small site from being rejected for two bad pages, while a large content farm
is still rejected despite a few good ones.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
)

from hourcast.llm.frames import (
    WORD_PATTERN,
    prefiltered_anti_join,
    document_key,
    index_array,
    skew_join,
    keyed_rows,
    materialize,
    bind_once,
    text_or_empty,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]+"
_WINDOW_WORDS = 3

# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; any failure counts against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2, 15)
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """Pseudo-counts of failed and passed documents, added to every host's observed counts."""

    failed: float
    passed: float


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, :data:`MEASURES` and quality flags for every row.

    ``base_failed`` flags too few words or too much repetition, which includes null and empty texts.
    ``rule_failed`` flags any rule violation. ``host_failure_rate`` is the smoothed fraction of such
    rows per value of the ``host`` column. A row is ``kept`` unless it is ``base_failed`` or that
    rate exceeds the threshold; values equal to a threshold pass. Rows with a null host have no rate
    and are evaluated individually. Duplicate rows are counted separately.
    """
    result_cols = "base_failed", "kept", "rule_failed", "host", "host_failure_rate"
    return _evaluate_rules(docs, host, rules).select(
        "doc.doc_id", *MEASURES, *result_cols
    )


def drop_low_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with all their columns."""
    join_key = struct("doc", "host").alias("page")
    rejected = materialize(
        _evaluate_rules(docs, host, rules).filter(~col("kept")).select(join_key)
    )
    rows = keyed_rows(docs).withColumn("host", col("row")[host]).select(join_key, "row")
    return prefiltered_anti_join(rows, rejected, "page").select("row.*")


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` by the method of moments.

    Hosts are weighted equally so that a very large one can't dominate the fit. The sampling
    variance of small hosts is subtracted first; the less variance remains, the stronger the prior.
    """
    rate = col("failures") / col("documents")
    mean, variance, sampling_noise = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    mean, strength = mean or 0.0, _STRONGEST_PRIOR
    if 0 < mean < 1 and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _evaluate_rules(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    doc_stats = materialize(_compute_measures(docs, host)).withColumns(
        _failure_flags(rules)
    )
    counts = count("*").alias("documents"), count_if("rule_failed").alias("failures")
    host_stats = materialize(
        doc_stats.filter(isnotnull("host")).groupBy("host").agg(*counts)
    )
    prior = fit_prior(host_stats)
    rate = (col("failures") + prior.failed) / (col("documents") + sum(prior))
    host_failed = coalesce(rate > rules.max_host_failure_rate, lit(False))
    return skew_join(doc_stats, host_stats, "host", "documents", "left").withColumns(
        {
            "host_failure_rate": F.round(rate, 9),
            "kept": ~(col("base_failed") | host_failed),
        }
    )


def _failure_flags(rules: QualityRules) -> dict[str, Column]:
    n_words = col("n_words")
    min_length, max_length = rules.mean_word_length
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    secondary_failed = (
        (col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (col("n_dup_lines") > rules.max_dup_line_share * col("n_lines"))
        | ~col("word_chars").between(min_length * n_words, max_length * n_words)
    )
    return {"base_failed": base_failed, "rule_failed": base_failed | secondary_failed}


def _compute_measures(docs: DataFrame, host: str) -> DataFrame:
    text = text_or_empty()
    parsed = docs.select(
        document_key(docs).alias("doc"),
        docs[host].alias("host"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        (length(text) - length(regexp_replace(text, _SYMBOL_PATTERN, ""))).alias(
            "signs"
        ),
    )
    starts = index_array(size("words") - _WINDOW_WORDS + 1)
    parsed = parsed.withColumn(
        "windows", sort_array(transform(starts, _hashed_ngram_at))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("signs"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(),
    }
    return parsed.select(
        "doc", "host", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _ngram_at(start: Column) -> list[Column]:
    return [col("words")[start + offset] for offset in range(_WINDOW_WORDS)]


def _hashed_ngram_at(start: Column) -> Column:
    """Pack an n-gram's hash (upper 32 bits) and start index (lower 32 bits) into a long."""
    return shiftleft(F.hash(*_ngram_at(start)).cast("long"), 32) + start


def _count_repeated_words() -> Column:
    """Count the words covered by n-grams that occur more than once in the document.

    Sorting makes equal n-grams adjacent. They are sorted by hash first, which is fast, and only
    the few with a duplicate hash are then sorted by their text.
    """

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *_ngram_at(start)).alias("phrase"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return array(*(ngram["start"] + offset for offset in range(_WINDOW_WORDS)))

    candidates = _keep_adjacent_duplicates(
        col("windows"), lambda packed: shiftright(packed, 32)
    )
    starts = transform(candidates, lambda packed: packed.bitwiseAND(0xFFFFFFFF))
    sorted_ngrams = sort_array(transform(starts, build_ngram))
    repeated = bind_once(
        sorted_ngrams,
        lambda ngrams: _keep_adjacent_duplicates(ngrams, lambda ngram: ngram["phrase"]),
    )
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def _keep_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(element: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(get(sorted_array, index + offset)) for offset in (-1, 1)
        )
        return (key(element) == prev_key) | (key(element) == next_key)

    return F.filter(sorted_array, has_adjacent_duplicate)
