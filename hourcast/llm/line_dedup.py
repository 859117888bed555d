"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines within edit distance ``k`` become equal after deleting at most ``k`` characters from each
(Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). Lines are therefore
matched on the hashes of their deletion variants, then verified by Levenshtein distance.

Generating a variant per character is expensive, so two lossless filters run first: exact duplicates
are reduced to their first occurrence, and lines that share none of their ``k + 1`` segments with
another line are pruned. Only distinct lines are compared, so the number that share a variant is
bounded by the alphabet size rather than the corpus size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    array_size,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    getbit,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    md5,
    overlay,
    posexplode,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from hourcast.llm.frames import (
    WORD_PATTERN,
    index_array,
    skew_join,
    keyed_rows,
    keyed_texts,
    prefiltered_left_join,
    chunk_text,
    prefiltered_semi_join,
    materialize,
    stored_briefly,
    bind_once,
)
from hourcast.operators.reuse import evaluate_once, filter_once

MAX_EDITS = 1

# Lines whose lengths round down to the same multiple of this are segmented the same way.
_LENGTH_STEP = 4

# Lines are hashed and trimmed in blocks of this many code points.
_BLOCK_CHARS = 32


def drop_repeated_lines(docs: DataFrame, *, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove duplicate lines from each document's ``text``, preserving all other columns.

    A line is removed if any earlier line, ordered by ``doc_id`` and then position, is within
    ``max_edits`` code point insertions, deletions or substitutions, even if that line is also
    removed. Lines are split on line feeds, and blank lines are always kept. Every row is returned,
    even if no lines remain, and null text stays null. Duplicate rows count as one document and get
    the same result; different texts with the same id are ordered by hash. The cost of a line that
    shares a segment grows as its length to the power of ``max_edits``.
    """
    cleaned = col("row").withField("text", _deduplicated_text()).alias("row")
    return _with_duplicate_lines(docs, max_edits).select(cleaned).select("row.*")


def line_report(docs: DataFrame, *, max_edits: int = MAX_EDITS) -> DataFrame:
    """Report the changes :func:`drop_repeated_lines` makes to each row.

    The columns are ``doc_id``, the remaining ``text``, the original ``n_lines``, the zero-based
    ``removed_lines``, and ``n_edited``, the number of removed lines that were not exact duplicates.
    """
    return _with_duplicate_lines(docs, max_edits).select(
        "doc.doc_id",
        _deduplicated_text().alias("text"),
        coalesce(array_size(split("row.text", "\n")), lit(0))
        .cast("long")
        .alias("n_lines"),
        coalesce("removed_lines", array()).alias("removed_lines"),
        coalesce("n_edited", lit(0)).alias("n_edited"),
    )


def _deduplicated_text() -> Column:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(index_array(size(lines)), "removed_lines")
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    unchanged = when(isnull("removed_lines"), col("row.text"))
    return unchanged.otherwise(bind_once(split("row.text", "\n"), rebuild_text))


def _with_duplicate_lines(docs: DataFrame, max_edits: int) -> DataFrame:
    if max_edits < 0:
        raise ValueError("max_edits can't be negative.")
    numbered_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    nonblank_lines = (
        keyed_texts(docs)
        .select("doc", numbered_lines)
        .filter(col("line").rlike(WORD_PATTERN))
        .select(struct("doc", "line_no").alias("place"), "line")
    )
    hashes = unhex(md5("line")).alias("digest"), _pieces(max_edits).alias("pieces")
    hashed = nonblank_lines.withColumn("length", length("line")).select(
        "place", *hashes
    )
    agg_exprs = F.min("place").alias("first"), any_value("pieces").alias("pieces")
    count = F.count("*").alias("copies")
    with (
        stored_briefly(hashed) as lines,
        stored_briefly(
            lines.groupBy("digest").agg(*agg_exprs, count)
        ) as distinct_lines,
    ):
        duplicate_groups = distinct_lines.filter("copies > 1").drop("pieces")
        matched = skew_join(lines.drop("pieces"), duplicate_groups, "digest", "copies")
        exact_duplicates = materialize(matched.filter("place > first").select("place"))
        candidates = _find_candidate_lines(nonblank_lines, distinct_lines)

    near_duplicates = _find_near_duplicate_lines(candidates, max_edits)
    duplicates = exact_duplicates.select(
        "place.*", lit(False).alias("edited")
    ).unionByName(near_duplicates.select("place.*", lit(True).alias("edited")))
    by_document = duplicates.groupBy("doc").agg(
        sort_array(collect_set("line_no")).alias("removed_lines"),
        count_if("edited").alias("n_edited"),
    )
    return prefiltered_left_join(keyed_rows(docs), materialize(by_document), "doc")


def _pieces(max_edits: int) -> Column:
    """Hash segments of ``line`` so that any line within ``max_edits`` shares at least one hash.

    One of the shorter line's ``max_edits + 1`` segments must be unedited. The first is anchored to
    the start, the last to the end, and those in between shift by at most ``max_edits`` positions.
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        length_bucket = expr(f"greatest(length - {length_diff}, 0) DIV {_LENGTH_STEP}")
        width = (length_bucket * _LENGTH_STEP / (max_edits + 1)).cast("int")
        starts = [(0, lit(0)), (max_edits, col("length") - width)]
        for i in range(1, max_edits):
            starts += [
                (i, width * i + shift) for shift in range(-max_edits, max_edits + 1)
            ]
        for i, start in starts:
            hashes.append(xxhash64(lit(i), substring("line", start + 1, width)))
    return array_distinct(array(*hashes))


def _find_candidate_lines(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return each distinct ``line`` that may have a near duplicate, with its first ``place``."""
    segments = distinct.select(
        col("first").alias("place"), explode("pieces").alias("piece")
    )
    shared_segments = materialize(segments.groupBy("piece").count().filter("count > 1"))
    locations = materialize(
        skew_join(segments, shared_segments, "piece", "count").select("place")
    )
    return materialize(prefiltered_semi_join(lines, locations, "place").distinct())


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct lines, return the ``place`` of each within ``max_edits`` of an earlier one."""
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = _generate_deletion_variants(
        lines.repartition(num_partitions, "place"), max_edits
    )
    line_id = xxhash64("place")
    is_shared = (F.min(line_id) < F.max(line_id)).alias("shared")
    flagged = variants.groupBy("variant").agg(is_shared)
    shared = materialize(
        prefiltered_semi_join(
            variants, materialize(flagged.filter("shared")), "variant"
        )
    )

    partners = lines.select(
        col("place").alias("partner"), col("line").alias("partner_line")
    )
    pairs = (
        _find_earliest_matches(shared, max_edits)
        .join(lines, "place")
        .join(partners, "partner")
    )
    trimmed = _trim_and_reverse(_trim_and_reverse(pairs))
    verified = filter_once(trimmed, levenshtein("line", "partner_line", max_edits) >= 0)
    return verified.select("place").distinct()


def _trim_and_reverse(pairs: DataFrame) -> DataFrame:
    """Strip the common prefix blocks from both lines and reverse the remainders.

    Trimming speeds up the Levenshtein distance, whose cost is quadratic in the remaining length.
    """
    line_cols = ("line", "partner_line")
    left, right = (_split_into_blocks(col(name)) for name in line_cols)
    num_prefix_blocks = (
        array_position(zip_with(left, right, lambda a, b: a == b), False) - 1
    )
    with_start = evaluate_once(pairs, "start", num_prefix_blocks * _BLOCK_CHARS + 1)
    return with_start.withColumns(
        {name: reverse(substr(name, "start")) for name in line_cols}
    )


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each line's deletion neighbourhood: ``variant`` hashes and deleted positions ``gaps``.

    Deletions are applied left to right, so a gap's position is also its position in the variant.
    """
    texts = lines.select("place", "line", array().cast("array<int>").alias("gaps"))
    hashes = transform(
        _split_into_blocks(col("line")), lambda block, i: xxhash64(i, block)
    )
    line_hash = aggregate(hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))
    variant_dfs = [texts.select("place", line_hash.alias("variant"), "gaps")]
    for _ in range(max_edits):
        variant_dfs.append(_hashed_deletions(texts))
        positions = texts.withColumn("gap", explode(index_array(length("line"))))
        texts = _append_gap(
            positions, _delete_char(col("line"), col("gap")).alias("line")
        )
    return reduce(DataFrame.unionByName, variant_dfs)


def _hashed_deletions(texts: DataFrame) -> DataFrame:
    """Hash every variant with one more character deleted, without building the full string.

    A text's hash is the XOR of its block hashes. Blocks before the deletion are unchanged and those
    after it are shifted by one character, so only one block is hashed per variant.
    """
    original = _split_into_blocks(col("line"))
    shifted = _split_into_blocks(substr("line", lit(2)))
    block_pairs = arrays_zip(original.alias("own"), shifted.alias("shifted"))
    blocks = (
        texts.filter("line != ''")
        .select("place", "gaps", posexplode(block_pairs).alias("block", "sides"))
        .filter(isnotnull("sides.shifted"))
    )
    line_window = Window.partitionBy("place", "gaps").orderBy("block")

    def xor_hashes(field: str, frame_end: int) -> Column:
        frame = line_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return coalesce(
            bit_xor(xxhash64("block", f"sides.{field}")).over(frame), lit(0)
        )

    suffix = xor_hashes("shifted", Window.unboundedFollowing).bitwiseXOR(
        xor_hashes("shifted", 0)
    )
    window = concat(substring("sides.own", 1, 1), "sides.shifted")
    windows = blocks.withColumns(
        {"rest": xor_hashes("own", -1).bitwiseXOR(suffix), "window": window}
    )
    positions = windows.withColumn("at", explode(index_array(length("window") - 1)))
    edited_block_hash = xxhash64("block", _delete_char(col("window"), col("at")))
    variant = col("rest").bitwiseXOR(edited_block_hash).alias("variant")
    gap = col("block") * _BLOCK_CHARS + col("at")
    return _append_gap(positions.withColumn("gap", gap), variant)


def _append_gap(positions: DataFrame, output_col: Column) -> DataFrame:
    in_order = positions.filter(col("gap") >= coalesce(array_max("gaps"), lit(0)))
    return in_order.select(
        "place", output_col, concat("gaps", array("gap")).alias("gaps")
    )


def _delete_char(text: Column, position: Column) -> Column:
    return overlay(text, lit(""), position + 1, 1)


def _split_into_blocks(text: Column) -> Column:
    """Split ``text`` into blocks, appending a line feed so there is always a final block."""
    return chunk_text(concat(text, lit("\n")), _BLOCK_CHARS)


def _find_earliest_matches(variants: DataFrame, max_edits: int) -> DataFrame:
    """Pair each ``place`` with the earliest ``partner`` sharing a variant within ``max_edits``.

    A gap common to both lines is one substitution, and any other gap is one insertion. Grouping by
    the common gaps therefore finds the earliest match with a ``min``, without enumerating pairs.
    """
    subset_masks = explode(index_array(expr("shiftleft(1, size(gaps))")))
    common_gaps = F.filter("gaps", lambda _, i: getbit("choice", i) == 1)
    candidates = variants.withColumn("choice", subset_masks).withColumn(
        "common", common_gaps
    )
    candidates = candidates.select(
        "place",
        xxhash64("variant", "common").alias("meeting"),
        (size("gaps") - size("common")).alias("own_gaps"),
        (max_edits - size("gaps")).alias("spare_edits"),
    )
    earliest = [
        F.min(when(col("own_gaps") <= n, col("place"))) for n in range(max_edits + 1)
    ]
    buckets = candidates.groupBy("meeting").agg(array(*earliest).alias("earliest"))
    partner = col("earliest")[col("spare_edits")].alias("partner")
    pairs = candidates.join(materialize(buckets), "meeting").select("place", partner)
    return pairs.filter("partner < place").distinct()
