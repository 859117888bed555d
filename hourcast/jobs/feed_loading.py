"""Ingest the JSON feed from the relay gateways."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from hourcast.jobs.summary_tables import (
    STATION_HOUR_COLUMNS,
    SummaryTable,
    ensure_summary_table,
)
from hourcast.operators.bloom import split_by_bloom_filter
from hourcast.operators.numbering import with_row_number
from hourcast.operators.reuse import cached, checkpointed
from hourcast.plans import feed
from hourcast.plans.bulletins import RANK_COLUMNS
from hourcast.plans.summary import summarise_by_day
from hourcast.sources.feed_files import (
    assign_line_ids,
    read_feed_folder,
    restore_feed_folder,
    stored_names,
)
from hourcast.sources.inputs import scan_feed_lines
from hourcast.sources.schemas import BULLETIN_TEXT_COLUMNS, BULLETINS_SCHEMA
from hourcast.storage.folders import Folder
from hourcast.storage.tables import Table

LINEAGE_COLUMNS = ("line_id", "file_name", "landed_at")

# Maximum number of lines whose 8-byte fingerprints are broadcast to prefilter the bulletin store.
MAX_BROADCAST_LINES = 2_000_000


class FeedLoadResult(NamedTuple):
    """The result of :func:`ingest_lines`."""

    raw_bulletins: Table
    quarantine: Table


def archive_files(
    spark: SparkSession, folder: str, target: str, *, first_line_id: int = 1
) -> None:
    """Assign line ids to landed JSON Lines files and append them to the archive the feed jobs read.

    Ids continue from the highest archived id. Files that are already archived, matched by name and
    landing time, are skipped.
    """
    lines = read_feed_folder(spark, folder)
    if Folder(spark, target).any_file():
        archived_lines = scan_feed_lines(spark, target)
        first_line_id = max(
            first_line_id, (archived_lines.agg(F.max("line_id")).first()[0] or 0) + 1
        )
        archived_files = archived_lines.select("file_name", "landed_at").distinct()
        lines = lines.join(archived_files, archived_files.columns, "left_anti")
    assign_line_ids(lines, first_line_id).write.parquet(target, mode="append")


def ingest_lines(spark: SparkSession, source: str, table: str) -> FeedLoadResult:
    """Append ``ok`` feed lines to a raw bulletin table and the rest to ``<table>_quarantine``.

    The load is idempotent: line ids already in either table are skipped, so a redelivery, a rerun
    or a restart between the two writes adds no duplicates. The load fails if an existing id arrives
    from a different file.
    """
    parsed_df = feed.parse_lines(scan_feed_lines(spark, source))
    bulletin_columns = (*LINEAGE_COLUMNS, *BULLETIN_TEXT_COLUMNS)
    quarantine_columns = (*LINEAGE_COLUMNS, "status", "raw_line")
    load = FeedLoadResult(
        Table.ensure(spark, table, parsed_df.select(*bulletin_columns).schema),
        Table.ensure(
            spark, f"{table}_quarantine", parsed_df.select(*quarantine_columns).schema
        ),
    )
    lines = _filter_new_lines(
        feed.deduplicate_lines(scan_feed_lines(spark, source)), load
    )
    new_df = checkpointed(feed.parse_lines(lines))
    load.raw_bulletins.append(new_df.filter("status = 'ok'").select(*bulletin_columns))
    load.quarantine.append(new_df.filter("status != 'ok'").select(*quarantine_columns))
    return load


def publish_feed_summary(spark: SparkSession, source: str, table: str) -> SummaryTable:
    """Overwrite the table with the feed's station summary, with each row's source file and line.

    Corrupt lines and bulletins that aren't eligible for any hour go to ``<table>_quarantine`` with
    the rejection reason. Each row stores its bulletin's rank for comparison in later upserts.
    """
    lines = feed.deduplicate_lines(scan_feed_lines(spark, source))
    with cached(feed.parse_lines(lines)) as parsed_df:
        rejected_df = feed.get_rejected_lines(
            parsed_df, lines.columns, need_station=True
        )
        Table.save(rejected_df.hint("rebalance"), f"{table}_quarantine")
        summary = ensure_summary_table(
            spark, table, *STATION_HOUR_COLUMNS, *RANK_COLUMNS, "line_id", "file_name"
        )
        hourly_df = summarise_by_day(feed.to_bulletins(parsed_df), per_station=True)
        summary.replace(summary.pick(hourly_df, dated=True))
    return summary


def record_manifest(spark: SparkSession, folder: str, table: str) -> Table:
    """Save a manifest describing the contents of each JSON Lines file under a directory."""
    return Table.save(feed.build_file_manifest(read_feed_folder(spark, folder)), table)


def restore_files(spark: SparkSession, source: str, folder: str, table: str) -> Table:
    """Restore archived lines as files in a new directory and save a manifest of those files."""
    lines = scan_feed_lines(spark, source)
    name_mapping = stored_names(lines)
    restore_feed_folder(lines, name_mapping, folder)
    manifest = feed.build_file_manifest(read_feed_folder(spark, folder))
    restored_files = manifest.withColumnRenamed("file_name", "stored_name")
    return Table.save(
        name_mapping.join(restored_files, "stored_name").select(*manifest.columns),
        table,
    )


def merge_into_store(spark: SparkSession, source: str, table: str) -> Table:
    """Insert new feed bulletins into a bulletin table, continuing from its highest ``seq``.

    Returns ``<table>_last_merge``, which records the action taken for each ``ok`` line. Bulletins
    are matched on content only, so a rerun or a retry after a failure inserts no duplicates.
    """
    store = Table.ensure(spark, table, BULLETINS_SCHEMA)
    parsed_df = feed.parse_lines(feed.deduplicate_lines(scan_feed_lines(spark, source)))
    with cached(
        parsed_df.filter("status = 'ok'").select(
            *LINEAGE_COLUMNS, *BULLETIN_TEXT_COLUMNS
        )
    ) as lines:
        matched_df = feed.match_with_store(
            lines, _prefilter_stored_lines(store.read(), lines)
        )
        report = Table.save(matched_df, f"{table}_last_merge")
    last_seq = store.read().agg(F.max("seq")).first()[0] or 0
    inserts_df = with_row_number(
        report.read().filter("action = 'inserted'"), ["line_id"], "position"
    )
    store.append(
        inserts_df.selectExpr(
            f"position + {last_seq} AS seq",
            *BULLETIN_TEXT_COLUMNS,
            "landed_at AS received_at",
        )
    )
    return report


def _filter_new_lines(lines: DataFrame, load: FeedLoadResult) -> DataFrame:
    file_key = "struct(file_name, landed_at)"
    ingested_ids, quarantined_ids = (
        table.read().selectExpr("line_id", f"{file_key} AS known") for table in load
    )
    error_message = "concat('Line ', line_id, ' of ', file_name, ' is known from ', known.file_name, '.')"
    is_new = f"CASE WHEN known != {file_key} THEN raise_error({error_message}) ELSE known IS NULL END"
    return (
        lines.join(ingested_ids.union(quarantined_ids), "line_id", "left")
        .filter(is_new)
        .drop("known")
    )


def _prefilter_stored_lines(existing_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Reduce the store's shuffle using broadcast fingerprints, or a Bloom filter for large loads."""
    if lines.count() > MAX_BROADCAST_LINES:
        candidates, _ = split_by_bloom_filter(
            existing_df, lines, *BULLETIN_TEXT_COLUMNS
        )
        return candidates
    fingerprint = xxhash64(*BULLETIN_TEXT_COLUMNS).alias("fingerprint")
    incoming_fingerprints = broadcast(lines.select(fingerprint))
    return existing_df.select("*", fingerprint).join(
        incoming_fingerprints, "fingerprint", "left_semi"
    )
