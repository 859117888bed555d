"""Build the hourly summary across all stations directly from feed records."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hourcast.jobs.summary_tables import (
    HOUR_COLUMNS,
    SummaryTable,
    ensure_summary_table,
)
from hourcast.operators.reuse import cached
from hourcast.plans import feed
from hourcast.plans.summary import summarise
from hourcast.sources.feed_files import read_feed_folder
from hourcast.sources.inputs import scan_feed_lines
from hourcast.storage.compaction import compact
from hourcast.storage.tables import Table

# Columns stored in the quarantine table for lines read from files.
FILE_LINE_COLUMNS = ("file_name", "raw_line")


def publish_file_summary(spark: SparkSession, source: str, table: str) -> SummaryTable:
    """Append one row per hour from a JSON Lines file or directory, then compact the table.

    Records use the feed's keys and have no sequence numbers. Ties between equally recent bulletins
    are broken by greatest file name, then by last line. Corrupt lines and unusable bulletins go to
    ``<table>_quarantine`` with their file name, raw text and rejection reason.
    """
    summary = ensure_summary_table(spark, table, *HOUR_COLUMNS)
    with cached(feed.parse_lines(read_feed_folder(spark, source))) as parsed_df:
        _quarantine(feed.get_rejected_lines(parsed_df, FILE_LINE_COLUMNS), table)
        summary.append(
            summary.pick(summarise(feed.to_bulletins(parsed_df), per_station=False))
        )
    compact(summary)
    return summary


def append_feed_summary(
    spark: SparkSession, source: str, table: str, *, carry: str = "", run_no: int = 0
) -> SummaryTable:
    """Append one row per hour from archived feed lines, adding extra JSON keys as new columns.

    ``carry`` is a comma-separated list of keys: ``visibility,windGust`` adds the columns
    ``visibility`` and ``wind_gust``. ``run_no`` defaults to the highest stored run number plus one.
    """
    keys = [key.strip() for key in carry.split(",") if key.strip()]
    return append_run(scan_feed_lines(spark, source), table, keys, run_no)


def append_run(
    lines: DataFrame, table: str, carry: Sequence[str] = (), run_no: int = 0
) -> SummaryTable:
    """Append an hourly summary of only these lines, with each top-ranked line's ``carry`` values.

    The schema evolves to include new columns even if there are no rows to append. Existing files
    are not rewritten, so older rows read null in those columns. The extra values are extracted only
    for the top-ranked lines and don't affect ranking.
    """
    keys_by_column = _map_keys_to_columns(carry)
    summary = ensure_summary_table(lines.sparkSession, table, "run_no", *HOUR_COLUMNS)
    run_no = run_no or (summary.read().agg(F.max("run_no")).first()[0] or 0) + 1
    with cached(feed.parse_lines(feed.deduplicate_lines(lines))) as parsed_df:
        _quarantine(feed.get_rejected_lines(parsed_df, lines.columns), table)
        hourly_df = summarise(feed.to_bulletins(parsed_df), per_station=False)
        extra_columns = (
            feed.extract_json_field(key).alias(name)
            for name, key in keys_by_column.items()
        )
        run_column = lit(run_no).alias("run_no")
        summary.append(
            hourly_df.select(run_column, *HOUR_COLUMNS, "year_month", *extra_columns),
            evolve=True,
        )
    return summary


def _map_keys_to_columns(keys: Sequence[str]) -> dict[str, str]:
    keys_by_column = {
        re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", key).lower(): key for key in keys
    }
    all_keys_valid = all(re.fullmatch(r"\w+", key, re.ASCII) for key in keys)
    collisions = keys_by_column.keys() & {"run_no", "hour", "year_month", *HOUR_COLUMNS}
    if not all_keys_valid or collisions or len(keys_by_column) < len(keys):
        raise ValueError(
            f"The keys {', '.join(keys)} don't give distinct new column names."
        )
    return keys_by_column


def _quarantine(rejected_df: DataFrame, table: str) -> None:
    quarantine = Table.ensure(
        rejected_df.sparkSession, f"{table}_quarantine", rejected_df.schema
    )
    quarantine.append(rejected_df.hint("rebalance"), evolve=True)
