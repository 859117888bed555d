"""Queries that ingest, parse and validate raw bulletins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourcast.jobs import bulletin_store, feed_loading
from hourcast.plans import bulletins, feed, quality
from hourcast.sources.inputs import (
    get_table_path,
    read_bulletins,
    read_feed_lines,
    read_stations,
)
from hourcast.sources.schemas import BULLETIN_TEXT_COLUMNS
from hourcast.storage.tables import Table
from hourcast.storage.workspace import Workspace


def first_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw bulletins."""
    return bulletins.preview(read_bulletins(spark, data_dir))


def typed_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bulletin with its time and wind fields parsed into typed columns."""
    return bulletins.typed(read_bulletins(spark, data_dir))


def cloud_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per bulletin and cloud layer."""
    return bulletins.layers(read_bulletins(spark, data_dir))


def issue_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all bulletins consecutively in issue order."""
    return bulletins.number_by_issue(read_bulletins(spark, data_dir))


def bulletin_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bulletins and return each quarantined validation failure."""
    table = Workspace(spark).table("typed_bulletins")
    validation_result = bulletin_store.validate(
        spark, get_table_path(data_dir, "bulletins"), table
    )
    return validation_result.quarantine.read().select("seq", "reason", "dropped")


def superseded_bulletin_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the bulletins into current and archived, and return each retention decision."""
    table = Workspace(spark).table("bulletins")
    purge_result = bulletin_store.purge_superseded(
        spark, get_table_path(data_dir, "bulletins"), table
    )
    return purge_result.decisions


def station_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sending station's registry status and its unusable, resent and late bulletins."""
    return quality.station_quality(
        read_bulletins(spark, data_dir), read_stations(spark, data_dir)
    )


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the status and parsed fields of each line."""
    table = Workspace(spark).table("raw_bulletins")
    ingest_result = feed_loading.ingest_lines(
        spark, get_table_path(data_dir, "feed_lines"), table
    )
    return (
        ingest_result.raw_bulletins.read()
        .withColumn("status", lit("ok"))
        .unionByName(ingest_result.quarantine.read(), allowMissingColumns=True)
        .select("line_id", "file_name", "status", *BULLETIN_TEXT_COLUMNS)
    )


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landed files from their archived lines and return a manifest of their contents."""
    workspace = Workspace(spark)
    source_path = get_table_path(data_dir, "feed_lines")
    landing_dir = workspace.path("landed")
    return feed_loading.restore_files(
        spark, source_path, landing_dir, workspace.table("manifest")
    ).read()


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types in the feed, whether or not the schema declares them."""
    return feed.detect_schema_drift(read_feed_lines(spark, data_dir))


def feed_merge_new_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the bulletin store and return each line's merge action."""
    store = Table.save(
        read_bulletins(spark, data_dir), Workspace(spark).table("bulletins")
    )
    report = feed_loading.merge_into_store(
        spark, get_table_path(data_dir, "feed_lines"), store.name
    )
    return report.read().select("line_id", "action", "known_seq", "first_line_id")
