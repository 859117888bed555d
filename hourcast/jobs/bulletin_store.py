"""Validate raw bulletins and archive superseded ones."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hourcast.plans.bulletins import find_validation_errors, get_valid_bulletins
from hourcast.plans.versions import count_hours_won, with_retention_action
from hourcast.sources.inputs import scan_bulletins
from hourcast.storage.tables import Table

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The result of :func:`validate`."""

    accepted: Table
    quarantine: Table
    faults_per_reason: dict[str, int]


class PurgeResult(NamedTuple):
    """The result of :func:`purge_superseded`."""

    current: Table
    archive: Table
    decisions: DataFrame


def validate(spark: SparkSession, source: str, table: str) -> ValidationResult:
    """Write usable bulletins to a typed table and quarantine every validation error.

    Errors go to ``<table>_quarantine``. A bulletin that remains usable after an invalid value is
    nulled appears in both tables.
    """
    bulletins = scan_bulletins(spark, source)
    quarantine = Table.save(
        find_validation_errors(bulletins).hint("rebalance"), f"{table}_quarantine"
    )
    accepted = Table.save(get_valid_bulletins(bulletins), table)
    error_counts = dict(sorted(quarantine.read().groupBy("reason").count().collect()))
    log.info("Faults in %s: %s", source, error_counts)
    return ValidationResult(accepted, quarantine, error_counts)


def purge_superseded(spark: SparkSession, source: str, table: str) -> PurgeResult:
    """Copy current bulletins to a table and superseded ones to an archive.

    A bulletin is current if it ranks first for at least one station hour, so the current bulletins
    produce the same station summary as the full input. The rest go to ``<table>_archive``, and
    ``<table>_hours_won`` records the hours won by each current bulletin. The source is not modified.
    """
    bulletins = scan_bulletins(spark, source)
    hours_won = Table.save(count_hours_won(bulletins), f"{table}_hours_won")
    classified_df = with_retention_action(bulletins, hours_won.read())
    targets = {"archive": f"{table}_archive", "keep": table}
    tables = Table.save_apart(
        classified_df.select(*bulletins.columns, "action"), "action", targets
    )
    decisions = classified_df.select("seq", "hours_covered", "hours_won", "action")
    return PurgeResult(tables["keep"], tables["archive"], decisions)
