"""Build and maintain hourly summary tables from forecast bulletins."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hourcast.jobs import (
    bulletin_store,
    calibration,
    feed_hours,
    feed_loading,
    maintenance,
    publishing,
    serving,
    withdrawal,
)
from hourcast.queries import catalog
from hourcast.session import build_session
from hourcast.sources.inputs import scan_bulletins
from hourcast.streaming import busts, feed, monitor, resends, sessions, summary


def run_query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a named query on a data directory; preview the result or write it to a new directory."""
    queries = catalog()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[name](spark, data_dir), output)


def run_sql(
    spark: SparkSession, source: str, statement: str, *, output: str | None = None
) -> None:
    """Run SQL against the bulletin views; preview the result or write it to a new directory."""
    serving.create_views(scan_bulletins(spark, source))
    _write_or_show(spark.sql(statement), output)


# Each command's arguments and help text come from its function's signature and docstring.
COMMANDS: dict[str, Callable] = {
    "publish-hours": publishing.publish_hourly_summary,
    "publish-stations": publishing.publish_station_summary,
    "publish-runs": publishing.append_monthly_runs,
    "publish-feed": feed_loading.publish_feed_summary,
    "publish-files": feed_hours.publish_file_summary,
    "append-feed": feed_hours.append_feed_summary,
    "append-stations": publishing.append_station_summary,
    "load": maintenance.load_bulletins,
    "merge": maintenance.merge_recomputed,
    "withdraw": withdrawal.withdraw_listed,
    "backfill": maintenance.backfill_month,
    "migrate": maintenance.migrate_legacy_table,
    "compact": maintenance.compact_table,
    "retired": maintenance.list_retired,
    "validate": bulletin_store.validate,
    "purge": bulletin_store.purge_superseded,
    "feed-archive": feed_loading.archive_files,
    "feed-restore": feed_loading.restore_files,
    "feed-manifest": feed_loading.record_manifest,
    "feed-ingest": feed_loading.ingest_lines,
    "feed-merge": feed_loading.merge_into_store,
    "export": serving.export_station_days,
    "coverage": serving.store_daily_coverage,
    "calibrate-wind": calibration.calibrate_wind_speed,
    "calibrate-ceiling": calibration.calibrate_low_ceiling,
    "stream-hours": summary.update_hourly_summary,
    "stream-files": summary.update_from_files,
    "stream-stations": summary.update_station_summary,
    "stream-feed": feed.route_lines,
    "stream-resends": resends.pass_first_copies,
    "stream-monitor": monitor.update_issue_counts,
    "stream-sessions": sessions.track_sessions,
    "stream-busts": busts.update_alerts,
    "query": run_query,
    "sql": run_sql,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is given."""
    options = vars(build_parser("hourcast", __doc__, COMMANDS).parse_args(argv))
    job = options.pop("job")
    settings = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hourcast").setLevel(logging.INFO)
    # Jobs persist their tables between runs; named queries use only scratch tables.
    catalog_impl = "in-memory" if job is run_query else "hive"
    settings.setdefault("spark.sql.catalogImplementation", catalog_impl)
    result = job(spark or build_session(settings=settings), **options)
    if isinstance(result, list):
        print(*result, sep="\n")


def build_parser(
    prog: str, description: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing all parameters except the session."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_job_argument(subparser, parameter)
    return parser


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    value_type = int if parameter.annotation is int else str
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=value_type)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(option, type=value_type, default=parameter.default)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)
