"""Entry points for every report and job, each called as ``query(spark, data_dir)``.

Each query returns a DataFrame. Queries that run a job use new tables in a temporary
:class:`~hourcast.storage.workspace.Workspace` and return the job's output. The ``sql`` package
holds reference SQL implementations, which the tests run on DuckDB as an independent check.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourcast.queries import hourly, intake, reports, scoring, streams, tables


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (intake, hourly, reports, scoring, tables, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
