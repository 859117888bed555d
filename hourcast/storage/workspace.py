"""Scratch space for running a job without specifying output locations."""

from pyspark.sql import SparkSession

from hourcast.functions.literals import sql_string_literal
from hourcast.session import get_checkpoint_dir
from hourcast.storage.folders import Folder


class Workspace:
    """A temporary folder in the shared checkpoint directory, with a catalog schema stored in it.

    The folder exists until the Spark application exits, so results can be read from it lazily. Use
    it with Spark's in-memory catalog; a persistent catalog would retain the orphaned schema.
    """

    def __init__(self, spark: SparkSession):
        checkpoint_dir = get_checkpoint_dir(spark)
        self._spark = spark
        self._name = Folder(spark, checkpoint_dir).create_scratch("hourcast_")
        self._folder = f"{checkpoint_dir}/{self._name}"

    def path(self, name: str) -> str:
        """Return a path inside the workspace."""
        return f"{self._folder}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a workspace table, creating the catalog schema if needed."""
        location = sql_string_literal(self.path("tables"))
        self._spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._name} LOCATION {location}")
        return f"{self._name}.{name}"
