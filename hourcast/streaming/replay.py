"""Replay historical data through a streaming job to test it or backfill its tables."""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_micros

from hourcast.functions import utc
from hourcast.session import unsorted_write
from hourcast.storage.folders import Folder
from hourcast.storage.workspace import Workspace

Result = TypeVar("Result")


def replay(
    history: Mapping[str, DataFrame],
    arrival: str,
    run_job: Callable[[], Result],
    deliveries: int | list[str] = 3,
) -> Result:
    """Deliver each DataFrame in ``history`` to its inbox in arrival order and run the job.

    ``history`` maps new inbox folders to their rows, which are delivered unchanged. ``deliveries``
    is either the number of equal-length periods or the UTC times at which a new period starts. The
    job starts and stops once after each delivery; its last result is returned.
    """
    spark = next(iter(history.values())).sparkSession
    arrival_micros = unix_micros(utc.ntz_to_utc_timestamp(arrival))
    if isinstance(deliveries, int):
        arrivals_df = reduce(
            DataFrame.union, (df.select(arrival) for df in history.values())
        )
        bounds = [
            unix_micros(utc.ntz_to_utc_timestamp(f"{agg}({arrival})"))
            for agg in ("min", "max")
        ]
        first, last = (micros or 0 for micros in arrivals_df.agg(*bounds).first())
        cutoffs = [
            first + (last - first) * index // deliveries
            for index in range(1, deliveries)
        ]
    else:
        cutoffs = [unix_micros(utc.timestamp_literal(cutoff)) for cutoff in deliveries]
    delivery_index = sum(
        ((arrival_micros >= cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )

    workspace = Workspace(spark)
    staging_dirs = {
        inbox: workspace.path(f"waiting-{index}") for index, inbox in enumerate(history)
    }
    for inbox, df in history.items():
        staged_df = df.withColumn("delivery", delivery_index)
        with unsorted_write(spark):
            staged_df.write.partitionBy("delivery").parquet(staging_dirs[inbox])
        Folder(spark, inbox).create()

    for index in range(len(cutoffs) + 1):
        for inbox, staging_dir in staging_dirs.items():
            if f"delivery={index}" in Folder(spark, staging_dir).names():
                Folder(spark, f"{staging_dir}/delivery={index}").move_to(
                    f"{inbox}/delivery-{index}"
                )
        result = run_job()
    return result
