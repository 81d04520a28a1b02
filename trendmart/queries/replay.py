"""Replay a table's history as batches of incoming files for a streaming job to consume."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.runtime import run_concurrently, new_scratch_folder
from trendmart.sources.files import move
from trendmart.sources.staging import collect_run_dates

NUM_BATCHES = 3

# Each batch comes from only a few input files. Small row groups let all cores read it in parallel.
ROW_GROUP_BYTES = 4 * 2**20

Outcome = TypeVar("Outcome")


def batch_run_dates(df: DataFrame) -> list[list[dt.date]]:
    """Split the ascending run dates into at most ``NUM_BATCHES`` equal batches; the last may be smaller."""
    run_dates = collect_run_dates(df)
    batch_size = max(math.ceil(len(run_dates) / NUM_BATCHES), 1)
    return [
        run_dates[start : start + batch_size]
        for start in range(0, len(run_dates), batch_size)
    ] or [[]]


def replay(df: DataFrame, run_job: Callable[[str, str], Outcome]) -> Outcome:
    """Deliver the rows in batches by run date, oldest first, run the job after each, and return its last result.

    ``run_job`` receives the same source path and checkpoint directory on every call. As with real deliveries,
    each batch is written outside the watched path and then moved into place.
    """
    spark = df.sparkSession
    batches = batch_run_dates(df)
    root = new_scratch_folder(spark, "replay")

    def write_batch(index: int) -> None:
        batch_df = df.filter(F.col("run_date").isin(batches[index]))
        batch_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            f"{root}/pending-{index}"
        )

    run_concurrently(
        spark, *(partial(write_batch, index) for index in range(len(batches)))
    )
    for index in range(len(batches)):
        move(spark, f"{root}/pending-{index}", f"{root}/arrived-{index}")
        result = run_job(f"{root}/arrived-*", f"{root}/progress")
    return result
