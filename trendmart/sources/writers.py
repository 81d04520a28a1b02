"""Enforce a single writer per warehouse. Concurrent loads would assign duplicate surrogate keys."""

from __future__ import annotations

import inspect
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import SparkSession

from trendmart.sources import files

# A writer renews its lease four times per period. A crashed writer's lease expires after one period.
LEASE_SECONDS = 120

Arguments = ParamSpec("Arguments")
Outcome = TypeVar("Outcome")

_locked_root: ContextVar[str | None] = ContextVar("claimed_root", default=None)


class WarehouseBusyError(RuntimeError):
    """Another job is writing to the warehouse."""


def exclusive(job: Callable[Arguments, Outcome]) -> Callable[Arguments, Outcome]:
    """Decorate a job to hold the write lease on its ``warehouse`` and finish interrupted rewrites before it runs."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Outcome:
        warehouse = inspect.signature(job).bind(*args, **kwargs).arguments["warehouse"]
        if _locked_root.get() == warehouse.root:
            return job(*args, **kwargs)
        with _acquire_write_lease(warehouse.spark, warehouse.root):
            warehouse.prepare_for_writing()
            return job(*args, **kwargs)

    return wrapper


@contextmanager
def _acquire_write_lease(spark: SparkSession, root: str) -> Iterator[None]:
    """Hold the write lease on ``root`` for the duration of the context.

    The lease is written before checking for others, so at least one of two concurrent writers detects the conflict.
    """
    lease_dir = f"{root}/_writers"
    lease_id = uuid.uuid4().hex
    stop_event = threading.Event()

    def write_lease() -> None:
        files.write_text_file(
            spark, f"{lease_dir}/{lease_id}", spark.sparkContext.applicationId
        )

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 4):
            write_lease()

    write_lease()
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    token = _locked_root.set(root)
    heartbeat_thread.start()
    try:
        lease_mtimes = files.modification_times(spark, lease_dir)
        now = lease_mtimes.pop(lease_id)
        if any(
            now - renewed_at < LEASE_SECONDS for renewed_at in lease_mtimes.values()
        ):
            raise WarehouseBusyError(
                f"Another job is writing to {root}; see {lease_dir}."
            )
        yield
    finally:
        _locked_root.reset(token)
        stop_event.set()
        heartbeat_thread.join()
        files.delete_text_file(spark, f"{lease_dir}/{lease_id}")
