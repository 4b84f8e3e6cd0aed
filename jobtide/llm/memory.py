"""Memory of Python workers, which live on from task to task."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import SparkSession


def return_memory() -> None:
    """Give freed memory back to the system.

    What a worker's allocators keep for later, hundreds of megabytes, counts
    against its executor, also while other stages need the room.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim is not None:
        trim(0)


def small_batches(spark: SparkSession) -> None:
    """From now on, hand rows to the session's Python workers a few megabytes at a time.

    Spark's own limit lets ten thousand whole texts into a batch, and the
    executor and its workers hold each batch several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
