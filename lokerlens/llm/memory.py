"""Helpers to limit task memory outside the JVM heap, which Spark can neither track nor spill."""

import ctypes
import platform

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4_000_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already sets a limit.

    Each running task holds several copies of its batch in JVM and Python Arrow buffers.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def release_freed_memory() -> None:
    """Release unused memory to the OS, since idle Python workers stay alive during later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
