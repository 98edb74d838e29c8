"""SparkSession creation and configuration for the library's jobs."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes. Whole-stage codegen can exceed this when
# filtering and deriving dozens of columns, making the unfused fallback many times faster.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# With the default open cost of 4 MB per file, Spark packs only a few small files into each task.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Delete checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing Python call sites costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active ``default_settings`` contexts per (session, config key), across all threads.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher's setting is used.

    None of these settings is required; the jobs return the same results on any session.
    """
    builder = SparkSession.builder.appName("staycourse").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return an isolated copy of the session with overrides that do not affect other jobs."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that run parallel file listing with one task per core instead of per file."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Concurrent jobs may share a session, so each setting is reference-counted and unset only when
    the last context using it exits.
    """
    acquired_keys = []
    try:
        with _ref_counts_lock:
            for key, value in settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif not _setting_ref_counts[spark, key]:
                    continue
                _setting_ref_counts[spark, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _ref_counts_lock:
            for key in acquired_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
