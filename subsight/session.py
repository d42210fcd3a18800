"""Spark session settings that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULT_SETTINGS = {
    "spark.app.name": "subsight",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    SKEW_JOIN_SETTING: "true",
    # A single job or micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default settings, overridden by ``settings``."""
    builder = SparkSession.builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return builder.getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization even if it adds a shuffle, unless the user has disabled it.

    Without this, a join that feeds an aggregate on the same key leaves the skewed key in one task.
    """
    if spark.conf.get(SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(SKEW_JOIN_SETTING, "true")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
