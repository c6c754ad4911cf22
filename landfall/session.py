"""SparkSession helpers and recommended configuration for these jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings do not affect query results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, which wide projections would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Multi-slice runs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Required for dynamic partition writes to Hive-format tables.
    "spark.hadoop.hive.exec.dynamic.partition.mode": "nonstrict",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    `settings` override the cluster configuration, which overrides `RECOMMENDED_SETTINGS`.
    """
    builder = SparkSession.builder.appName(app_name)
    cluster_conf = SparkConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, cluster_conf.get(key, value))
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
