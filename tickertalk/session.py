"""SparkSession creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up checkpoints that no DataFrame references. Long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs with many stages overflow the default codegen cache, forcing streams to recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tickertalk", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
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
