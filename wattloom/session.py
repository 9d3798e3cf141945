"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Readings compress to a few bytes and gap filling adds rows after the shuffle, so even a
    # small shuffle partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Most jobs share the cleaning stages, so cache their generated code across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Every AQE update renders the whole plan for listeners; the simple format is enough.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode all tasks share one JVM, where throughput matters and GC pauses do not. With a
# shared class loader, generated code is compiled only once.
_LOCAL_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:InitialRAMPercentage=6 -XX:MetaspaceSize=512m "
        "-XX:ReservedCodeCacheSize=512m"
    ),
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or start one. Leave ``master`` unset under ``spark-submit``."""
    is_local = (master or "").partition("[")[0] == "local"
    settings = _SETTINGS | (_LOCAL_SETTINGS if is_local else {}) | dict(overrides or {})
    builder = SparkSession.builder.appName("wattloom").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(_SHUFFLE_PARTITIONS):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark
