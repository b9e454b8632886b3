"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # RocksDB stores streaming state off-heap and spills to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def start_session(
    app_name: str, master: str | None = None, shuffle_partitions: int | None = None
) -> SparkSession:
    """Get or create a session. Settings passed to ``spark-submit`` take precedence over `SQL_DEFAULTS`."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", shuffle_partitions)
    is_new_session = SparkSession.getActiveSession() is None
    spark = builder.getOrCreate()
    if is_new_session:
        submit_conf = SparkConf()
        for key, value in SQL_DEFAULTS.items():
            spark.conf.set(key, submit_conf.get(key, value))
    return spark
