"""Spark session helpers with defaults tuned for genomic tables."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # High-depth loci and common variants skew joins; split their partitions even if that adds a
    # shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Genotypes compress about 50x, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # One variant row holds a call per sample, so the default batch of 4096 rows is very large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(
    app_name: str = "genoframe",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `settings` and the cluster configuration override `SQL_DEFAULTS`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
