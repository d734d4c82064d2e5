"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs assume, leaving cluster sizing alone.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time, and splits skewed join partitions.  Timestamps are zone-less.
    Return lines are so wide that one function generated for a whole stage
    passes 8,000 bytes, beyond which the JVM only interprets it; such stages
    get a function per group of columns instead.  Unions claim no partitioning
    of their own: adaptive execution may read their inputs in different numbers
    of partitions, and joins planned on such a claim fail on large tables.
    """
    conf = spark.conf
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    conf.set("spark.sql.unionOutputPartitioning", "false")
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    return checkpoint_dir(spark)
