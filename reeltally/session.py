"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from reeltally import filesystem

# Settings that must be in place before the application starts.
LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Observed metrics arrive through this queue, which drops events when a large stage fills it.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "1000000",
    # Iterative and streaming jobs use more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless the cluster or the caller sets a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Target input size per shuffle partition, unless the partition count is set explicitly.
INPUT_BYTES_PER_PARTITION = 256 * 2**20
MIN_CLUSTER_PARTITIONS = 200


def open_session(
    settings: Mapping[str, str] | None = None, inputs: Sequence[str] = ()
) -> SparkSession:
    """Get or create a SparkSession, with the shuffle partition count based on the input size.

    ``settings`` override this module's defaults. The master and the cluster size come from
    ``spark-submit``.
    """
    builder = SparkSession.builder.appName("reeltally")
    spark = builder.config(map={**LAUNCH_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    num_partitions = max(
        sc.defaultParallelism,
        1 if sc.master.startswith("local") else MIN_CLUSTER_PARTITIONS,
        sum(filesystem.get_total_size(spark, path) for path in inputs)
        // INPUT_BYTES_PER_PARTITION,
    )
    apply_defaults(
        spark, {**SQL_DEFAULTS, "spark.sql.shuffle.partitions": str(num_partitions)}
    )
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for the SQL config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
