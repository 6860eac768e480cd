"""Helpers to inspect or clone the caller's SparkSession and to create a local one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_JAVA_OPTIONS = (
    # JDBC converts timestamps through the JVM's default time zone, which must have no DST gaps.
    "-Duser.timezone=UTC",
    # A large initial heap and metaspace avoid the full GCs that resizing would trigger.
    "-XX:+UseParallelGC -XX:InitialRAMPercentage=15 -XX:MetaspaceSize=512m",
    # Short jobs gain little from JIT-optimising every warm method, and compiling competes for CPU.
    "-XX:Tier4InvocationThreshold=50000 -XX:Tier4CompileThreshold=100000",
)


def create_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for local mode. This is a convenience; jobs run on any session."""
    defaults = {
        "spark.driver.memory": "8g",
        "spark.driver.defaultJavaOptions": " ".join(_JAVA_OPTIONS),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        # Running several jobs generates far more than the 100 classes Spark caches by default.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # The JVM's case mappings are sufficient, and ICU's take seconds to load.
        "spark.sql.icu.caseMappings.enabled": "false",
        # Capturing the Python call site of every column expression dominates small jobs' runtime.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tillroll")
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


def clone_session_with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Clone the session, applying ``defaults`` for config keys that the caller has not set."""
    clone = spark.newSession()
    inherited_conf = clone.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            clone.conf.set(key, value)
    return clone


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
