"""Spark sessions with the settings that the jobs expect."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_TIME_ZONE = "spark.sql.session.timeZone"

# Applied only where neither the cluster nor the caller has set a value.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"
_INVOKE_TYPES = (
    "(Ljavax/management/ObjectName;Ljava/lang/String;[Ljava/lang/Object;[Ljava/lang/String;)"
    "Ljava/lang/Object;"
)


def build_session(
    app_name: str = "jobtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit determines it."""
    overrides = {"spark.app.name": app_name, **(settings or {})}
    if master:
        overrides["spark.master"] = master
    # The cluster configuration is only readable once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    cluster_conf = SparkConf()
    defaults = {
        key: value for key, value in _DEFAULTS.items() if not cluster_conf.contains(key)
    }
    return use_utc(SparkSession.builder.config(map=defaults | overrides).getOrCreate())


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the ``with`` block, skipping keys already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def release_freed_memory(spark: SparkSession) -> None:
    """Release unused Arrow and JVM native memory to the operating system.

    Query planning makes the JVM compile code using off-heap memory. The C allocator retains what
    each thread frees, so a job's footprint grows over many queries even if its live data does not.
    The JVM step is a no-op if the ``System.trim_native_heap`` command is unavailable.
    """
    pa.default_memory_pool().release_unused()
    jvm_class = partial(getattr, spark._jvm)
    mbean_server = jvm_class(
        "java.lang.management.ManagementFactory"
    ).getPlatformMBeanServer()
    mbean_name = jvm_class("javax.management.ObjectName")(_JVM_COMMANDS)
    # Py4J cannot access the class of ``mbean_server``, so call it through its public interface.
    interface = jvm_class("java.lang.Class").forName("javax.management.MBeanServer")
    signature = jvm_class("java.lang.invoke.MethodType").fromMethodDescriptorString(
        _INVOKE_TYPES, None
    )
    lookup = jvm_class("java.lang.invoke.MethodHandles").publicLookup()
    invoke_handle = lookup.findVirtual(interface, "invoke", signature)
    with suppress(Py4JJavaError):
        invoke_handle.invokeWithArguments(
            [mbean_server, mbean_name, "systemTrimNativeHeap", None, None]
        )


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC.

    Event times are stored as strings without a time zone, and facts are keyed by UTC day and hour,
    so every source calls this before reading.
    """
    spark.conf.set(_TIME_ZONE, "UTC")
    return spark
