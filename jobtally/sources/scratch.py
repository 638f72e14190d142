"""Intermediate results, kept in the folder that the cluster shares (``spark.checkpoint.dir``).

A result written there survives the loss of any executor, is never computed twice, and has a size
that the planner knows.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from jobtally.sources.files import HadoopFileSystem


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobtally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application ends."""
    root = get_shared_folder(spark)
    return HadoopFileSystem(spark, root).make_temporary(root, "jobtally")


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new shared folder that is deleted after the ``with`` block, for recurring jobs."""
    root = get_shared_folder(spark)
    fs = HadoopFileSystem(spark, root)
    try:
        yield fs.make_temporary(root, "jobtally")
    finally:
        fs.remove_temporaries()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder`` or a new scratch folder, and read them back."""
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, folder: str | None = None, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [measure.alias(name) for name, measure in measures.items()]
    return (
        materialize(rows.observe(observation, *metric_columns), folder),
        observation.get,
    )
