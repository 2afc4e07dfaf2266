"""Helpers for persisting intermediate results so that they tolerate executor loss.

A *materialized* result is written to the cluster's shared storage. A *cached* one stays on the executors
and keeps its lineage, so lost partitions are recomputed.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wingledger.sources.filesystem import TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder that lasts until the application ends."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The files are kept until the application ends.

    Parquet is used rather than ``checkpoint`` because downstream queries can then prune columns, skip row
    groups and plan joins with accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits."""
    folder = TemporaryFolder(rows.sparkSession, get_checkpoint_dir(rows.sparkSession))
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
