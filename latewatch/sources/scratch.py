"""Working storage in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from latewatch.session import is_local
from latewatch.sources.filesystem import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = f"{tempfile.gettempdir()}/latewatch-{uuid.uuid4().hex}"
            Location(spark, checkpoint_dir).make_folder(remove_on_exit=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is deleted when the application exits, and return its path."""
    scratch_dir = Location(
        spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder(remove_on_exit=True)
    return scratch_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def working_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet for repeated reads: slower to write than a checkpoint, but faster to scan."""
    path = f"{create_scratch_dir(rows.sparkSession, 'working')}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every row and discard the result."""
    rows.write.format("noop").save(mode="append")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` on the executors and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        force_evaluation(rows)
        yield rows
    finally:
        rows.unpersist()
