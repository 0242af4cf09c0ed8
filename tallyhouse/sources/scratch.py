"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources.filesystem import ManagedFolder, escape_glob

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str = "scratch") -> str:
    """Create a shared folder that is deleted when the Spark application ends."""
    folder = ManagedFolder(spark, _get_checkpoint_dir(spark), label)
    folder.discard_at_exit()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so it is computed once.

    The result survives executor loss and has no lineage. Unlike a checkpoint, it supports column
    pruning and gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
