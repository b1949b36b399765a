"""Checkpoint and stage intermediate results on shared storage, so they survive executor loss."""

import logging
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plumeline.events import log_event
from plumeline.filesystem import Location

OUTPUT_FOLDER_SETTING = "spark.plumeline.outputDir"

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="plumeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, or else a unique path under `spark.plumeline.outputDir`.

    If neither is set, log a warning and fall back to a temporary path in the shared directory.
    """
    if not output_dir and (base_dir := spark.conf.get(OUTPUT_FOLDER_SETTING, None)):
        output_dir = f"{base_dir.rstrip('/')}/output-{uuid.uuid4().hex}"
    if output_dir:
        log_event("output_folder_chosen", path=output_dir)
        return output_dir
    temp_dir = new_folder(spark, "output")
    log_event(
        "output_is_temporary",
        level=logging.WARNING,
        path=temp_dir,
        set=OUTPUT_FOLDER_SETTING,
    )
    return temp_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(
    df: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and compute an aggregate `metric` (default: row count) in the same pass."""
    metric = F.count("*") if metric is None else metric
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, metric.alias("value")))
    return checkpointed, observation.get["value"]


class Workspace:
    """A per-job staging directory for wide intermediate tables.

    Unlike a checkpoint, a staged table supports column pruning in downstream steps. The
    directory is removed when the `with` block ends, or otherwise on application exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = new_folder(spark, "workspace")
        self._folder = Location(spark, self.path)
        self._folder.make_folder()
        self._folder.remove_on_exit()

    def stage(
        self,
        df: DataFrame,
        prefix: str,
        partition_by: str | None = None,
        codec: str | None = None,
    ) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame that reads it back."""
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by, compression=codec)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()
