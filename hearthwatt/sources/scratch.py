"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthwatt.sources.config import ConfigError
from hearthwatt.sources.files import Location, ManagedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file://{tempfile.gettempdir()}"
    raise ConfigError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
    )


class Scratch:
    """A temporary directory under the checkpoint directory, removed on context or application exit."""

    def __init__(self, spark: SparkSession, label: str):
        self.folder = ManagedFolder(
            Location(spark, get_checkpoint_dir(spark)), f"hearthwatt-{label}"
        )
        self.folder.remove_at_exit()
        self._saved = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.folder.remove()

    def save(
        self, df: DataFrame, counting: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize ``df`` and return it with a count of all rows, or those matching ``counting``.

        Unlike ``checkpoint()``, writing a table gives the optimizer accurate size statistics, so
        estimation errors do not compound across iterative joins. The count is observed during the
        write, so a loop's termination check needs no separate job.
        """
        self._saved += 1
        path = (self.folder / str(self._saved)).uri
        observation = Observation()
        count_expr = F.count("*") if counting is None else F.count_if(counting)
        df.observe(observation, count_expr.alias("rows")).write.parquet(path)
        return (
            df.sparkSession.read.schema(df.schema).parquet(path),
            observation.get["rows"],
        )
