"""State tables written once per micro-batch, safe to rerun after a crash.

Spark reruns a micro-batch with the same id and the same input when the
query stops before committing it. A ``BatchState`` therefore never updates
in place: batch ``k`` reads the version committed by the latest earlier batch
and writes its own version into the other of two slots, then records a commit
for ``k``. A rerun of ``k`` finds the same earlier version intact and simply
rewrites its slot, so state is exactly-once whatever the point of failure,
and the store holds at most two versions, whatever the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "does not exist" in text.lower() or "UNABLE_TO_INFER_SCHEMA" in text


class BatchState:
    """A table whose current version is replaced by each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _commits(self) -> list[int]:
        try:
            rows = self.spark.read.parquet(f"{self.path}/commits").select("batch_id").collect()
        except Exception as err:
            if _missing(err):
                return []
            raise
        return sorted(int(r["batch_id"]) for r in rows)

    def _slot(self, batch_id: int) -> str:
        return f"{self.path}/slot={batch_id % 2}"

    def before(self, batch_id: int) -> DataFrame:
        """The version committed by the latest batch before ``batch_id`` (empty at first)."""
        earlier = [b for b in self._commits() if b < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._slot(earlier[-1]))

    def latest(self) -> DataFrame:
        """The newest committed version."""
        done = self._commits()
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._slot(done[-1]))

    def commit(self, batch_id: int, version: DataFrame) -> None:
        """Write batch ``batch_id``'s version into its slot, then record the commit."""
        version.select(*[f.name for f in self.spark.createDataFrame([], self.schema).schema.fields]).write.mode(
            "overwrite"
        ).parquet(self._slot(batch_id))
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
            f"{self.path}/commits/batch={batch_id}"
        )


def write_batch_output(df: DataFrame, folder: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's output rows to ``folder/batch=<id>``, replacing a partial earlier try."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{folder.rstrip('/')}/batch={batch_id}")


def read_batch_outputs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All micro-batch outputs of a folder written by ``write_batch_output``."""
    full = f"{schema}, batch long"
    try:
        return spark.read.schema(full).parquet(folder).drop("batch")
    except Exception as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise
