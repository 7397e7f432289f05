"""Stream sources and a replay-safe keyed sink.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key that changed. :class:`KeyedChangelog` stores each batch under
``log/epoch=<id>/attempt=<uuid>``; nothing is ever overwritten or deleted. A batch
replayed after a failure is recomputed from the same input and state version,
so a second complete attempt holds the same rows, and an attempt that failed
mid-write left only hidden temporary files that readers skip. The current
table is, per key, the row of the latest epoch; reading it is one aggregation
(identical rows of repeated attempts collapse there).

Every so many epochs the sink also writes the current table as a snapshot, and
readers take the newest snapshot and the epochs after it. Epochs and snapshots
that a newer snapshot covers are no longer read; the storage's retention rule
may delete them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.sources.tables import load_table, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream.

    A table stored as a folder of Parquet files is streamed from that folder;
    a table stored as a single file is streamed from ``root`` filtered to that
    file name. Its columns are those of the table.
    """
    path = table_path(root, name)
    schema = load_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(root.rstrip("/"))


class KeyedChangelog:
    """Replay-safe upsert sink keyed by ``key`` columns, stored at ``path``.

    A snapshot is written before each ``snapshot_every``-th epoch.
    """

    def __init__(self, path: str, key: Sequence[str], schema: T.StructType, snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.snapshot_every = snapshot_every

    def write_batch(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        """``foreachBatch`` callback: store the batch's rows as one attempt of
        its epoch. Returns the stored rows."""
        spark = batch.sparkSession
        if epoch_id and epoch_id % self.snapshot_every == 0:
            self.snapshot(spark, epoch_id - 1)
        target = f"{self.path}/log/epoch={int(epoch_id)}/attempt={uuid.uuid4().hex}"
        batch.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(target)
        return spark.read.schema(self.schema).parquet(target)

    def read(self, spark: SparkSession, within: DataFrame | None = None,
             up_to: int | None = None) -> DataFrame:
        """Current table: per key, the row from the latest epoch (of those not
        after ``up_to``, if given).

        ``within`` (a relation of values of some stored columns) keeps only
        rows matching it, applied as a semi-join before the aggregation.
        """
        covered, snapshot = max(self._snapshots(spark), default=(-1, None))
        raw = self._log(spark).where(F.col("epoch") > covered)
        if up_to is not None:
            raw = raw.where(F.col("epoch") <= up_to)
        if snapshot:
            raw = raw.unionByName(spark.read.schema(self.schema).parquet(snapshot)
                                  .withColumn("epoch", F.lit(covered).cast("bigint")))
        return self._latest(raw, within)

    def snapshot(self, spark: SparkSession, up_to: int) -> None:
        """Store the table as it was after epoch ``up_to``, which must be complete."""
        if all(covered < up_to for covered, _ in self._snapshots(spark)):
            self.read(spark, up_to=up_to).write.mode("errorifexists").parquet(
                f"{self.path}/snapshots/{int(up_to)}/{uuid.uuid4().hex}")

    def _log(self, spark: SparkSession) -> DataFrame:
        stored = T.StructType([*self.schema.fields, T.StructField("epoch", T.LongType()),
                               T.StructField("attempt", T.StringType())])
        if not _exists(spark, f"{self.path}/log"):
            return spark.createDataFrame([], stored).drop("attempt")
        return spark.read.schema(stored).parquet(f"{self.path}/log").drop("attempt")

    def _snapshots(self, spark: SparkSession) -> list[tuple[int, str]]:
        """(last epoch, folder) of every snapshot whose writing was finished."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/snapshots/*/*/_SUCCESS")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = [status.getPath().getParent() for status in found]
        return [(int(folder.getParent().getName()), folder.toString()) for folder in folders]

    def _latest(self, raw: DataFrame, within: DataFrame | None) -> DataFrame:
        if within is not None:
            raw = raw.join(within, within.columns, "left_semi")
        values = [c for c in self.schema.fieldNames() if c not in self.key]
        # Ties on the epoch come only from repeated attempts of one batch,
        # whose rows are equal, so max_by's choice among them is immaterial.
        latest = raw.groupBy(*self.key).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col("epoch")).alias("_v"))
        return latest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values]).select(
            *self.schema.fieldNames())
