"""An exactly-once table sink for foreachBatch: one commit marker per micro-batch.

Each micro-batch writes its frames to new folders and then, last, a commit
marker that names them. Readers only see folders named by a marker. When a
stream restarts and replays a batch whose marker exists, the batch is skipped,
so nothing is applied twice, and no file is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cratedig.sources.snapshot import hadoop_path, read_text, write_text


class BatchLog:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:020d}.json"

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        return read_text(spark, self._marker(batch_id)) is not None

    def write(self, name: str, batch_id: int, df: DataFrame) -> str:
        """Write one frame of a batch to a fresh folder; readers see it once a marker names it."""
        path = f"{self.root}/{name}/batch-{batch_id:020d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return path

    def commit(self, spark: SparkSession, batch_id: int, frames: dict[str, DataFrame], meta: dict | None = None) -> None:
        """Write the batch's frames to fresh folders, then its marker."""
        paths = {name: self.write(name, batch_id, df) for name, df in frames.items()}
        write_text(spark, self._marker(batch_id), json.dumps({"batch_id": batch_id, "paths": paths, "meta": meta or {}}))

    def meta_before(self, spark: SparkSession, batch_id: int) -> dict:
        """What the batch before this one recorded; running totals are carried on from there."""
        if batch_id == 0:
            return {}
        text = read_text(spark, self._marker(batch_id - 1))
        if text is None:
            raise RuntimeError(f"{self.root} lacks the commit of batch {batch_id - 1}")
        return json.loads(text)["meta"]

    def _marker_names(self, spark: SparkSession) -> list[str]:
        fs, folder = hadoop_path(spark, f"{self.root}/_commits")
        if not fs.exists(folder):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(folder))
        return sorted(n for n in names if n.endswith(".json") and not n.startswith("."))

    def last_meta(self, spark: SparkSession) -> dict:
        """What the latest committed batch recorded."""
        names = self._marker_names(spark)
        return json.loads(read_text(spark, f"{self.root}/_commits/{names[-1]}"))["meta"] if names else {}

    def read(self, spark: SparkSession, name: str, schema: StructType | str) -> DataFrame:
        """All committed rows of one frame, across batches."""
        if not self._marker_names(spark):
            return spark.createDataFrame([], schema)
        markers = spark.read.text(f"{self.root}/_commits/*.json", wholetext=True)
        paths = [r[0] for r in markers.select(F.get_json_object("value", f"$.paths.{name}")).collect() if r[0]]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class TableLog(BatchLog):
    """A table kept by key from batches of new row versions.

    After every `compact_every` batches the table is written whole. A marker names the
    last whole table and the changes since, so a read opens a bounded number of folders
    however long the stream has run.
    """

    def __init__(self, root: str, key: Sequence[str], schema: StructType, compact_every: int = 10):
        super().__init__(root)
        self.key, self.compact_every = list(key), compact_every
        self.columns = schema.names
        self.schema = StructType(schema.fields + [StructField("batch_id", LongType(), True)])

    def _latest(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        values = [c for c in self.schema.names if c not in self.key]
        rows = spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)
        if len(paths) < 2:
            # Each folder holds a key once.
            return rows
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
        return newest.select(*self.key, *[F.col(f"_row.{c}").alias(c) for c in values])

    def upsert(self, spark: SparkSession, batch_id: int, rows: DataFrame) -> None:
        """Commit the new versions of the keys that a batch changed, one row for each."""
        versions = rows.select(*self.columns, F.lit(batch_id).cast("bigint").alias("batch_id"))
        folders = [*self.meta_before(spark, batch_id).get("folders", []), self.write("changes", batch_id, versions)]
        if len(folders) > self.compact_every:
            folders = [self.write("table", batch_id, self._latest(spark, folders))]
        self.commit(spark, batch_id, {}, {"folders": folders})

    def table(self, spark: SparkSession) -> DataFrame:
        """The newest committed version of every key."""
        return self._latest(spark, self.last_meta(spark).get("folders", [])).select(*self.columns)
