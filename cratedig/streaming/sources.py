"""Streaming sources over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig.schema import INPUT_SCHEMAS
from cratedig.sources.snapshot import hadoop_path


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """<base>/<name>.parquet read as a stream of files with the table's declared schema.

    A folder is streamed file by file as files arrive in it; a single file is
    picked out of `base` by a file-name filter.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{base.rstrip('/')}/{name}.parquet"
    fs, jpath = hadoop_path(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)
