"""Catalog snapshots: several tables published together, all or nothing.

Spark has no multi-table commit, so a snapshot is a new folder that holds one
Parquet table per catalog table and, written last, a completion marker.
Readers refuse a folder without the marker, so a failed or interrupted load is
never seen; a rerun writes a fresh folder instead of repairing an old one.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


class SnapshotNotPublished(RuntimeError):
    """The folder holds no completion marker."""


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) as Spark resolves the path, so both see the same storage."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, whole or not at all: it is renamed into place once complete."""
    fs, target = hadoop_path(spark, path)
    _, unfinished = hadoop_path(spark, f"{target.getParent()}/.{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(unfinished, target):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is no such file."""
    fs, jpath = hadoop_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_snapshot_path(root: str) -> str:
    """A fresh snapshot folder name under `root`, ordered by creation time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def write_tables(tables: dict[str, DataFrame], path: str, parallel: int = 8) -> None:
    """Write each table to <path>/<name>; the folder must not exist yet.

    The writes are independent jobs, submitted together from driver threads so
    that small tables do not leave the cluster idle while one job finishes.
    The first failure is raised once every write has ended.
    """
    def write(item):
        name, df = item
        df.write.mode("errorifexists").parquet(f"{path}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = [pool.submit(write, item) for item in tables.items()]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err


def publish(spark: SparkSession, path: str, manifest: dict) -> None:
    """Write the completion marker, the last step of a snapshot."""
    write_text(spark, f"{path}/{MARKER}", json.dumps(manifest, sort_keys=True))


def manifest(spark: SparkSession, path: str) -> dict:
    text = read_text(spark, f"{path}/{MARKER}")
    if text is None:
        raise SnapshotNotPublished(f"{path} has no completion marker")
    return json.loads(text)


def read_snapshot(spark: SparkSession, path: str, names=None) -> dict[str, DataFrame]:
    """The tables of a published snapshot; refuses an unpublished folder."""
    info = manifest(spark, path)
    return {n: spark.read.parquet(f"{path}/{n}") for n in (names or info["tables"])}
