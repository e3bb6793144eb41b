"""Small file operations through Hadoop's FileSystem API.

Warehouse roots live on whatever shared filesystem the cluster uses (HDFS, an
object store, or a local path in tests), so markers and manifests are written
through the same Hadoop layer Spark uses for data files.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small text file in one create call (a single PUT on object stores)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, obj: object, overwrite: bool = False) -> None:
    write_text(spark, path, json.dumps(obj, sort_keys=True, default=str), overwrite)


def write_json_once(spark: SparkSession, path: str, obj: object) -> None:
    """Create a JSON file unless it exists; a concurrent writer that got there first wins."""
    if exists(spark, path):
        return
    try:
        write_json(spark, path, obj)
    except Exception:
        if not exists(spark, path):
            raise


def read_json(spark: SparkSession, path: str) -> object:
    return json.loads(read_text(spark, path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a path this library created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def fingerprint(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file under ``path``, for change detection."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        s = files.next()
        out.append((str(s.getPath().toString()), int(s.getLen()), int(s.getModificationTime())))
    return sorted(out)


def compact(df: DataFrame) -> DataFrameWriter:
    """A writer of zstd-compressed Parquet, which halves tables full of ids."""
    return df.write.option("compression", "zstd")


ATTEMPT = "attempt"
COMMIT_PREFIX = "_COMMITTED_"


def committed(spark: SparkSession, path: str) -> str | None:
    """The committed attempt folder of a table path, or None if nothing is committed yet."""
    marks = [n for n in list_names(spark, path) if n.startswith(COMMIT_PREFIX)]
    if not marks:
        return None
    return f"{path.rstrip('/')}/{read_text(spark, f'{path.rstrip(chr(47))}/{min(marks)}')}"


def write_committed(spark: SparkSession, path: str, write, check=None) -> tuple[str, bool]:
    """Write a table at ``path`` once: into a fresh attempt folder, then commit it.

    ``write`` receives the attempt folder and writes the data there. The commit
    marker is written after the data, so a reader (``committed``) never sees a
    partial attempt. If an attempt is already committed it is reused and nothing
    is written. Nothing is ever overwritten or deleted: an interrupted attempt is
    simply never committed. ``check`` may look at the written folder and raise, and the
    attempt is then never committed either. Returns the committed folder and whether this call
    wrote it.
    """
    done = committed(spark, path)
    if done is not None:
        return done, False
    import time
    import uuid
    token = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    name = f"{ATTEMPT}={token}"
    folder = f"{path.rstrip('/')}/{name}"
    write(folder)
    if check is not None:
        check(folder)
    # The marker name has no "=", so Spark never lists it as a data or partition file.
    write_text(spark, f"{path.rstrip('/')}/{COMMIT_PREFIX}{token}", name)
    return folder, True


def retire_committed(spark: SparkSession, folder: str) -> None:
    """Delete an attempt folder this run committed, and its commit marker (marker first)."""
    parent, name = folder.rstrip("/").rsplit("/", 1)
    delete_own(spark, f"{parent}/{COMMIT_PREFIX}{name.split('=', 1)[1]}")
    delete_own(spark, folder)
