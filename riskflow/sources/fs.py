"""Small file-system calls through Hadoop's FileSystem API.

They work on any store Spark can read (local disk, HDFS, object stores) and
are used for metadata only: listing landing files, storing a schema, writing
a version pointer. Data never passes through them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished file or folder to ``target``, which must not exist."""
    fs, p = _path(spark, source)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not publish {target}")


def remove_file(spark: SparkSession, path: str) -> None:
    """Delete one file; callers pass only files their own run created."""
    fs, p = _path(spark, path)
    fs.delete(p, False)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a temporary name, then rename it to ``path`` (which must not exist)."""
    fs, p = _path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def overwrite_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace the content of a file that the caller's own run created."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def modified(spark: SparkSession, path: str) -> float | None:
    """When a file was last written, in seconds since 1970; None if there is no such file."""
    fs, p = _path(spark, path)
    return fs.getFileStatus(p).getModificationTime() / 1000 if fs.exists(p) else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_files(spark: SparkSession, folder: str, suffix: str | None = None) -> list[str]:
    """Full paths of the visible files directly in ``folder``, sorted by name."""
    fs, p = _path(spark, folder)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")):
            if suffix is None or name.endswith(suffix):
                found.append(status.getPath().toString())
    return sorted(found)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())
