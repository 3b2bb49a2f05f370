"""Small file-system helpers that go through Hadoop, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds at least one data file (not only markers)."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _fs_path(spark, path)
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``; none when it is absent."""
    fs, hpath = _fs_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging copy), recursively."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it; used for progress markers."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker written by ``write_marker``, or None when absent."""
    if not path_exists(spark, path):
        return None
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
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
