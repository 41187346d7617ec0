"""Small helpers over the Hadoop file system of a path (local, HDFS or object store).

These only look at folder names, markers and header lines on the driver; they never read data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The files at or below ``path``, which may be a pattern; hidden ones and markers are left out."""
    fs, p = _fs(spark, path)
    found = []
    for match in fs.globStatus(p) or []:
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            file = files.next().getPath()
            if not file.getName().startswith(("_", ".")):
                found.append(file.toString())
    return sorted(found)


def first_lines(spark: SparkSession, files: list[str]) -> list[str | None]:
    """The first line of each text file, unpacked if need be; None for an empty file."""
    jvm = spark.sparkContext._jvm
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())

    def first_line(file: str) -> str | None:
        fs, p = _fs(spark, file)
        stream, codec = fs.open(p), codecs.getCodec(p)
        try:
            text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            return jvm.java.io.BufferedReader(text).readLine()
        finally:
            stream.close()

    with ThreadPoolExecutor(32) as pool:
        return list(pool.map(first_line, files))
