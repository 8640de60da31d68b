"""File listings and small marker files on any file system that Spark can access."""

from __future__ import annotations

import uuid
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession


def list_input_files(source_df: DataFrame) -> DataFrame:
    """Return one row with the ``uri`` of each input file, including zero-byte files."""
    spark = source_df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(source_df._jdf.inputFiles())
        .toList()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


class Folder:
    """A directory of small text files, each written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted file names, or an empty list if the directory does not exist."""
        dir_path = self._hadoop_path(self.path)
        if not self._fs.exists(dir_path):
            return []
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = _fetch_java_array(
            self._spark, file_util.stat2Paths(self._fs.listStatus(dir_path))
        )
        return sorted(name for name in map(basename, paths) if not name.startswith("."))

    def has(self, name: str) -> bool:
        """Return whether the named file exists."""
        return self._fs.exists(self._hadoop_path(self.path, name))

    def latest(self) -> str | None:
        """Return the text most recently written by :meth:`append`, if any."""
        names = self.names()
        return self.read(names[-1]) if names else None

    def append(self, text: str) -> None:
        """Write a new file named with the next sequence number."""
        self.add(f"{int(max(self.names(), default=0)) + 1:012d}", text)

    def read(self, name: str) -> str:
        """Return the contents of the named file."""
        stream = self._fs.open(self._hadoop_path(self.path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def add(self, name: str, text: str = "") -> None:
        """Write a new file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self.path, f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target_path = self._hadoop_path(self.path, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")


def _fetch_java_array(spark: SparkSession, java_array) -> list[str]:
    """Fetch a JVM array as strings in one Py4J call; iterating would take several per element."""
    predef = getattr(spark._jvm, "scala.Predef")
    return predef.genericWrapArray(java_array).mkString("\n").splitlines()
