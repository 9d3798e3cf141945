"""Manage small control files on any file system Spark supports: local, HDFS or an object store."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._fs = self._hadoop.Path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str = ""):
        return self._hadoop.Path(f"{self.path}/{name}")

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._entry(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._entry())
        )

    def uri(self) -> str:
        """Return the fully qualified path, as Spark reports it for the files in the folder."""
        return self._fs.makeQualified(self._entry()).toString()

    def all_files(self) -> DataFrame:
        """Recursively list the ``path`` of every file, including those that Spark's readers ignore.

        Like Spark's own file index, the list stays in the JVM.
        """
        if not self.exists():
            raise FileNotFoundError(f"There is no folder {self.path}")
        jvm = self._spark._jvm
        gateway = self._spark.sparkContext._gateway
        scala, guava = jvm.scala, jvm.com.google.common
        root = self._fs.makeQualified(self._entry())
        leaf_statuses = (
            jvm.org.apache.spark.deploy.SparkHadoopUtil.get().listLeafStatuses(
                self._fs, root
            )
        )
        status_array = gateway.new_array(self._hadoop.FileStatus, leaf_statuses.size())
        leaf_statuses.copyToArray(status_array)
        scala_paths = scala.Predef.genericWrapArray(
            self._hadoop.FileUtil.stat2Paths(status_array)
        )
        java_paths = scala.jdk.javaapi.CollectionConverters.asJava(scala_paths)
        path_strings = guava.collect.Lists.transform(
            java_paths, guava.base.Functions.toStringFunction()
        )
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        java_dataset = self._spark._jsparkSession.createDataset(
            path_strings, string_encoder
        )
        return DataFrame(java_dataset.toDF(), self._spark).toDF("path")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name} already exists")
        if not self._fs.rename(self._entry(old_name), self._entry(new_name)):
            raise OSError(f"Could not rename {old_name} to {new_name} in {self.path}")

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is removed when the application ends."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._fs.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is removed when the context exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._entry(name), True)


class Journal:
    """Durable state stored as sequentially versioned JSON files; the latest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        entries = [name for name in self._folder.names() if name.endswith(".json")]
        self._last_seen = int(entries[-1].removesuffix(".json")) if entries else 0

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its state, or ``(0, {})`` if the journal is empty."""
        version = self._last_seen
        while self._folder.exists(self._name(version + 1)):
            version += 1
        self._last_seen = version
        return version, (
            json.loads(self._folder.read_text(self._name(version))) if version else {}
        )

    def record(self, version: int, state: dict) -> None:
        """Commit the next version. Raise if a concurrent writer has already committed it."""
        self._folder.publish_text(self._name(version), json.dumps(state))
