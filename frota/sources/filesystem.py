"""Lightweight metadata operations on any file system that Spark is configured to access."""

import re
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, which is unambiguous across machines and libraries."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def remove_at_exit(self, temp_dir: str) -> None:
        """Mark a temporary directory created by this application for deletion on exit."""
        self._fs.deleteOnExit(self._path(temp_dir))

    def children(self, folder: str) -> list[str]:
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return [status.getPath().getName() for status in statuses]

    def size(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Write a small file atomically."""
        staging_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        if self.exists(path) or not self._fs.rename(
            self._path(staging_path), self._path(path)
        ):
            raise FileExistsError(f"{path} was written by someone else in the meantime")


def escape_glob(path: str) -> str:
    """Escape characters that Spark readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
