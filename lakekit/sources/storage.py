"""File metadata and I/O for small control files, on any file system that Spark supports."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """A wrapper around the Hadoop FileSystem for a path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def to_uri(self, path: str) -> str:
        """Convert a qualified path to the URI that Spark reports in `_metadata.file_path`."""
        return self._path(path).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def written_millis(self, path: str) -> int:
        """Return the file's modification time in epoch milliseconds, by the file system's clock."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the total size in bytes and the number of files under `folder`."""
        summary = self._fs.getContentSummary(self._path(folder))
        return summary.getLength(), summary.getFileCount()

    def read(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise FileExistsError instead of overwriting."""
        folder, _, name = path.rpartition("/")
        temp_path = self._path(f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def delete(self, path: str, with_content: bool = False) -> None:
        """Delete a file or directory. Set `with_content` to delete recursively."""
        self._fs.delete(self._path(path), with_content)
