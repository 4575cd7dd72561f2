"""File utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Writer options that disable the _SUCCESS marker, for output whose completion is tracked elsewhere.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Folder:
    """A directory that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark.sparkContext._jvm
        self._path_class = getattr(self._java, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._file_system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.uri = self._file_system.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._path(name))

    def real_uri(self) -> str:
        """Return the URI resolved through any mount table. The directory must exist."""
        return self._file_system.resolvePath(self._path("")).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the files and directories matching a Hadoop glob."""
        statuses = self._file_system.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Join the paths in the JVM: fetching them individually costs three Py4J calls each.
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            getattr(self._java, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(path.removeprefix(self / "") for path in listing.split("\n"))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._file_system.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, which must not already exist."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_pending-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def make_folder(self, name: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        target = self._path(new_name)
        if self._file_system.exists(target):
            raise FileExistsError(self / new_name)
        if not self._file_system.rename(self._path(name), target):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def _path(self, name: str):
        return self._path_class(self / name)


class UniqueFolder(Folder):
    """A uniquely named directory under ``parent``. The library deletes only these directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, posixpath.join(parent, self.name))

    def discard(self, name: str = "") -> None:
        """Recursively delete this directory, or only the subdirectory ``name`` if given."""
        self._file_system.delete(self._path(name), True)
