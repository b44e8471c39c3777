"""Access output directories and JSON metadata files on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted directory entry names, excluding those Spark treats as hidden."""
        if not self._fs.isDirectory(self._root):
            return []
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = file_util.stat2Paths(self._fs.listStatus(self._root))
        # Format the array as "{path,path}" in the JVM to avoid one Py4J call per entry.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = f",{listing[1:-1]}".split(
            f",{self._fs.makeQualified(self._root).toString()}/"
        )
        return sorted(name for name in names if name and name[0] not in "_.")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is a file. Raises FileNotFoundError if it does not exist."""
        if not self._fs.exists(self._root):
            raise FileNotFoundError(f"No file or folder at {self.path}")
        return self._fs.isFile(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._fs.getContentSummary(self._root).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when files are added, removed or change in size."""
        summary = self._fs.getContentSummary(self._root)
        modified_time = self._fs.getFileStatus(self._root).getModificationTime()
        return f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{modified_time}"

    def read_note(self, name: str) -> dict[str, Any] | None:
        """Read a small JSON metadata file, or return None if it does not exist."""
        path = self._path_class(f"{self.path}/{name}")
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            # Py4J transfers strings from the JVM much faster than byte arrays.
            io_utils = getattr(self._jvm, "org.apache.commons.io.IOUtils")
            return json.loads(io_utils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict[str, Any]) -> None:
        """Atomically create a small JSON metadata file."""
        temp_path = self._path_class(f"{self.path}/{name}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path_class(f"{self.path}/{name}")):
            raise OSError(f"Could not create {self.path}/{name}")


def compute_fingerprints(spark: SparkSession, *paths: str | None) -> list[str]:
    """Fingerprint a job's inputs, so that a restart can check whether saved results are valid."""
    return [Folder(spark, path).fingerprint() for path in paths if path]
