"""Path utilities for any Hadoop-compatible file system, such as ``file:``, ``hdfs:`` or ``s3a:``."""

from __future__ import annotations

import copy
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path bound to its Hadoop file system. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def hadoop_path(self):
        return self._path_class(self.path)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def make(self) -> None:
        """Create the directory and any missing parents."""
        if not self.file_system.mkdirs(self.hadoop_path):
            raise OSError(f"cannot create {self.path}")

    def write_text(self, text: str) -> None:
        with closing(self.file_system.create(self.hadoop_path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        destination = target.hadoop_path
        self.file_system.mkdirs(destination.getParent())
        if not self.file_system.rename(self.hadoop_path, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def next_number(self) -> int:
        """Return the next sequence number for files named 1, 2, ..., using binary search to avoid a listing."""
        last_used, step = 0, 1
        while (self / str(last_used + step)).exists():
            last_used, step = last_used + step, 2 * step
        while step := step // 2:
            last_used += step * (self / str(last_used + step)).exists()
        return last_used + 1

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self.file_system.globStatus((self / pattern).hadoop_path)
        if not statuses:
            return []
        # Serializing the array as "{a,b}" takes one JVM call instead of several per path.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        root = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(f",{listing[1:-1]}".split(f",{root}/")[1:])
