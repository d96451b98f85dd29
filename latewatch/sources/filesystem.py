"""Directory listing and small-file I/O on any file system available through the session's Hadoop configuration."""

import uuid
from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A path on a local, HDFS or object-store file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(self.path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._is_own = False

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._path, child._is_own = self._to_path(child.path), False
        return child

    def draft(self) -> "Location":
        """Return a unique, hidden staging path in this directory. Only these paths can be deleted with `discard`."""
        child = self / f"_{uuid.uuid4().hex}"
        child._is_own = True
        return child

    def discard(self) -> None:
        if not self._is_own:
            raise PermissionError(f"{self.path} is not a draft of this run")
        self._files.delete(self._path, True)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, remove_on_exit: bool = False) -> None:
        """Create the directory. `remove_on_exit` has no effect if it already exists."""
        if not self.exists():
            self._files.mkdirs(self._path)
            if remove_on_exit:
                self._files.deleteOnExit(self._path)

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def add_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a file in this directory, so readers never see a partial write."""
        temp_file = self.draft()
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(self / name)
