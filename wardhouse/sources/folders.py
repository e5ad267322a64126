"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Output folders owned by this process. ``Folder.discard`` never deletes anything outside them.
_OWN_FOLDERS: set[str] = set()


class Folder:
    """A handle to a folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._files.mkdirs(self._path(""))

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in this folder or ``subfolder``; empty if it doesn't exist."""
        if not self.holds(subfolder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(subfolder))
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        self._files.mkdirs(self._path(new_name).getParent())
        if self.holds(new_name) or not self._files.rename(
            self._path(name), self._path(new_name)
        ):
            raise OSError(f"Couldn't move {self.uri}/{name} to {new_name}.")

    def own_name(self, prefix: str) -> str:
        """Generate a unique output folder name and register it so this run can discard it later."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _OWN_FOLDERS.add(f"{self.uri}/{name}")
        return name

    def discard(self, name: str) -> None:
        """Delete a folder owned by this run, or a direct child of one. Other paths are ignored."""
        path = f"{self.uri}/{name}"
        if path in _OWN_FOLDERS or path.rpartition("/")[0] in _OWN_FOLDERS:
            self._files.delete(self._path(name), True)
            _OWN_FOLDERS.discard(path)

    def depth(self) -> int:
        """Return the maximum nesting depth of the files and folders under this one."""
        levels = 0
        while self._files.globStatus(self._path("*/" * levels + "*")):
            levels += 1
        return levels

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted when the application exits."""
        if self.holds(name):
            raise FileExistsError(f"{self.uri}/{name}")
        self._files.mkdirs(self._path(name))
        self._files.deleteOnExit(self._path(name))
        return f"{self.uri}/{name}"
