"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Storage:
    """Folder listings, renames and small-file I/O using the session's Hadoop configuration.

    An instance can delete only the uniquely named folders that it created, and their contents.
    """

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def size_of(self, folder: str) -> int:
        fs, hadoop_path = self._resolve(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def parent_of(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).getParent().toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def entries_in(self, folder: str) -> list[str]:
        """List the full paths of a folder's entries; empty if it is a file or does not exist."""
        fs, hadoop_path = self._resolve(folder)
        statuses = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else ()
        return [status.getPath().toString() for status in statuses]

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, excluding hidden ones."""
        names = (entry.rpartition("/")[2] for entry in self.entries_in(folder))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self, path: str) -> str:
        """Create a folder if it does not exist, and return its fully qualified path."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        return fs.makeQualified(hadoop_path).toString()

    def make_own_folder(self, parent: str, prefix: str = "") -> str:
        """Create a uniquely named folder that `remove_own` is allowed to delete."""
        folder = self.make_folder(f"{parent}/{prefix}{uuid.uuid4().hex}")
        self._own_folders.add(folder)
        return folder

    def remove_own(self, path: str) -> None:
        """Delete a folder created by `make_own_folder`, or a direct child of such a folder."""
        if self._own_folders.isdisjoint([path, path.rpartition("/")[0]]):
            raise PermissionError(f"{path} was not made here, so it stays.")
        self._own_folders.discard(path)
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def make_session_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self.make_own_folder(parent, prefix)
        fs, hadoop_path = self._resolve(folder)
        fs.deleteOnExit(hadoop_path)
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named folder that is deleted when the context exits."""
        folder = self.make_own_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.remove_own(folder)

    def rename(self, source: str, target: str, overwrite: bool = False) -> None:
        """Rename a file. With `overwrite`, an existing target file is replaced atomically."""
        (fs, target_path), source_path = self._resolve(target), self._path_class(source)
        if not fs.exists(target_path):
            if not fs.rename(source_path, target_path):
                raise OSError(f"Could not rename {source} to {target}.")
        elif overwrite and fs.isFile(target_path):
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context_class = self._java("org.apache.hadoop.fs.FileContext")
            context = context_class.getFileContext(fs.getUri(), self._settings)
            context.rename(source_path, target_path, options)
        else:
            raise FileExistsError(target)

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def publish_bytes(self, path: str, content: bytes, overwrite: bool = False) -> None:
        """Write a small file atomically, using a temporary file and a rename."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(temp_path, path, overwrite)

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)
