"""Folder operations on any Hadoop-compatible file system that Spark is configured for."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark's readers skip folders whose name starts with an underscore.
UNFINISHED = "_unfinished"
REPLACED = "_replaced"

# By default, a file stream ignores files modified over a week before the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Folder:
    """A path or URI, which need not exist yet. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically in every process."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted child names, or an empty list if the folder doesn't exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            child.getPath().getName() for child in file_system.listStatus(path)
        )

    def create(self) -> None:
        """Create the folder and any missing parents."""
        file_system, path = self.resolve()
        if not file_system.mkdirs(path):
            raise OSError(f"could not create {self.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        file_system, path = self.resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        """Read the contents of the small file at this path."""
        file_system, path = self.resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def rename_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        file_system, path = self.resolve()
        _, target_path = target.resolve()
        if file_system.exists(target_path):
            raise FileExistsError(target.path)
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def draft(self) -> Folder:
        """Return a unique temporary subfolder path, hidden from readers, to write to and rename."""
        return self / UNFINISHED / uuid4().hex

    def swap_in(self, name: str, temp_dir: Folder) -> None:
        """Replace the child ``name`` with ``temp_dir``, archiving the old one under ``REPLACED``.

        If ``temp_dir`` doesn't exist, the old child is archived without a replacement.
        """
        current = self / name
        if current.exists():
            current.rename_to(self / REPLACED / uuid4().hex / name)
        if temp_dir.exists():
            temp_dir.rename_to(current)

    def resolve(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for the folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
