"""File and folder metadata on any store that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or subfolder in a folder listing."""

    name: str
    is_folder: bool


class Location:
    """A path or URI, resolved through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _store(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        qualified = self._store.makeQualified(self._hadoop_path)
        return Location(self.spark, qualified.getParent().toString())

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI, as Spark reports it in ``_metadata.file_path``."""
        qualified = self._store.makeQualified(self._hadoop_path).toString()
        return Location(self.spark, qualified)._hadoop_path.toUri().toString()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark readers treat every path as a glob."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def stream_pattern(self) -> str:
        """The escaped path for a file stream source, which accepts a single file only as a glob."""
        if self.is_folder():
            return self.pattern
        return f"{self.parent.pattern}/{{{Location(self.spark, self.name).pattern}}}"

    def exists(self) -> bool:
        return self._store.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._store.getFileStatus(self._hadoop_path).isDirectory()

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._store.getFileStatus(self._hadoop_path).getModificationTime()

    def entries(self) -> list[Entry]:
        """List the entries visible to Spark, sorted by name; empty if the folder is missing."""
        if not self.exists():
            return []
        all_entries = (
            Entry(status.getPath().getName(), status.isDirectory())
            for status in self._store.listStatus(self._hadoop_path)
        )
        visible = (
            entry for entry in all_entries if not entry.name.startswith(("_", "."))
        )
        return sorted(visible, key=lambda entry: entry.name)

    def folders_holding(self, marker: str) -> list[Location]:
        """Return the subfolders that contain a file named ``marker``."""
        glob = Location(self.spark, f"{self.pattern}/*/{marker}")
        matches = self._store.globStatus(glob._hadoop_path) or ()
        return [self / status.getPath().getParent().getName() for status in matches]

    def files(self) -> Iterator[Location]:
        """Yield this file, or lazily yield all files under this folder, recursively."""
        if not self.is_folder():
            yield self
            return
        for entry in self.entries():
            yield from (self / entry.name).files()

    def first_line(self) -> str | None:
        """Return the first non-blank line, decompressing the file based on its extension."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._store.getConf()).getCodec(self._hadoop_path)
        stream = self._store.open(self._hadoop_path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            lines = iter(self._java("java.io.BufferedReader")(reader).readLine, None)
            lines_without_bom = (line.removeprefix("\ufeff") for line in lines)
            return next((line for line in lines_without_bom if line.strip(" \t")), None)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._store.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._store.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    def make_folder(self) -> None:
        self._store.mkdirs(self._hadoop_path)

    def move_entries(self, names: Iterable[str], target: Location) -> None:
        """Move the named entries to the folder ``target``, where they must not already exist."""
        target.make_folder()
        path_class = self._java("org.apache.hadoop.fs.Path")
        for name in names:
            src = path_class(self._hadoop_path, name)
            dst = path_class(target._hadoop_path, name)
            if not self._store.rename(src, dst):
                raise OSError(f"could not move {name} from {self} to {target}")


class ManagedFolder(Location):
    """A uniquely named folder created by this object. Tillbook deletes no other kind of path.

    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        self._store.delete(self._hadoop_path, True)

    def discard_at_exit(self) -> None:
        self._store.deleteOnExit(self._hadoop_path)
