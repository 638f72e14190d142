"""File utilities for Hadoop-compatible file systems: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

_MAX_CONCURRENT_REQUESTS = 32
_INITIAL_READ_BYTES = 512


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = spark._jvm
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a folder. The path must exist."""
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of the entries in ``folder``."""
        return sorted(
            item.getPath().getName() for item in self._fs.listStatus(self._path(folder))
        )

    def full_path(self, path: str) -> str:
        """Return ``path`` as a fully qualified, absolute path including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def first_lines(self, paths: Sequence[str]) -> Iterator[bytes | None]:
        """Yield each file's first line, or None if it is empty. Decompress by file extension."""
        codecs = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._fs.getConf()
        )

        def read_first_line(file_path: str) -> bytes | None:
            path, buffer = self._path(file_path), b""
            codec = codecs.getCodec(path)
            raw_stream = self._fs.open(path)
            with closing(
                codec.createInputStream(raw_stream) if codec else raw_stream
            ) as stream:
                while b"\n" not in buffer and (
                    chunk := stream.readNBytes(len(buffer) + _INITIAL_READ_BYTES)
                ):
                    buffer += chunk
            return buffer.partition(b"\n")[0] if buffer else None

        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for offset in range(0, len(paths), _MAX_CONCURRENT_REQUESTS):
                yield from pool.map(
                    read_first_line, paths[offset : offset + _MAX_CONCURRENT_REQUESTS]
                )

    def write_once(self, folder: str, name: str, text: str) -> bool:
        """Create a small file atomically. Return False if it already exists."""
        target_path = self._path(f"{folder}/{name}")
        temp_path = self._path(f"{folder}/.draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )

    def make_temporary(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in ``parent`` that is deleted on application exit."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))
        self._made.add(folder)
        return folder

    def remove_temporaries(self) -> None:
        """Immediately delete the folders this instance created with :meth:`make_temporary`."""
        while self._made:
            self.remove(self._made.pop())

    def remove(self, folder: str) -> None:
        """Delete a folder recursively. Use only on folders the caller created in this run."""
        self._fs.delete(self._path(folder), True)
        self._fs.cancelDeleteOnExit(self._path(folder))
