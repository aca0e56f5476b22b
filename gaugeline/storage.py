"""File utilities for any Hadoop-compatible file system that Spark is configured to access."""

import os
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_Item = TypeVar("_Item")
_MAX_CONCURRENT_OPERATIONS = 8


class Storage:
    """Wraps the Hadoop file system for ``location``. Handles metadata only, not table data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._system = self._path(location).getFileSystem(
            self._context._jsc.hadoopConfiguration()
        )
        self.is_local: bool = self._system.getUri().getScheme() == "file"

    @property
    def takes_unicode_names(self) -> bool:
        encoding = self._context._jvm.System.getProperty("sun.jnu.encoding")
        return not self.is_local or encoding == "UTF-8"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the names of entries under a directory that match a glob, in lexical order."""
        return [
            entry.getPath().getName() for entry in self._matches(directory, pattern)
        ]

    def last_name(self, directory: str, pattern: str = "*") -> str | None:
        """Return the last of :meth:`names` without fetching the others from the JVM."""
        entries = self._matches(directory, pattern)
        return entries[-1].getPath().getName() if entries else None

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Atomically rename a file or directory, failing if the target exists.

        If several callers race to rename non-empty directories to one target, exactly one succeeds.
        """
        if not self.exists(target):
            self.make_folder(target.rpartition("/")[0])
            if self._try_rename(self._path(source), self._path(target)):
                return
        error_type = FileExistsError if self.exists(target) else OSError
        raise error_type(f"cannot rename {source} to {target}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._system.deleteOnExit(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. If several callers race, only one succeeds."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self.is_local:
                # A local rename would overwrite another writer's file; a hard link fails instead.
                os.link(
                    *(
                        self._system.pathToFile(self._path(p)).getPath()
                        for p in (temp_path, path)
                    )
                )
            else:
                self.rename(temp_path, path)
        finally:
            self.remove(temp_path)

    def _try_rename(self, source: object, target: object) -> bool:
        # FileSystem.rename would nest the source directory inside a concurrently created target.
        fs = self._system
        try:
            if not fs.isDirectory(source):
                return fs.rename(source, target)
            if self.is_local:
                return fs.pathToFile(source).renameTo(fs.pathToFile(target))
            file_context = self._hadoop.FileContext.getFileContext(
                fs.getUri(), fs.getConf()
            )
            no_options = self._context._gateway.new_array(
                self._hadoop.Options.Rename, 0
            )
            file_context.rename(
                fs.makeQualified(source), fs.makeQualified(target), no_options
            )
            return True
        except Py4JJavaError:
            if fs.exists(target):
                return False
            raise

    def _matches(self, directory: str, pattern: str) -> Sequence:
        return (
            self._system.globStatus(self._path(f"{literal_path(directory)}/{pattern}"))
            or []
        )


def run_concurrently(
    operation: Callable[[_Item], None], items: Sequence[_Item]
) -> None:
    """Run independent I/O-bound operations to completion, using a thread pool if there are many."""
    if len(items) <= _MAX_CONCURRENT_OPERATIONS:
        for item in items:
            operation(item)
        return
    with ThreadPoolExecutor(_MAX_CONCURRENT_OPERATIONS) as pool:
        list(pool.map(operation, items))


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Hadoop and Spark treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def load_paths(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Mapping[str, str],
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files or directories with an explicit schema."""
    if not paths:
        # The optimizer recognizes this as an empty relation and eliminates joins with it.
        return spark.sql(build_empty_query(columns))
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    return spark.read.load(
        list(map(literal_path, paths)), file_format, schema, **options
    )


def build_empty_query(columns: Mapping[str, str]) -> str:
    """Build a SQL query that returns no rows and has the given schema."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return f"SELECT {null_exprs} LIMIT 0"
