"""Parquet or JSON tables with Hive-style ``<column>=<value>`` partitions, for any reader."""

import json
import operator
import re
import threading
from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.sinks.staging import Batch, deliver, move_contents, new_staging_path
from gaugeline.storage import Storage, run_concurrently, load_paths
from gaugeline.streaming.settings import session_settings

# A partition value that is not a valid directory name is replaced by its hash. The original value
# is stored in the data files as ``original_<column>``.
_DIGEST_PREFIX = "~sha256-"
_UNSAFE_PARTITION_PATTERN = (
    rf"\A(?:{_DIGEST_PREFIX}|__HIVE_DEFAULT_PARTITION__\z)|\._COPYING_\z|\x00"
)
_MAX_NAME_BYTES = 255
_ESCAPED_BY_SPARK = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

_FORMAT_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
}
_LISTING_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "long",
    "content": "binary",
}

# Spark runs one listing task per path, up to this limit. The setting is session-wide, so a lock
# ensures that only one reader overrides it at a time.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_OPEN_LOCK = threading.Lock()

# Spark embeds a write ID in each output file name. Track the IDs written by this process.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")
_own_writes: set[str] = set()


class PartitionedTable:
    """An append-only table in ``<path>/<column>=<value>/...``; empty partition values become null.

    Supports concurrent appends from multiple jobs, including during maintenance. The cost of an
    append is independent of table size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the existing table at ``path``."""
        self.spark = spark
        self.path = path.rstrip("/")
        self._storage = Storage(spark, path)
        if not self._storage.exists(f"{self.path}/_table"):
            raise FileNotFoundError(f"there is no table at {path}")
        definition = json.loads(self._storage.read_text(f"{self.path}/_table"))
        self.columns: dict[str, str] = definition["columns"]
        self.folders: list[str] = definition["folders"]
        self._format: str = definition["format"]

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[tuple[str, str]],
        folders: Sequence[str],
        file_format: str = "parquet",
    ) -> "PartitionedTable":
        """Open the table at ``path``, creating it with the given schema if it does not exist."""
        expected = {
            "columns": dict(columns),
            "folders": list(folders),
            "format": file_format,
        }
        storage = Storage(spark, path)
        metadata_path = f"{path.rstrip('/')}/_table"
        if not storage.exists(metadata_path):
            with suppress(FileExistsError):
                storage.create_text(metadata_path, json.dumps(expected))
        if (actual := json.loads(storage.read_text(metadata_path))) != expected:
            raise ValueError(
                f"{path} holds a table defined as {actual}, not {expected}"
            )
        return cls(spark, path)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, writing one file per partition, or several for a large partition."""
        empty_as_null = {name: F.nullif(name, F.lit("")) for name in self.folders}
        normalized_df = rows.withColumns(empty_as_null).select(*self.columns)
        rebalanced_df = normalized_df.hint("rebalance", *self.folders)
        deliver(self._storage, self.path, lambda: self.stage(rebalanced_df), batch)

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given files. Supports partition pruning."""
        self.settle()
        return self._rows(self.path, [self.path] if paths is None else paths)

    def files(self) -> DataFrame:
        """List the data files with their partition values, ``path``, ``uri`` and ``length``."""
        self.settle()
        partition_schema = dict.fromkeys(self.folders, "string")
        files_df = self._load(
            [self.path], partition_schema | _LISTING_SCHEMA, "binaryFile"
        )
        if files_df.columns[0] in partition_schema:
            # Spark puts partition columns last, unless it found no files to discover them from.
            file_schema = {"path": "string", "uri": "string", "length": "long"}
            return load_paths(self.spark, [], partition_schema | file_schema)
        return files_df.select(*self.folders, "path", file_uri(), "length")

    def folder_name(self, column: str) -> Column:
        """Return the partition value for ``column``, hashed if it is not a valid directory name."""
        unsafe_pattern = (
            _UNSAFE_PARTITION_PATTERN
            if self._storage.takes_unicode_names
            else rf"{_UNSAFE_PARTITION_PATTERN}|\P{{ASCII}}"
        )
        num_bytes = F.octet_length(column)
        max_bytes = _MAX_NAME_BYTES - len(f"{column}=")
        escape_count = F.regexp_count(column, F.lit(_ESCAPED_BY_SPARK))
        within_limit = (3 * num_bytes <= max_bytes) | (
            num_bytes + 2 * escape_count <= max_bytes
        )
        digest = F.concat(F.lit(_DIGEST_PREFIX), F.sha2(column, 256))
        return F.when(
            within_limit & ~F.col(column).rlike(unsafe_pattern), F.col(column)
        ).otherwise(digest)

    def stage(self, rows: DataFrame) -> str:
        """Write rows to a hidden staging directory without repartitioning, and return its path."""
        partition_exprs = {column: self.folder_name(column) for column in self.folders}
        staging_path = self._write(rows.withColumns(partition_exprs))
        digest_globs = (
            f"{'*/' * depth}*={_DIGEST_PREFIX}*"
            for depth in range(len(partition_exprs))
        )
        if not any(
            self._storage.last_name(staging_path, pattern) for pattern in digest_globs
        ):
            return staging_path

        self._storage.remove(staging_path)
        self._storage.make_folder(f"{self.path}/_has_digests")
        originals = {
            original(column): F.nullif(column, expr)
            for column, expr in partition_exprs.items()
        }
        return self._write(rows.withColumns(originals | partition_exprs))

    def read_staged(self, draft: str) -> DataFrame:
        """Read a staging directory so that its rows can be validated before the commit."""
        return self._rows(draft, [draft])

    def exchange(
        self,
        paths: Sequence[str],
        draft: str,
        after: int,
        into: "PartitionedTable | None" = None,
    ) -> None:
        """Replace ``paths`` with their rewrite staged in ``draft``, in this table or in ``into``.

        ``after`` is the version :meth:`settle` returned before the files were listed. The commit is
        a single atomic rename, which fails if another replacement has been committed since.
        """
        plan = {
            "retire": list(paths),
            "into": self._storage.full_name((into or self).path),
        }
        self._storage.create_text(f"{draft}/_plan", json.dumps(plan))
        try:
            self._storage.rename(draft, f"{self.path}/_exchanges/{after + 1:09d}")
        except FileExistsError:
            raise RuntimeError(
                f"another job replaced files of {self.path} meanwhile"
            ) from None
        self.settle()

    def settle(self) -> int:
        """Finish applying the latest replacement commit and return its version, or 0 if none.

        Replaced files are deleted if this process wrote them, and otherwise moved to ``_replaced``.
        """
        version = self._storage.last_name(f"{self.path}/_exchanges")
        commit_dir = f"{self.path}/_exchanges/{version}"
        if version and not self._storage.exists(f"{commit_dir}/_done"):
            plan = json.loads(self._storage.read_text(f"{commit_dir}/_plan"))
            move_contents(self._storage, commit_dir, plan["into"])
            replaced_files = list(enumerate(plan["retire"]))
            run_concurrently(
                lambda entry: self._retire(version, *entry), replaced_files
            )
            self._storage.make_folder(f"{commit_dir}/_done")
        return int(version or 0)

    def _retire(self, version: str, number: int, path: str) -> None:
        if _own_writes.intersection(_WRITE_ID_PATTERN.findall(path.rpartition("/")[2])):
            self._storage.remove(path)
        elif self._storage.exists(path):
            with suppress(FileExistsError):
                self._storage.rename(path, f"{self.path}/_replaced/{version}/{number}")

    def _load(
        self,
        paths: Sequence[str],
        columns: Mapping[str, str],
        file_format: str,
        **options: str,
    ) -> DataFrame:
        parallelism = (
            _LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        with _OPEN_LOCK, session_settings(
            self.spark, {_LISTING_PARALLELISM_KEY: str(parallelism)}
        ):
            return load_paths(self.spark, paths, columns, file_format, **options)

    def _write(self, rows: DataFrame) -> str:
        staging_path = new_staging_path(self.path)
        options = _FORMAT_OPTIONS.get(self._format, {})
        rows.write.save(staging_path, self._format, partitionBy=self.folders, **options)
        part_file = self._storage.last_name(
            staging_path, f"{'*/' * len(self.folders)}part-*"
        )
        _own_writes.update(_WRITE_ID_PATTERN.findall(part_file or ""))
        return staging_path

    def _rows(self, root: str, paths: Sequence[str]) -> DataFrame:
        options = {"basePath": root, **_FORMAT_OPTIONS.get(self._format, {})}
        if not self._storage.exists(f"{self.path}/_has_digests"):
            df = self._load(paths, self.columns, self._format, **options)
            return df.select(*self.columns)

        columns = self.columns | {original(name): "string" for name in self.folders}
        df = self._load(paths, columns, self._format, **options)
        restored_cols = {
            name: F.coalesce(original(name), name) for name in self.folders
        }
        if paths != [root]:
            return df.withColumns(restored_cols).select(*self.columns)
        # Read hashed partitions in a separate branch so partition pruning still works on the rest.
        prefix_checks = (
            F.col(name).startswith(_DIGEST_PREFIX) for name in self.folders
        )
        is_hashed = reduce(operator.or_, prefix_checks).eqNullSafe(True)
        union_df = df.filter(~is_hashed).unionByName(
            df.filter(is_hashed).withColumns(restored_cols)
        )
        return union_df.select(*self.columns)


def original(column: str) -> str:
    """Return the name of the column that stores a hashed partition's original value."""
    return f"original_{column}"


def file_uri() -> Column:
    """Return the ``uri`` of each row's source file."""
    return F.col("_metadata.file_path").alias("uri")
