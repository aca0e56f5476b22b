"""Compact the small files produced by streaming writes into fewer, larger files."""

from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugeline.operators.groups import null_safe_join
from gaugeline.sinks.partitioned import PartitionedTable, file_uri

TARGET_FILE_BYTES = 128 << 20
FILES_PER_SWAP = 50_000
_TASKS_PER_CORE = 4
# Each task sorts the rows of its partitions, which take several times their on-disk size in memory.
_SHARED_TASK_BYTES = 32 << 20


def compact(
    table: PartitionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    files_per_exchange: int = FILES_PER_SWAP,
) -> int:
    """Compact each partition that has multiple small files and return the number of rows rewritten.

    Only those small files are read, and they are replaced only if the output row count matches.
    Files are processed in batches of at most ``files_per_exchange`` until no candidates remain.
    """
    if files_per_exchange < 2:
        raise ValueError("an exchange must be able to merge two files")
    rewritten_count = 0
    while True:
        base_version = table.settle()
        candidates = _find_compaction_candidates(table, target_bytes // 2).take(
            files_per_exchange
        )
        if candidates:
            num_tasks = _TASKS_PER_CORE * table.spark.sparkContext.defaultParallelism
            rewritten_count += _compact_file_groups(
                table,
                list(_assign_bins_to_tasks(candidates, target_bytes, num_tasks)),
                base_version,
            )
        if len(candidates) < files_per_exchange:
            return rewritten_count


def _find_compaction_candidates(
    table: PartitionedTable, small_file_bytes: int
) -> DataFrame:
    small_files = table.files().filter(F.col("length") < small_file_bytes)
    eligible_partitions = (
        small_files.groupBy(*table.folders).count().filter("count > 1")
    )
    return null_safe_join(
        small_files, eligible_partitions, table.folders, "left_semi"
    ).orderBy("path")


def _bin_pack_files(files: Sequence[Row], target_bytes: int) -> Iterator[list[Row]]:
    """Pack each partition's files into bins of at most ``target_bytes``."""
    for _, partition_files in groupby(files, lambda file: file.path.rpartition("/")[0]):
        bin_files, bin_bytes = [], 0
        for file in partition_files:
            if bin_bytes + file.length > target_bytes:
                yield bin_files
                bin_files, bin_bytes = [], 0
            bin_files.append(file)
            bin_bytes += file.length
        yield bin_files


def _assign_bins_to_tasks(
    files: Sequence[Row], target_bytes: int, num_tasks: int
) -> Iterator[list[Row]]:
    """Assign whole bins to tasks by size, so that tiny partitions can share a task.

    Consecutive bins from one partition together exceed the target, so they never share a task.
    """
    avg_task_bytes = sum(file.length for file in files) // num_tasks
    max_task_bytes = min(avg_task_bytes, target_bytes, _SHARED_TASK_BYTES)
    task_files, task_bytes = [], 0
    for bin_files in _bin_pack_files(files, target_bytes):
        bin_bytes = sum(file.length for file in bin_files)
        if task_files and task_bytes + bin_bytes > max_task_bytes:
            yield task_files
            task_files, task_bytes = [], 0
        task_files += bin_files
        task_bytes += bin_bytes
    yield task_files


def _compact_file_groups(
    table: PartitionedTable, file_groups: list[list[Row]], base_version: int
) -> int:
    """Rewrite each group in a single task, as one file per partition, and swap in the new files."""
    paths = [file.path for group in file_groups for file in group]
    assignments = [
        {"uri": file.uri, "_task": task_id}
        for task_id, group in enumerate(file_groups)
        for file in group
    ]
    source = table.read(paths)
    # The number of files per swap is bounded, so the lookup is safe to broadcast.
    task_lookup = F.broadcast(
        table.spark.createDataFrame(pa.Table.from_pylist(assignments))
    )
    with_task_ids = source.select("*", file_uri()).join(task_lookup, "uri")
    repartitioned = with_task_ids.repartitionById(
        len(file_groups), F.col("_task").cast("int")
    )
    staged = table.stage(repartitioned.select(source.columns))

    expected_count = source.count()
    written_count = table.read_staged(staged).count()
    if written_count != expected_count:
        raise RuntimeError(
            f"compaction wrote {written_count} rows of {expected_count}; nothing was replaced"
        )
    table.exchange(paths, staged, base_version)
    return written_count
