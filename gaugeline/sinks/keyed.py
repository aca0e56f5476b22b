"""A time-partitioned Parquet table with one row per key."""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.times import DAY, RECORD_TIME_FORMAT, parse_time, period_index
from gaugeline.operators.groups import null_safe_join, latest_per_key
from gaugeline.operators.pruning import spans_by_period, overlaps_spans
from gaugeline.session import cached
from gaugeline.sinks.staging import Batch
from gaugeline.storage import Storage, literal_path, load_paths, build_empty_query

# Number of versions to retain a replaced directory for, since readers may still be using it.
KEPT_VERSIONS = 10

_UNDATED_PARTITION = "none"


@dataclass(frozen=True)
class _Manifest:
    """The table definition, each partition's current directory, and each stream's last batch."""

    definition: dict
    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number


class KeyedTable:
    """A table whose upserts read and rewrite only the affected time partitions.

    Rows are partitioned by the first key column: a timestamp, or a string ending in one. All other
    rows share one undated partition. An upsert rewrites its partitions and then commits a manifest,
    so it is atomic for readers. If two writes are concurrent, the second commit fails.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the existing table at ``path``."""
        self._spark = spark
        self._path = path.rstrip("/")
        self._storage = Storage(spark, path)
        self._own_writes: set[str] = set()
        self._own_replaced: deque[tuple[int, str]] = deque()

        self._definition = self._latest().definition
        self.columns: dict[str, str] = self._definition["columns"]
        self.key: list[str] = self._definition["key"]
        self._order: list[str] = self._definition["order"]
        self._period: int = self._definition["period"]

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[tuple[str, str]],
        key: Sequence[str],
        order: Sequence[str] = (),
        period: int = DAY,
    ) -> "KeyedTable":
        """Open the table at ``path``, creating it with the given schema if it does not exist.

        For each key, the row with the highest ``order`` is kept; ties go to the later write.
        ``period`` is in seconds; a shorter one makes upserts cheaper but creates more partitions.
        """
        definition = {
            "columns": dict(columns),
            "key": [*key],
            "order": [*order],
            "period": period,
        }
        storage = Storage(spark, path)
        root = path.rstrip("/")
        if not storage.last_name(f"{root}/_versions", "*.json"):
            _commit_manifest(storage, root, _Manifest(definition))
        table = cls(spark, path)
        if table._definition != definition:
            raise ValueError(
                f"{path} holds a table defined as {table._definition}, not {definition}"
            )
        return table

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has already been committed."""
        return self._latest().holds(batch)

    def read(self) -> DataFrame:
        """Read the current snapshot with a plain Parquet scan."""
        return self._load(self._latest(), lambda period: True)

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions for the keys in ``rows``; the result may include other keys."""
        return self._load(self._latest(), self._periods_of(rows).__contains__)

    def read_around(
        self, rows: DataFrame, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Read at least the rows within ``before``/``after`` seconds of a timestamp in ``rows``."""
        manifest = self._latest()
        time_col = self.key[0]
        period_seconds = self._period
        spans = (
            spans_by_period(rows, time_col, time_col, period_seconds, before, after)
            if manifest.folders
            else []
        )
        periods = {
            str(n)
            for start, end in spans
            for n in range(start // period_seconds, end // period_seconds + 1)
        }
        return self._load(manifest, periods.__contains__).filter(
            overlaps_spans(spans, time_col, time_col)
        )

    def read_since(self, second: int) -> DataFrame:
        """Read the partition containing Unix time ``second``, all later ones, and undated rows."""
        min_period = second // self._period
        return self._load(
            self._latest(),
            lambda period: period == _UNDATED_PARTITION or int(period) >= min_period,
        )

    def upsert(
        self, rows: DataFrame, batch: Batch | None = None, keep: Column | None = None
    ) -> None:
        """Atomically upsert ``rows``, treating those that do not satisfy ``keep`` as deletes.

        Duplicate keys are allowed in the input only if the table has ``order`` columns.
        """
        is_live = F.lit(True) if keep is None else keep.eqNullSafe(True)
        changes = rows.select(*self.columns, is_live.alias("_live"))
        if self._order:
            changes = latest_per_key(changes, self.key, F.struct(*self._order))
        self._apply(changes, self._order, batch)

    def replace(
        self, old_rows: DataFrame, new_rows: DataFrame, batch: Batch | None = None
    ) -> None:
        """Atomically delete the keys in ``old_rows`` and then upsert ``new_rows``."""
        deletes = old_rows.select(*self.key, F.lit(False).alias("_live"))
        upserts = new_rows.select(*self.columns, F.lit(True).alias("_live"))
        self._apply(upserts.unionByName(deletes, allowMissingColumns=True), (), batch)

    def expose(self, name: str) -> None:
        """Register the current snapshot as a view in the session catalog."""
        root = literal_path(self._storage.full_name(self._path)).replace("`", "``")
        folders = ",".join(self._latest().folders.values())
        scan = f"SELECT * FROM parquet.`{root}/{{{folders}}}`"
        query = scan if folders else build_empty_query(self.columns)
        quoted_name = ".".join(
            f"`{part.replace('`', '``')}`" for part in name.split(".")
        )
        self._spark.sql(f"CREATE OR REPLACE VIEW {quoted_name} AS {query}")

    def _apply(
        self, changes: DataFrame, order: Sequence[str], batch: Batch | None
    ) -> None:
        manifest = self._latest()
        if manifest.holds(batch):
            return
        if not manifest.folders:
            self._rewrite(manifest, (), changes.filter("_live"), batch)
            return
        with cached(changes):
            affected_periods = self._periods_of(changes)
            existing = self._load(manifest, affected_periods.__contains__)
            latest_changes = drop_stale_changes(changes, existing, self.key, order)
            unchanged = null_safe_join(
                existing, latest_changes.select(*self.key), self.key, "left_anti"
            )
            self._rewrite(
                manifest,
                affected_periods,
                latest_changes.filter("_live")[unchanged.columns].union(unchanged),
                batch,
            )

    def _rewrite(
        self,
        before: _Manifest,
        affected_periods: Collection[str],
        rows: DataFrame,
        batch: Batch | None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any other ``affected_periods``."""
        write_id = uuid.uuid4().hex
        self._own_writes.add(write_id)
        rebalanced = rows.select(*self.columns, self._period_name()).hint(
            "rebalance", "_period"
        )
        writer = rebalanced.sortWithinPartitions(
            "_period", self.key[0]
        ).write.partitionBy("_period")
        writer.parquet(f"{self._path}/{write_id}")

        new_folders = self._storage.names(f"{self._path}/{write_id}", "_period=*")
        folders = {
            period: name
            for period, name in before.folders.items()
            if period not in affected_periods
        }
        folders |= {
            name.removeprefix("_period="): f"{write_id}/{name}" for name in new_folders
        }
        batches = before.batches | (dict([batch]) if batch else {})
        after = replace(
            before, version=before.version + 1, folders=folders, batches=batches
        )
        self._tidy(before, after, _commit_manifest(self._storage, self._path, after))

    def _tidy(self, before: _Manifest, after: _Manifest, manifest_file: str) -> None:
        """Delete expired manifests and directories, but only those written by this instance."""
        active_writes = {folder.partition("/")[0] for folder in after.folders.values()}
        replaced = set(before.folders.values()) - set(after.folders.values())
        own_replaced = [
            folder
            for folder in replaced
            if folder.partition("/")[0] in self._own_writes
        ]
        paths = [
            f"{self._path}/{folder}"
            for folder in (*own_replaced, *(self._own_writes - active_writes))
        ]
        self._own_writes &= active_writes
        self._own_replaced.extend(
            (after.version, path) for path in (*paths, manifest_file)
        )
        while self._own_replaced[0][0] < after.version - KEPT_VERSIONS:
            self._storage.remove(self._own_replaced.popleft()[1])

    def _period_name(self) -> Column:
        timestamp = F.col(self.key[0])
        if self.columns[self.key[0]] != "timestamp":
            suffix = F.right(timestamp.cast("string"), F.lit(len(RECORD_TIME_FORMAT)))
            timestamp = parse_time(F.replace(suffix, F.lit("-"), F.lit("/")))
        partition_value = period_index(timestamp, self._period).cast("string")
        return F.coalesce(partition_value, F.lit(_UNDATED_PARTITION)).alias("_period")

    def _periods_of(self, rows: DataFrame) -> set[str]:
        return {
            period
            for (period,) in rows.select(self._period_name()).distinct().collect()
        }

    def _load(
        self, manifest: _Manifest, partition_filter: Callable[[str], bool]
    ) -> DataFrame:
        folders = (
            folder
            for period, folder in manifest.folders.items()
            if partition_filter(period)
        )
        return load_paths(
            self._spark, [f"{self._path}/{name}" for name in folders], self.columns
        )

    def _latest(self) -> _Manifest:
        name = self._storage.last_name(f"{self._path}/_versions", "*.json")
        if name is None:
            raise FileNotFoundError(f"there is no table at {self._path}")
        return _Manifest(
            **json.loads(self._storage.read_text(f"{self._path}/_versions/{name}"))
        )


def drop_stale_changes(
    changes: DataFrame, existing: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop changes whose key has an existing row with a higher ``order`` value."""
    if not order:
        return changes
    existing_order = existing.select(*key, F.struct(*order).alias("_stored"))
    is_stale = F.col("_stored") > F.struct(*order)
    return null_safe_join(changes, existing_order, key, "left_anti", is_stale)


def _commit_manifest(storage: Storage, path: str, manifest: _Manifest) -> str:
    versions_dir = f"{path}/_versions"
    name = f"{manifest.version:012d}.json"
    # Check for newer versions too: another writer may have already committed and expired this one.
    if (storage.last_name(versions_dir, "*.json") or "") < name:
        try:
            storage.create_text(f"{versions_dir}/{name}", json.dumps(asdict(manifest)))
            return f"{versions_dir}/{name}"
        except FileExistsError:
            pass
    raise RuntimeError(
        f"another job wrote to {path} meanwhile; this write was not applied"
    )
