"""Upsert sinks backed by a directory, a catalog table or a Kudu table."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.times import DAY
from gaugeline.operators.groups import latest_per_key
from gaugeline.session import cached
from gaugeline.sinks.keyed import KeyedTable, drop_stale_changes
from gaugeline.sinks.staging import Batch


class UpsertSink(Protocol):
    """A table with one row per key. Batch writes are idempotent."""

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, keep: Column | None = None
    ) -> None:
        """Upsert rows by key. Rows that do not satisfy ``keep`` are treated as deletes."""

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch is known to be committed and would be skipped."""
        return False


def open_upsert_sink(
    location: str,
    template_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    period: int = DAY,
) -> UpsertSink:
    """Open ``catalog://name``, ``kudu://masters/name`` or a directory as an upsert sink.

    A missing directory table is created with the schema of ``template_df`` and one partition per
    ``period`` seconds; catalog and Kudu tables must already exist. All sinks store the ``order``
    columns and never overwrite a row with one that sorts lower on them.
    """
    scheme, _, address = location.partition("://")
    if scheme == "catalog":
        return CatalogTable(address, key, order)
    if scheme == "kudu":
        masters, _, name = address.partition("/")
        return KuduTable(masters, name, key, order)
    return KeyedTable.create(
        template_df.sparkSession, location, template_df.dtypes, key, order, period
    )


@dataclass(frozen=True)
class CatalogTable(UpsertSink):
    """A catalog table in a format that supports ``MERGE INTO``."""

    name: str
    key: Sequence[str]
    order: Sequence[str] = ()

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, keep: Column | None = None
    ) -> None:
        changes_df = _deduplicate_changes(df, self.key, self.order, keep).alias(
            "changes"
        )
        values = {
            name: F.col(f"changes.{name}")
            for name in changes_df.columns
            if name != "_kept"
        }
        key_conditions = (
            F.equal_null(f"{self.name}.{name}", values[name]) for name in self.key
        )
        source_order, target_order = (
            F.struct(*(f"{alias}.{name}" for name in self.order))
            for alias in ("changes", self.name)
        )
        is_current = source_order >= target_order if self.order else F.lit(True)
        (
            changes_df.mergeInto(self.name, reduce(operator.and_, key_conditions))
            .whenMatched(is_current & F.col("_kept"))
            .update(values)
            .whenMatched(is_current)
            .delete()
            .whenNotMatched(F.col("_kept"))
            .insert(values)
            .merge()
        )


@dataclass(frozen=True)
class KuduTable(UpsertSink):
    """An Apache Kudu table. Requires the Kudu Spark connector on the classpath.

    Kudu has no conditional upsert, so when ``order`` is set the stored ordering values are read
    first, and only one job may write at a time.
    """

    masters: str
    name: str
    key: Sequence[str]
    order: Sequence[str] = ()

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, keep: Column | None = None
    ) -> None:
        changes_df = _deduplicate_changes(df, self.key, self.order, keep)
        if self.order:
            changes_df = drop_stale_changes(
                changes_df, self.read(df.sparkSession), self.key, self.order
            )
        with cached(changes_df):
            if keep is not None:
                self._write(
                    changes_df.filter("NOT _kept").select(*self.key), "delete_ignore"
                )
            self._write(changes_df.filter("_kept").drop("_kept"), "upsert")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("kudu").options(**self._address()).load()

    def _write(self, df: DataFrame, operation: str) -> None:
        writer = df.write.format("kudu").options(**self._address())
        writer.option("kudu.operation", operation).mode("append").save()

    def _address(self) -> dict[str, str]:
        return {"kudu.master": self.masters, "kudu.table": self.name}


def _deduplicate_changes(
    df: DataFrame, key: Sequence[str], order: Sequence[str], keep: Column | None
) -> DataFrame:
    """Keep the latest row per key if ``order`` is set, and add ``_kept`` (false for deletes)."""
    if order:
        df = latest_per_key(df, key, F.struct(*order))
    return df.withColumn(
        "_kept", F.lit(True) if keep is None else keep.eqNullSafe(True)
    )
