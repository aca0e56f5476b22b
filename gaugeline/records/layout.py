"""The mapping between a JSON record and a flat row."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gaugeline.functions.json_text import parse_json_object, to_json_record


def with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns, evaluating each expensive expression only once per row.

    Predicate pushdown inlines projected expressions into filters, so each condition on a parsed
    field would parse the string again. Wrapping the columns in a generator blocks the pushdown.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *other_cols, F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    )


def build_record_key(*parts: Column | str) -> Column:
    """Concatenate the parts of a composite key with underscores, skipping nulls."""
    return F.concat_ws("_", *parts)


@dataclass(frozen=True)
class RecordLayout:
    """Maps the name of each flat string column to the path of its field in the JSON record."""

    paths: Mapping[str, tuple[str, ...]]

    @classmethod
    def flat(cls, *names: str) -> "RecordLayout":
        """Return a layout that maps top-level fields to columns of the same name."""
        return cls({name: (name,) for name in names})

    @property
    def columns(self) -> list[str]:
        return list(self.paths)

    def declared_paths(self) -> set[str]:
        """Return the dotted paths of all fields, including their parent objects."""
        paths = self.paths.values()
        return {
            ".".join(path[: depth + 1]) for path in paths for depth in range(len(path))
        }

    def flatten(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        source: str = "payload",
    ) -> DataFrame:
        """Extract ``columns`` from the JSON in ``source`` as strings and add a ``well_formed`` flag.

        Missing fields are null, as are all fields of a malformed record. The parser skips fields
        that are not selected.
        """
        columns = self.columns if columns is None else columns
        schema = _build_schema(self._tree(columns))
        parsed_df = with_columns_computed_once(
            df, {"_record": parse_json_object(source, schema)}
        )
        fields = {
            name: F.expr(_quote_field_path("_record", *self.paths[name]))
            for name in columns
        }
        return parsed_df.withColumns(
            {"well_formed": F.isnotnull("_record"), **fields}
        ).drop("_record")

    def nest(self) -> Column:
        """Serialize the flat columns to a nested JSON record, the inverse of :meth:`flatten`."""
        return to_json_record(*_fields(self._tree(self.columns)))

    def _tree(self, columns: Iterable[str]) -> dict:
        """Return nested dictionaries shaped like the record, with column names as leaves."""
        root: dict = {}
        for column in columns:
            *parents, leaf = self.paths[column]
            node = root
            for parent in parents:
                node = node.setdefault(parent, {})
            node[leaf] = column
        return root


def _quote_field_path(*path: str) -> str:
    return ".".join("`{}`".format(part.replace("`", "``")) for part in path)


def _build_schema(tree: dict) -> StructType:
    schema = StructType()
    for name, node in tree.items():
        schema.add(
            name, _build_schema(node) if isinstance(node, dict) else StringType()
        )
    return schema


def _fields(tree: dict) -> list[Column]:
    return [
        (F.struct(*_fields(node)) if isinstance(node, dict) else F.col(node)).alias(
            name
        )
        for name, node in tree.items()
    ]
