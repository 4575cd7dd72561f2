"""Table definitions: schema, constraints and physical layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and physical layout.

    Attributes:
        columns: Column names and Spark types, in order. The first is the key (not enforced).
        required: Non-nullable columns. Rows with a null in any of them are quarantined.
        reject_when: An additional SQL predicate that quarantines matching rows.
        identity: A column populated with unused IDs when it is missing from the input.
        lineage: Optional columns that are stored with each row but only read on request.
        folders: Partition column names mapped to the SQL expressions that compute them.
        order: The column by which each file is sorted, enabling data skipping for filters on it.
        ranged: Whether each write's files are range-partitioned by key within each bucket.
        distribution: The column by which a range-partitioned table can be hash-bucketed.
        slices: The number of buckets, or 0 if the table is not bucketed.
        latest_wins: Whether newly written rows supersede earlier rows with the same key.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    reject_when: str = "false"
    identity: str | None = None
    lineage: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)
    order: str | None = None
    ranged: bool = False
    distribution: str | None = None
    slices: int = 0
    latest_wins: bool = False

    @property
    def key(self) -> str:
        """The declared key column."""
        return next(iter(self.columns), "")

    @property
    def order_columns(self) -> list[str]:
        """The sort column as a list, which is empty for an unsorted table."""
        return [self.order] if self.order else []

    def by_month_of(self, time_column: str) -> TableSpec:
        """This table in folders such as ``period=202503``, each file in time order."""
        period_sql = f"coalesce(year({time_column}) * 100 + month({time_column}), 0)"
        return replace(self, folders={"period": period_sql}, order=time_column)

    def by_key(self, num_buckets: int = 0) -> TableSpec:
        """Return a copy range-partitioned by key, and bucketed if it has a distribution column."""
        num_buckets = num_buckets if self.distribution else 0
        return replace(
            self, folders={}, order=self.key, ranged=True, slices=num_buckets
        )

    def for_upserts(self) -> TableSpec:
        """Return a copy in which appended rows supersede existing rows with the same key."""
        return replace(self, order=self.key, latest_wins=True)

    def stands_for(self, other: TableSpec) -> bool:
        """Return whether this spec equals ``other`` or its ``by_key`` variant."""
        return self == other or (not other.ranged and self == other.by_key(self.slices))

    def slice_number(self) -> Column:
        """Return an expression for a row's Spark bucket ID, or 0 if the table is not bucketed."""
        return (
            pmod(F.hash(self.distribution), lit(self.slices)) if self.slices else lit(0)
        )

    def folder_name(self) -> Column:
        """Return a ``folder`` column with each row's partition path, empty if unpartitioned."""
        path_segments = [
            f"concat('{name}=', {expr})" for name, expr in self.folders.items()
        ]
        return concat_ws("/", *map(F.expr, path_segments)).alias("folder")

    def conform(
        self, df: DataFrame, *extra_exprs: str, lineage: bool = False
    ) -> DataFrame:
        """Select and cast the columns of ``df`` to the table schema, followed by ``extra_exprs``.

        With ``lineage``, include the lineage columns and fill missing lineage or identity columns
        with nulls.
        """
        target_schema = {**self.columns, **self.lineage} if lineage else self.columns
        missing_columns = (
            {*self.lineage, self.identity} - set(df.columns) if lineage else set()
        )
        source_exprs = {
            column: "NULL" if column in missing_columns else f"`{column}`"
            for column in target_schema
        }
        casts = (
            f"CAST({source_exprs[c]} AS {target_schema[c]}) AS `{c}`"
            for c in target_schema
        )
        return df.selectExpr(*casts, *extra_exprs)

    def is_rejected(self) -> Column:
        """Return a predicate for rows that violate any of the table's constraints."""
        return F.expr(
            " OR ".join([self.reject_when, *(f"`{c}` IS NULL" for c in self.required)])
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows that satisfy the table's constraints."""
        return df.filter(~self.is_rejected())

    def null_counts(self) -> list[Column]:
        """Return a null-count aggregate for each required column, aliased to the column's name."""
        return [F.expr(f"count_if(`{c}` IS NULL) AS `{c}`") for c in self.required]
