"""The warehouse: a location holding the staging tables, the star schema and any derived tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from playmart.operators.joins import null_safe_join
from playmart.operators.rows import union_all
from playmart.schemas import (
    ACCOUNT_COLUMNS,
    CLOSED_ACCOUNTS,
    EXPORTS,
    LOADED_FILES,
    STAGING_TABLES,
    STAR_TABLES,
)
from playmart.session import create_local_df
from playmart.storage.exports import Export
from playmart.storage.files import Folder
from playmart.storage.scratch import create_scratch_folder
from playmart.storage.spec import TableSpec
from playmart.storage.splits import estimate_task_count
from playmart.storage.table import COMMITS_DIR, Table

ALL_TABLES = (*STAGING_TABLES, *STAR_TABLES)


class Warehouse:
    """Tables under one location. All state is stored in files, so any session can open it.

    Once an account is listed as closed, its rows are filtered out of new data for every table.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._open: dict[str, Table] = {}
        self._exports: dict[str, Export] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, create_scratch_folder(spark, "warehouse").uri)

    def __getitem__(self, spec: TableSpec) -> Table:
        table = self._open.get(spec.name)
        if table is None or not table.spec.stands_for(spec):
            table = Table(self.spark, self.location, spec, self.without_closed_accounts)
            self._open[spec.name] = table
        return table

    def export(self, spec: TableSpec) -> Export:
        """Return the export for ``spec``, a plain Parquet folder under ``exports``."""
        if spec.name not in self._exports:
            self._exports[spec.name] = Export(
                self.spark, f"{self.location}/exports", spec
            )
        return self._exports[spec.name]

    def without_closed_accounts(self, df: DataFrame) -> DataFrame:
        """Filter out rows that reference a closed account."""
        for column in set(ACCOUNT_COLUMNS).intersection(df.columns):
            if self[CLOSED_ACCOUNTS].folders():
                closed_accounts_df = self[CLOSED_ACCOUNTS].read().toDF(column)
                df = null_safe_join(df, closed_accounts_df, [column], "left_anti")
        return df

    def create_tables(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        for spec in specs:
            self[spec].create()

    def reset(self, *, keep_staging: bool = True) -> None:
        """Drop and recreate the star schema tables with the same layout, for a full reload."""
        layouts = [self[spec].spec for spec in ALL_TABLES]
        for spec in (
            STAR_TABLES if keep_staging else (*LOADED_FILES.values(), *ALL_TABLES)
        ):
            self[spec].drop()
        self.create_tables(layouts)

    def lay_out_star(self, num_buckets: int = 0) -> None:
        """Switch the star schema to a key-sorted layout, with facts and users bucketed by user.

        Existing rows are rewritten with the same ids, unless their table already has this layout.
        """
        for spec in STAR_TABLES:
            table = self[spec]
            layout = spec.by_key(num_buckets)
            if not table.exists():
                self[layout].create()
            elif table.spec != layout:
                table.revise(table.folders(), layout=layout)

    def tables(self) -> list[Table]:
        """List all existing tables at this location, including derived tables."""
        return [self[table.stored_spec()] for table in self._found() if table.exists()]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view of the same name."""
        for table in self.tables():
            table.read().createOrReplaceTempView(table.spec.name)

    def unused_folders(self) -> list[str]:
        """List the folders no longer referenced by any table or export at this location."""
        stores = [*self._found(), *map(self.export, EXPORTS)]
        return [folder for store in stores for folder in store.unused_folders()]

    def describe(self) -> DataFrame:
        """Return the position, type and table row count for each column of each existing table."""
        existing_specs = [spec for spec in ALL_TABLES if self[spec].exists()]
        columns_df = create_local_df(
            self.spark,
            [
                (spec.name, position, name, data_type)
                for spec in existing_specs
                for position, (name, data_type) in enumerate(
                    self[spec].read().dtypes, start=1
                )
            ],
            "table_name string, position int, column_name string, data_type string",
        )
        return columns_df.join(
            self.row_counts().select("table_name", "row_count"), "table_name"
        )

    def row_counts(self, specs: Iterable[TableSpec] = ALL_TABLES) -> DataFrame:
        """Count the accepted and quarantined rows in each table's current files."""
        return self._rows(specs).groupBy("table_name").agg(*_row_totals())

    def key_counts(self, specs: Iterable[TableSpec] = STAR_TABLES) -> DataFrame:
        """Return ``row_counts`` plus the distinct key count, which is lower if keys repeat."""
        specs = list(specs)
        counts_df = union_all(
            [
                self._rows(specs),
                *(_partial_distinct_key_counts(self[spec]) for spec in specs),
            ]
        )
        distinct_keys = expr("coalesce(sum(keys), 0) AS distinct_keys")
        return counts_df.groupBy("table_name").agg(*_row_totals(), distinct_keys)

    def _found(self) -> list[Table]:
        """Discover tables with a commit log, including dropped ones, and open them by name only."""
        log_dirs = Folder(self.spark, self.location).glob(f"*/{COMMITS_DIR}")
        return [
            Table(self.spark, self.location, TableSpec(path.split("/")[0], {}))
            for path in log_dirs
        ]

    def _rows(self, specs: Iterable[TableSpec]) -> DataFrame:
        """Return one row per accepted or quarantined row, plus a zero-count row per table."""
        specs = list(specs)
        zero_rows = [(spec.name, 0, 0) for spec in specs]
        dfs = [
            create_local_df(
                self.spark, zero_rows, "table_name string, row_count int, rejected int"
            )
        ]
        for spec in specs:
            table = self[spec]
            name_expr = f"'{spec.name}' AS table_name"
            dfs.append(table.read().selectExpr(name_expr, "1 AS row_count"))
            dfs.append(table.quarantine().selectExpr(name_expr, "1 AS rejected"))
        return union_all(dfs)


def _partial_distinct_key_counts(table: Table) -> DataFrame:
    """Return rows whose ``keys`` sum to the table's distinct key count. Null counts as one key."""
    spec = table.spec
    keys_df = table.read().select(spec.key).toDF("key")
    name_expr = f"'{spec.name}' AS table_name"
    if spec.columns[spec.key] == "bigint":
        # Ids are assigned in consecutive runs, so pack 64 into each bitmap to shrink the shuffle.
        bitmap = expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
        bitmaps_df = keys_df.groupBy(shiftright("key", 6)).agg(bitmap)
        return bitmaps_df.selectExpr(
            name_expr, "sum(coalesce(bit_count(bits), 1)) AS keys"
        )
    if spec.columns[spec.key] == "timestamp_ntz" and (
        num_tasks := estimate_task_count(keys_df)
    ):
        keys_df = keys_df.repartition(num_tasks, "key")
    return keys_df.distinct().selectExpr(name_expr, "count(*) AS keys")


def _row_totals() -> list[Column]:
    return [F.sum(column).alias(column) for column in ("row_count", "rejected")]
