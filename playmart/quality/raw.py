"""Dry-run validation of raw records, using the same parser as a real load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, when

from playmart.functions.text import TEXT_WIDTH, is_blank
from playmart.session import create_local_df
from playmart.sources.mapping import KeyMapping
from playmart.sources.records import parse_records, with_fields


@dataclass(frozen=True)
class RawSource:
    """Raw records (``file_path``, ``line_no``, ``raw``) with their target schema and key mapping."""

    name: str
    records: DataFrame
    columns: Mapping[str, str]
    keys: KeyMapping

    def refused_records(self) -> DataFrame:
        """Return the records a load would quarantine, with their source location and reason."""
        non_string_columns = {
            column: dtype for column, dtype in self.columns.items() if dtype != "string"
        }
        parsed = parse_records(
            self.records,
            non_string_columns,
            {column: self.keys[column] for column in non_string_columns},
        )
        rejected = parsed.filter("reason IS NOT NULL")
        return self._labelled(
            rejected.select("file_path", "line_no", "reason", "bad_key", "raw")
        )

    def cleaning_counts(self) -> DataFrame:
        """Count missing, blank, truncated and unchanged values for each string column's JSON key."""
        string_keys = {
            name: key
            for name, key in self.keys.items()
            if self.columns[name] == "string"
        }
        value = col("value")
        outcome = (
            when(value.isNull(), "missing")
            .when(is_blank(value), "blank")
            .when(octet_length(value) > TEXT_WIDTH, "truncated")
            .otherwise("unchanged")
        )
        outcomes = ["missing", "blank", "truncated", "unchanged"]
        counts = (
            self._objects(string_keys)
            .select("fields.*")
            .unpivot([], list(string_keys), "column", "value")
            .withColumn("outcome", outcome)
            .groupBy("column")
            .agg(
                count("*").alias("records"),
                *(expr(f"count_if(outcome = '{name}') AS {name}") for name in outcomes),
            )
        )
        key_lookup = create_local_df(
            counts.sparkSession, string_keys.items(), "column string, json_key string"
        )
        return self._labelled(
            key_lookup.join(counts, "column", "left").drop("column").fillna(0)
        )

    def keys_in_use(self) -> DataFrame:
        """Every top-level key that the records carry, and whether the mapping reads it."""
        observed_keys = self._objects({}).selectExpr(
            "file_path", "explode(array_distinct(json_object_keys(raw))) AS json_key"
        )
        is_mapped = col("json_key").isin(*self.keys.values()).alias("mapped")
        return self._labelled(
            observed_keys.groupBy("json_key", "file_path")
            .count()
            .groupBy("json_key", is_mapped)
            .agg(
                F.sum("count").alias("records"),
                count("*").alias("files"),
                F.min("file_path").alias("first_file"),
            )
        )

    def _objects(self, keys: KeyMapping) -> DataFrame:
        return with_fields(self.records, keys).filter("is_object")

    def _labelled(self, report: DataFrame) -> DataFrame:
        return report.select(lit(self.name).alias("source"), "*")
