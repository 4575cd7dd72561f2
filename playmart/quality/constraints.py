"""Audit constraints that the star schema declares but Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from playmart.operators.rows import union_all
from playmart.storage.scratch import materialize
from playmart.storage.spec import TableSpec


def null_report(spec: TableSpec, candidates: DataFrame) -> DataFrame:
    """Count nulls in each required column of the table's candidate rows."""
    return (
        candidates.agg(count("*").alias("candidates"), *spec.null_counts())
        .unpivot("candidates", list(spec.required), "column_name", "null_rows")
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "column_name",
            "candidates",
            "null_rows",
            "null_rows = 0 AS passed",
        )
    )


def find_duplicate_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return each duplicate key with its row count and the columns that have conflicting values."""
    diff_exprs = [
        f"if(min({c}) != max({c}) OR count({c}) NOT IN (0, count(*)), '{c}', NULL)"
        for c in sorted(set(spec.columns) - {spec.key})
    ]
    return (
        df.groupBy(spec.key)
        .agg(
            count("*").alias("row_count"),
            expr(f"concat_ws(',', {', '.join(diff_exprs)}) AS differing"),
        )
        .filter("row_count > 1")
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"string({spec.key}) AS key_value",
            "row_count",
            "differing",
        )
    )


def audit_dimension_joins(
    facts: DataFrame, dimensions: Sequence[tuple[TableSpec, DataFrame]]
) -> DataFrame:
    """Count the fact rows that an inner join to each dimension would drop or duplicate.

    Both sides are counted per key instead of being joined. The fact keys are materialized once.
    Each dimension is aggregated separately on its native key type, so large ones get full parallelism.
    """
    join_keys = dict.fromkeys(spec.key for spec, _ in dimensions)
    fact_keys = materialize(facts.select(*join_keys), "fact-keys")
    return union_all(
        _audit_dimension_join(spec, fact_keys, dimension)
        for spec, dimension in dimensions
    )


def _audit_dimension_join(
    spec: TableSpec, facts: DataFrame, dimension: DataFrame
) -> DataFrame:
    join_sides = facts.selectExpr(spec.key, "1 AS uses"), dimension.selectExpr(
        spec.key, "1 AS held"
    )
    return (
        union_all(join_sides)
        .groupBy(spec.key)
        .agg(count("uses").alias("uses"), count("held").alias("held"))
        .selectExpr(
            f"'{spec.name}' AS dimension",
            "coalesce(sum(uses), 0) AS facts",
            "coalesce(sum(if(held = 0, uses, 0)), 0) AS orphan_facts",
            "count_if(held = 0 AND uses > 0) AS orphan_keys",
            "coalesce(sum(if(held > 1, uses, 0)), 0) AS multiplied_facts",
            "coalesce(sum(uses * held), 0) AS joined_rows",
        )
    )
