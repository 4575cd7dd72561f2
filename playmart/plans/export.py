"""Export song plays as a denormalized wide table that can be queried without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, month, year

from playmart.operators.joins import null_safe_join
from playmart.schemas import WIDE_PLAYS
from playmart.storage.scratch import materialize_with_metrics
from playmart.storage.warehouse import Warehouse


class ExportMismatchError(ValueError):
    """Raised when the export would not have exactly one row per fact."""


def export_plays(
    warehouse: Warehouse,
    facts: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
) -> None:
    """Overwrite ``exports/wide_plays`` with denormalized facts, partitioned by year and month.

    Dimensions must have one row per key. If a join fans out, the previous export is preserved.
    """
    projected_facts = facts.select(
        *(column for column in facts.columns if column in WIDE_PLAYS.columns)
    )
    facts, metrics = materialize_with_metrics(
        warehouse.without_closed_accounts(projected_facts), "plays", facts=count("*")
    )
    wide_df = facts.withColumns(
        {"year": year("start_time"), "month": month("start_time")}
    )
    for dimension in (
        users.select("user_id", "gender"),
        songs.select("song_id", "title", "duration"),
        artists.selectExpr("artist_id", "name AS artist_name"),
    ):
        wide_df = null_safe_join(wide_df, dimension, dimension.columns[:1], "left")
    # Range-partition by time so each task writes one or two partitions and large months span tasks.
    repartitioned_df = WIDE_PLAYS.conform(wide_df).repartitionByRange(
        "start_time", "user_id"
    )

    def validate_row_count(rows_written: int) -> None:
        if rows_written != metrics["facts"]:
            raise ExportMismatchError(
                f"{metrics['facts']} facts gave {rows_written} rows"
            )

    warehouse.export(WIDE_PLAYS).replace(repartitioned_df, validate_row_count)
