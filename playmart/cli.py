"""The command line: ``python -m playmart <command>``, or this file under ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import overview
from playmart.operators.grouping import percent_of_total
from playmart.plans.colocation import count_artist_plays_by_level
from playmart.plans.erasure import erase_closed_account_rows
from playmart.plans.incremental import update_star
from playmart.plans.loading import KeyLayout, load_star, build_star_from_staging
from playmart.plans.mending import repair_facts
from playmart.plans.sorted_layout import verify_sorted
from playmart.plans.staging import stage
from playmart.plans.star import StarRules
from playmart.plans.withdrawal import withdraw_days
from playmart.quality.losses import count_quarantine_causes
from playmart.registry import all_queries
from playmart.schemas import (
    EVENT_FIELDS,
    SONG_FIELDS,
    SONGPLAYS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.session import build_session
from playmart.sources.mapping import EVENT_KEYS, SONG_KEYS, read_mapping
from playmart.storage.merging import compact
from playmart.storage.warehouse import Warehouse

REPORTS = ("levels", "genders", "months", "artist")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command. An error ends the process with a traceback and a status other than 0."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    result = options.action(spark or build_session(options.master), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _create(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create the tables that are missing."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.create_tables()
    return warehouse.row_counts()


def _reset(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Drop the star and create it empty."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.reset(keep_staging=not options.staging_too)
    return warehouse.row_counts()


def _stage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append log and song files to the staging tables."""
    warehouse = Warehouse(spark, options.warehouse)
    log_file = options.log_mapping
    song_file = options.song_mapping
    stage(
        warehouse,
        options.logs,
        options.songs,
        prefixes=options.prefixes,
        event_keys=(
            read_mapping(spark, log_file, EVENT_FIELDS) if log_file else EVENT_KEYS
        ),
        song_keys=(
            read_mapping(spark, song_file, SONG_FIELDS) if song_file else SONG_KEYS
        ),
        strict=options.strict,
        load_id=options.load_id,
    )
    return warehouse.row_counts()


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fill the star from the staging tables."""
    warehouse = Warehouse(spark, options.warehouse)
    star = build_star_from_staging(warehouse, _build_star_rules(options))
    load_star(
        warehouse,
        star,
        mode=options.mode,
        strict=options.strict,
        load_id=options.load_id,
        layout=KeyLayout(options.slices) if options.by_key or options.slices else None,
    )
    return warehouse.row_counts()


def _etl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stage the files, then fill the star."""
    _stage(spark, options)
    return _load(spark, options)


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stage new files, to which alone --strict applies, and add to the star what they give."""
    if not options.load_id:
        raise SystemExit("an update needs a --load-id")
    _stage(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    update_star(warehouse, options.load_id, _build_star_rules(options))
    return warehouse.row_counts()


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer one of the standing questions from the stored star."""
    warehouse = Warehouse(spark, options.warehouse)
    facts = warehouse[SONGPLAYS].read()
    users = warehouse[USERS].read()
    if options.question == "months":
        return overview.count_monthly_plays(facts, warehouse[TIME].read())
    if options.question == "artist":
        if options.name is None:
            raise SystemExit("the artist report needs --name")
        return count_artist_plays_by_level(warehouse, options.name)
    return percent_of_total(
        users, "level" if options.question == "levels" else "gender"
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse's tables."""
    Warehouse(spark, options.warehouse).register_views()
    return spark.sql(options.statement)


def _erase(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Delete the rows of closed accounts. Fails while unused folders still hold any."""
    erasure = erase_closed_account_rows(Warehouse(spark, options.warehouse))
    if erasure.pending:
        erasure.report.show(truncate=False)
        raise SystemExit(
            "\n".join(["remove these folders to finish:", *erasure.pending])
        )
    return erasure.report


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take the logs of some days, both ends included, back out of staging and the star."""
    first = date.fromisoformat(options.first)
    last = date.fromisoformat(options.last)
    return withdraw_days(
        Warehouse(spark, options.warehouse), first, last, _build_star_rules(options)
    )


def _mend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the quarantined facts whose user and level other events can supply."""
    return repair_facts(Warehouse(spark, options.warehouse))


def _verify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check the order and the slices of a star that is laid out by key."""
    tables = [Warehouse(spark, options.warehouse)[spec] for spec in STAR_TABLES]
    if not all(table.spec.ranged for table in tables):
        raise SystemExit(
            "this star is not laid out by key; load it with --by-key or --slices"
        )
    return verify_sorted(tables)


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the quarantined rows by table and cause."""
    return count_quarantine_causes(Warehouse(spark, options.warehouse))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files that incremental loads leave in a table."""
    tables = {
        table.spec.name: table for table in Warehouse(spark, options.warehouse).tables()
    }
    if options.table not in tables:
        raise SystemExit(
            f"unknown table {options.table!r}; there are: {', '.join(tables)}"
        )
    compact(tables[options.table])


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that no table uses any more."""
    for folder in Warehouse(spark, options.warehouse).unused_folders():
        print(folder)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a dataset folder."""
    queries = all_queries()
    if options.query not in queries:
        raise SystemExit(f"unknown query {options.query!r}; see the list command")
    return queries[options.query](spark, options.dataset)


def _build_star_rules(options: argparse.Namespace) -> StarRules:
    return StarRules(
        **{rule.name: getattr(options, rule.name) for rule in fields(StarRules)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmart")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add(action, *positional: str) -> argparse.ArgumentParser:
        command = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        command.set_defaults(action=action)
        for name in positional:
            command.add_argument(name)
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=50, help="rows to print otherwise"
        )
        return command

    add(_create, "warehouse")
    add(_reset, "warehouse").add_argument("--staging-too", action="store_true")
    staging, etl, update = (
        add(a, "warehouse", "logs", "songs") for a in (_stage, _etl, _update)
    )
    loading = add(_load, "warehouse")
    for command in (staging, loading, etl, update):
        command.add_argument(
            "--strict", action="store_true", help="fail instead of quarantining"
        )
        command.add_argument(
            "--load-id", help="a name under which a stopped load can be resumed"
        )
    for command in (staging, etl, update):
        command.add_argument(
            "--prefixes", type=int, help="read only the first N song folders"
        )
        command.add_argument(
            "--log-mapping", help="a JSON path mapping file for the logs"
        )
        command.add_argument(
            "--song-mapping", help="a JSON path mapping file for the songs"
        )
    for command in (loading, etl):
        command.add_argument(
            "--mode", choices=("append", "overwrite"), default="append"
        )
        command.add_argument(
            "--by-key", action="store_true", help="keep each table in key order"
        )
        command.add_argument(
            "--slices", type=int, default=0, help="and facts and users by user"
        )
    withdraw = add(_withdraw, "warehouse", "first", "last")
    for command, rule in product((loading, etl, update, withdraw), fields(StarRules)):
        command.add_argument(f"--{rule.name.replace('_', '-')}", action="store_true")
    report = add(_report, "warehouse")
    report.add_argument("question", choices=REPORTS)
    report.add_argument("--name", help="the artist's name")
    add(_sql, "warehouse", "statement")
    add(_compact, "warehouse", "table")
    for action in (_quarantine, _mend, _erase, _verify, _unused):
        add(action, "warehouse")
    add(_run, "query", "dataset")
    return parser


if __name__ == "__main__":
    main()
