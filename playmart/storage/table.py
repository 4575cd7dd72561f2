"""Parquet tables with atomic commits.

Spark writes every change as an uncommitted draft in a new folder. The draft is validated, then
published by a small commit file under ``_commits`` that lists the table's current folders. A job
that fails before committing leaves the table unchanged, even on object stores. Rows that violate a
constraint are quarantined in the same pass and commit, so table and quarantine stay consistent::

    songplays/_commits/0000000002.json
    songplays/write=v2-5f0c.../verdict=accepted/period=202503/part-00000.parquet
    songplays/write=v2-5f0c.../verdict=rejected/period=202503/part-00000.parquet

Published files are immutable. ``unused_folders`` lists the folders that can be deleted, and
``purge`` deletes those among them that were written by the current run.
"""

from __future__ import annotations

import json
import logging
import posixpath
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    nullif,
    when,
)

from playmart.operators.joins import null_safe_join
from playmart.session import create_local_df
from playmart.storage.buckets import read_bucketed, write_bucketed
from playmart.storage.files import NO_SUCCESS_FILE, Folder, UniqueFolder
from playmart.storage.spec import TableSpec, to_ddl
from playmart.storage.splits import read_with_small_splits

COMMITS_DIR = "_commits"

# Each row is stored with the version of the table that added it.
ADDED_IN_COLUMN = "_added_in"

# Each Spark partition has its own id range. A write resumes every range after the highest
# offset used in any of them.
_PARTITION_ID_SHIFT = 40
_TASK_ROW_BITS = 33

_ACCEPTED_PARTITION = "verdict=accepted"
_REJECTED_PARTITION = "verdict=rejected"

_log = logging.getLogger(__name__)


class Batch(NamedTuple):
    """Identifies an input batch. A table tracks the last batch committed from each source."""

    source: str
    number: int


@dataclass(frozen=True)
class Draft:
    """An uncommitted write and the metrics collected while writing it."""

    folder: UniqueFolder
    spec: TableSpec
    version: int
    rows: int
    rejected: int
    nulls: Mapping[str, int]
    next_id: int


class _Part(NamedTuple):
    """One folder of Parquet files."""

    write: str
    verdict: str
    folder: str = ""

    @property
    def path(self) -> str:
        return "/".join(filter(None, self))

    @property
    def version(self) -> int:
        return int(self.write.removeprefix("write=v").partition("-")[0])

    def is_in(self, paths: Collection[str] | None) -> bool:
        return paths is None or self.folder in paths or self.path in paths


@dataclass(frozen=True)
class _Commit:
    """A snapshot of a table's state. ``spec`` is None before creation and after a drop.

    Rows added up to version ``settled`` never supersede one another.
    """

    version: int = 0
    spec: TableSpec | None = None
    parts: list[_Part] = field(default_factory=list)
    next_id: int = 0
    batches: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    settled: int = 0

    @classmethod
    def from_json(cls, text: str) -> _Commit:
        payload = json.loads(text)
        if spec := payload["spec"]:
            payload["spec"] = TableSpec(**{**spec, "required": tuple(spec["required"])})
        return cls(**{**payload, "parts": [_Part(*part) for part in payload["parts"]]})


class Table:
    """A table stored in its own folder under ``root``. Supports one writer at a time.

    A ``paths`` argument holds partitions such as ``period=202503`` or paths returned by ``parts``.
    The optional ``row_filter`` is applied to all new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self._given = spec
        self._screen = row_filter
        self._folder = Folder(spark, posixpath.join(root, spec.name))
        self._seen = _Commit()
        self._published: list[UniqueFolder] = []

    @property
    def spec(self) -> TableSpec:
        """The table spec, with the layout used in storage."""
        stored_spec = self.stored_spec()
        return (
            stored_spec
            if stored_spec and stored_spec.stands_for(self._given)
            else self._given
        )

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped since."""
        return self.stored_spec() is not None

    def stored_spec(self) -> TableSpec | None:
        """Return the spec recorded in the latest commit."""
        return self._head().spec

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        head = self._head()
        if head.spec is None:
            self._commit(_Commit(head.version + 1, self.spec))

    def drop(self) -> None:
        """Drop the table and its quarantine, if it exists."""
        head = self._head()
        if head.spec is not None:
            self._commit(_Commit(head.version + 1))

    def version(self) -> int:
        """Return the latest commit version."""
        return self._head().version

    def read(
        self, paths: Collection[str] | None = None, *, lineage: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table, or of ``paths``. Later commits do not affect the result."""
        return self._read({_ACCEPTED_PARTITION}, paths, lineage)

    def quarantine(self) -> DataFrame:
        """Read the rejected rows, with lineage columns."""
        return self._read({_REJECTED_PARTITION}, None, True)

    def read_with_quarantine(self, paths: Collection[str] | None = None) -> DataFrame:
        """Read both accepted and rejected rows, with lineage columns."""
        return self._read({_ACCEPTED_PARTITION, _REJECTED_PARTITION}, paths, True)

    def read_last_batch(self, source: str) -> DataFrame:
        """Read the rows added by the last batch from ``source`` that are still in the table."""
        version = self._head().batches[source]["version"]
        return self._read(
            {_ACCEPTED_PARTITION}, None, False, range(version, version + 1)
        )

    def read_since(self, version: int) -> DataFrame:
        """Read the accepted and rejected rows added after ``version``, with lineage columns."""
        later_versions = range(version + 1, self.version() + 1)
        return self._read(
            {_ACCEPTED_PARTITION, _REJECTED_PARTITION}, None, True, later_versions
        )

    def read_in_slices(self) -> DataFrame:
        """Read the table as bucketed, so that joins on the bucket column avoid a shuffle."""
        spec, parts = self.spec, self.parts()
        if not (spec.slices and parts):
            return self.read()
        pattern = self._folder / f"{{{','.join(parts)}}}"
        return read_bucketed(
            self.spark, pattern, to_ddl(spec.columns), spec.distribution, spec.slices
        )

    def inventory(self) -> DataFrame:
        """Return every row in the table's files, with its ``_part`` and a ``_readable`` flag."""
        head = self._head()
        partition = nullif((head.spec or self._given).folder_name(), lit(""))
        part_path = concat_ws(
            "/", expr("'write=' || write || '/verdict=' || verdict"), partition
        )
        return self._scan(head, head.parts).withColumns(
            {"_part": part_path, "_readable": expr("_current AND verdict = 'accepted'")}
        )

    def parts(
        self, partition: str | None = None, *, rejected: bool = False
    ) -> list[str]:
        """List the part paths of the table or of one partition, oldest first."""
        verdict = _REJECTED_PARTITION if rejected else _ACCEPTED_PARTITION
        all_parts = self._head().parts
        return [
            p.path
            for p in all_parts
            if p.verdict == verdict and partition in (None, p.folder)
        ]

    def size_of(self, part: str) -> int:
        """Return the size of a part in bytes."""
        return self._folder.size(part)

    def folders(self) -> set[str]:
        """The folders that hold rows, such as ``period=202503``."""
        return {part.folder for part in self._head().parts}

    def writes_per_folder(self) -> Counter[str]:
        """Count the separate writes that hold each partition's accepted rows."""
        return Counter(
            part.folder
            for part in self._head().parts
            if part.verdict == _ACCEPTED_PARTITION
        )

    def last_batch(self, source: str) -> int | None:
        """Return the number of the last batch committed from ``source``."""
        return self._head().batches.get(source, {}).get("number")

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        last_number = self.last_batch(batch.source) if batch else None
        return last_number is not None and last_number >= batch.number

    def notes(self) -> dict:
        """Return the metadata that jobs have attached to their commits."""
        return self._head().notes

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, unless ``batch`` has already been committed."""
        if not self.has_taken(batch):
            self.publish(self.draft(df), batch=batch)

    def overwrite(
        self,
        df: DataFrame,
        paths: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the whole table, or only ``paths``."""
        if not self.has_taken(batch):
            replacing = self.folders() if paths is None else paths
            self.publish(self.draft(df), replacing=replacing, batch=batch)

    def revise(
        self,
        paths: Collection[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        layout: TableSpec | None = None,
    ) -> None:
        """Rewrite the rows in ``paths``, using ``transform`` to filter or reorganize them.

        Rows keep their ids and batches. A new ``layout`` requires rewriting every partition.
        """
        head = self._head()
        parts = [part for part in head.parts if part.is_in(paths)]
        # Use small splits because each task sorts its entire input before writing.
        df = read_with_small_splits(
            self.spark, lambda spark: self._scan(head, parts, spark)
        )
        draft = self._draft(transform(df.filter("_current")), layout or self.spec)
        self.publish(draft, replacing=paths)
        self._given = layout or self._given

    def draft(self, df: DataFrame, num_partitions: int | None = None) -> Draft:
        """Validate rows against the constraints and write them without committing.

        ``num_partitions`` applies to range-partitioned tables; by default Spark picks it by size.
        """
        if self.stored_spec() not in (None, self.spec):
            raise ValueError(
                f"{self._folder.uri} holds another table: {self.stored_spec()}"
            )
        return self._draft(
            self._screen(df) if self._screen else df, self.spec, num_partitions
        )

    def publish(
        self,
        draft: Draft,
        *,
        replacing: Collection[str] = (),
        batch: Batch | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Commit a draft, creating the table if necessary."""
        head, spec = self._head(), draft.spec
        if draft.version != head.version + 1:
            raise RuntimeError(f"{spec.name} changed while the draft was being written")
        new_paths = draft.folder.glob(
            "/".join(f"{c}=*" for c in ("verdict", *spec.folders))
        )
        retained = [part for part in head.parts if not part.is_in(replacing)]
        parts = retained + [
            _Part(draft.folder.name, *path.split("/", 1)) for path in new_paths
        ]
        batches = dict(head.batches)
        if batch:
            batches[batch.source] = {"number": batch.number, "version": draft.version}
        notes = {**head.notes, **(notes or {})}
        base_version = (
            head.settled
            if any(part.verdict == _ACCEPTED_PARTITION for part in retained)
            else draft.version
        )
        self._commit(
            _Commit(
                draft.version, spec, parts, draft.next_id, batches, notes, base_version
            )
        )
        self._published.append(draft.folder)
        _log.info(
            "%s: wrote %d rows, quarantined %d", spec.name, draft.rows, draft.rejected
        )

    def purge(self) -> None:
        """Delete only the unused folders that were published by this instance."""
        unused_uris = self.unused_folders()
        for folder in self._published:
            for uri in unused_uris:
                if f"{uri}/".startswith(folder / ""):
                    folder.discard(uri.removeprefix(folder.uri))

    def unused_folders(self) -> list[str]:
        """List folders of replaced rows and abandoned drafts, for a retention job to delete.

        Call only when nothing is writing to the table: in-progress drafts are listed too.
        """
        head = self._head()
        live_writes = {part.write for part in head.parts}
        unused = [
            path for path in self._folder.glob("write=*") if path not in live_writes
        ]
        if live_writes:
            pattern = "/".join(
                f"{c}=*" for c in ("write", "verdict", *head.spec.folders)
            )
            stored_parts = {
                _Part(*path.split("/", 2)) for path in self._folder.glob(pattern)
            }
            unused += [
                part.path
                for part in stored_parts - set(head.parts)
                if part.write in live_writes
            ]
        return [self._folder / path for path in sorted(unused)]

    def _draft(
        self, df: DataFrame, spec: TableSpec, num_partitions: int | None = None
    ) -> Draft:
        head = self._head()
        added_in = (
            ADDED_IN_COLUMN
            if ADDED_IN_COLUMN in df.columns
            else f"{head.version + 1}L AS {ADDED_IN_COLUMN}"
        )
        df = _repartition_for_write(
            spec.conform(df, added_in, lineage=True), spec, num_partitions
        )
        if spec.identity:
            # No shuffle follows, so a retried task generates the same range of ids.
            df = df.withColumn(
                spec.identity, coalesce(spec.identity, _generate_id(head.next_id))
            )
        is_rejected = spec.is_rejected()
        partition_cols = {
            "verdict": when(is_rejected, "rejected").otherwise("accepted"),
            **{name: expr(value) for name, value in spec.folders.items()},
        }
        id_offset = (
            f"{spec.identity} & {2**_PARTITION_ID_SHIFT - 1}" if spec.identity else "-1"
        )
        observation = Observation()
        observed_df = df.observe(
            observation,
            count("*").alias("_rows"),
            count_if(is_rejected).alias("_rejected"),
            expr(f"greatest(max({id_offset}) + 1, {head.next_id}) AS _next_id"),
            *spec.null_counts(),
        )
        folder = UniqueFolder(
            self.spark, self._folder.uri, f"write=v{head.version + 1}"
        )
        output_df = observed_df.withColumns(partition_cols)
        try:
            if spec.slices:
                writer = output_df.write.partitionBy(*partition_cols).sortBy(spec.order)
                write_bucketed(
                    self.spark, writer, folder.uri, spec.distribution, spec.slices
                )
            else:
                sorted_df = output_df.sortWithinPartitions(
                    *partition_cols, *spec.order_columns
                )
                sorted_df.write.options(**NO_SUCCESS_FILE).partitionBy(
                    *partition_cols
                ).parquet(folder.uri)
        except Exception as error:
            error.add_note(f"while loading {spec.name}")
            raise
        metrics = observation.get
        return Draft(
            folder,
            spec,
            version=head.version + 1,
            rows=metrics["_rows"] - metrics["_rejected"],
            rejected=metrics["_rejected"],
            nulls={
                column: metrics[column] for column in spec.required if metrics[column]
            },
            next_id=metrics["_next_id"],
        )

    def _read(
        self,
        verdicts: set[str],
        paths: Collection[str] | None,
        lineage: bool,
        versions: range | None = None,
    ) -> DataFrame:
        head = self._head()
        spec = head.spec or self._given
        parts = [
            part
            for part in head.parts
            if part.verdict in verdicts and part.is_in(paths)
        ]
        predicate = "_current"
        if versions is not None:
            parts = [part for part in parts if part.version >= versions.start]
            predicate += f" AND {ADDED_IN_COLUMN} >= {versions.start} AND {ADDED_IN_COLUMN} < {versions.stop}"
        columns = [*spec.columns, *spec.lineage] if lineage else spec.columns
        return (
            self._scan(head, parts)
            .filter(predicate)
            .selectExpr(*(f"`{c}`" for c in columns))
        )

    def _scan(
        self, head: _Commit, parts: list[_Part], spark: SparkSession | None = None
    ) -> DataFrame:
        """Read ``parts``, setting ``_current`` to false on rows superseded by a later write."""
        spark, spec = spark or self.spark, head.spec or self._given
        partition_types = {"write": "string", "verdict": "string"}
        schema = to_ddl(
            {
                **spec.columns,
                **spec.lineage,
                ADDED_IN_COLUMN: "bigint",
                **partition_types,
            }
        )

        def read_parts(selected_parts: list[_Part]) -> DataFrame:
            if not selected_parts:
                return create_local_df(spark, [], schema)
            reader = spark.read.schema(schema).option("basePath", self._folder.uri)
            return reader.parquet(
                *(self._folder / part.path for part in selected_parts)
            )

        delta_parts = [
            p
            for p in head.parts
            if p.verdict == _ACCEPTED_PARTITION and p.version > head.settled
        ]
        if not (spec.latest_wins and delta_parts):
            return read_parts(parts).withColumn("_current", lit(True))
        changes_df = read_parts(delta_parts).filter(
            f"{ADDED_IN_COLUMN} > {head.settled}"
        )
        latest_df = changes_df.groupBy(spec.key).agg(
            F.max(ADDED_IN_COLUMN).alias("_latest")
        )
        is_current = expr(
            f"verdict = 'rejected' OR _latest IS NULL OR {ADDED_IN_COLUMN} = _latest"
        )
        return null_safe_join(
            read_parts(parts), latest_df, [spec.key], "left"
        ).withColumn("_current", is_current)

    def _head(self) -> _Commit:
        """Find the latest commit by exponential search, avoiding a directory listing."""
        version, step = self._seen.version, 1
        while self._folder.exists(_commit_file(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._folder.exists(_commit_file(version + step)):
                version += step
        if version > self._seen.version:
            self._seen = _Commit.from_json(
                self._folder.read_text(_commit_file(version))
            )
        return self._seen

    def _commit(self, commit: _Commit) -> None:
        self._folder.write_text(
            _commit_file(commit.version), json.dumps(commit, default=vars)
        )
        self._seen = commit


def _commit_file(version: int) -> str:
    return f"{COMMITS_DIR}/{version:010}.json"


def _generate_id(start_offset: int) -> Column:
    row_index = f"monotonically_increasing_id() & {2**_TASK_ROW_BITS - 1}"
    return expr(
        f"shiftleft(bigint(spark_partition_id()), {_PARTITION_ID_SHIFT}) + {start_offset} + ({row_index})"
    )


def _repartition_for_write(
    df: DataFrame, spec: TableSpec, num_partitions: int | None
) -> DataFrame:
    """Range-partition rows if ``spec.ranged``. All columns are used, so a key can span partitions.

    Rows that have no id yet are ordered by the distribution column and receive increasing ids.
    """
    if not spec.ranged:
        return df
    leading_cols = (
        [spec.slice_number(), spec.key, spec.distribution] if spec.slices else []
    )
    if num_partitions:
        return df.repartitionByRange(num_partitions, *leading_cols, *spec.columns)
    return df.repartitionByRange(*leading_cols, *spec.columns)
