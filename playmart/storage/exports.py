"""Plain Parquet exports for consumers that do not use this library.

An export is written to a staging directory and then renamed into place, so the target only ever
contains one complete version. The target is briefly absent between the two renames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playmart.storage.files import Folder, UniqueFolder
from playmart.storage.spec import TableSpec, to_ddl


class Export:
    """A Parquet dataset at ``<root>/<spec.name>``, partitioned according to ``spec``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._root = Folder(spark, root)
        self.uri = self._root / spec.name
        self._published: UniqueFolder | None = None

    def exists(self) -> bool:
        """Return whether a version has been published."""
        return self._root.exists(self.spec.name)

    def read(self) -> DataFrame:
        """Read the current version as plain Parquet."""
        df = self.spark.read.schema(to_ddl(self.spec.columns)).parquet(self.uri)
        return df.select(*self.spec.columns)

    def replace(
        self, df: DataFrame, validate_count: Callable[[int], None] = lambda count: None
    ) -> None:
        """Publish ``df`` as the new version, aborting if ``validate_count`` raises on its row count.

        The previous version is deleted if this instance published it, and archived otherwise.
        """
        spec, observation = self.spec, Observation()
        staging_dir = self._aside()
        observed_df = spec.conform(df).observe(observation, F.count("*").alias("rows"))
        try:
            sorted_df = observed_df.sortWithinPartitions(
                *spec.folders, *spec.order_columns
            )
            sorted_df.write.partitionBy(*spec.folders).parquet(staging_dir.uri)
            validate_count(observation.get["rows"])
        except Exception:
            staging_dir.discard()
            raise
        staging_dir.write_text(staging_dir.name, "")
        owns_previous = self._published and self._root.exists(
            f"{spec.name}/{self._published.name}"
        )
        archive_dir = self._published if owns_previous else self._aside()
        if self.exists():
            self._root.rename(spec.name, archive_dir.name)
        self._root.rename(staging_dir.name, spec.name)
        self._published = staging_dir
        if owns_previous:
            archive_dir.discard()

    def unused_folders(self) -> list[str]:
        """Return the URIs of archived versions and orphaned staging directories."""
        return [self._root / name for name in self._root.glob(f"_{self.spec.name}-*")]

    def _aside(self) -> UniqueFolder:
        return UniqueFolder(self.spark, self._root.uri, f"_{self.spec.name}")
