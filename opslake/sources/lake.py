"""Versioned Parquet tables with atomic writes and merge-on-read upserts.

External systems deliver a table as ``<name>.parquet``, either a file or a directory. Parquet cannot
be safely updated or overwritten, so each lake write goes to a new versioned directory::

    <name>/00000001-link      link to another lake that supplies the table's base rows
    <name>/00000002-full      full snapshot, partitioned by month if ``dated_by`` is set
    <name>/00000003-append    appended rows
    <name>/00000004-patch     replacement rows for changed keys
    <name>/00000005-patches   all earlier patches, compacted into one

A directory is committed once it has a ``_SUCCESS`` marker. Readers therefore never see a partial
write, an interrupted job leaves the table unchanged, and small changes need only small writes. Files
are never deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from opslake.functions.times import timestamp_literal
from opslake.operators import keyed
from opslake.operators.joins import join_on, union_all
from opslake.runtime import files, scratch
from opslake.schema import LONG, STATE_TABLES, TableSpec
from opslake.sources import catalog
from opslake.sources.rows import empty_table

log = logging.getLogger(__name__)

# Each patch adds read overhead, so patches are compacted once they reach this count.
MAX_PATCHES = 32

# Date derived from the ``dated_by`` column. It is stored separately because Spark can skip Parquet
# row groups and pages using date predicates, but not TIMESTAMP_NTZ predicates.
DAY = "_day"

# Partition column: DAY truncated to the month. Daily partitions would need a shuffle to avoid small files.
MONTH = "_month"


@dataclass
class Layout:
    """A table's current layout: a ``linked`` lake, ``plain`` base data, and ``patches`` applied to both."""

    plain: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    linked: str | None = None

    def __bool__(self) -> bool:
        return bool(self.plain or self.linked)


class Lake:
    """The Parquet tables under ``root``. Tables that do not exist there yet fall back to ``seed``."""

    def __init__(self, spark: SparkSession, root: str, seed: Lake | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.seed = seed

    @classmethod
    def open(cls, spark: SparkSession, source: str) -> Lake:
        """Open the lake at ``source``, which must exist."""
        if not files.exists(spark, str(source)):
            raise FileNotFoundError(f"There is no folder {source}.")
        return cls(spark, source)

    @classmethod
    def for_job(cls, spark: SparkSession, source: str, target: str | None) -> Lake:
        """Return a job's output lake, seeded from ``source``.

        Without a ``target``, the job is a dry run that writes to a new cluster scratch directory.
        """
        return cls(
            spark,
            target or scratch.new_scratch_path(spark, "lake"),
            cls.open(spark, source),
        )

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return posixpath.join(self.root, *parts)

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists in this lake or its seed."""
        return self.owns(spec) or (self.seed is not None and self.seed.has(spec))

    def owns(self, spec: TableSpec) -> bool:
        """Return whether the table exists in this lake, without falling back to the seed."""
        return bool(self.layout(spec))

    def follows_seed(self, spec: TableSpec) -> bool:
        """Return whether future writes to the seed's table will be visible in this lake."""
        layout = self.layout(spec)
        seed_root = files.qualify_path(self.spark, self.seed.root)
        return not layout or seed_root in (
            layout.linked,
            files.qualify_path(self.spark, self.root),
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        layout = self.layout(spec)
        if layout:
            base_dfs = (
                [Lake.open(self.spark, layout.linked).read(spec)]
                if layout.linked
                else []
            )
            base_dfs += [self._scan(spec, layout.plain)] if layout.plain else []
            return self._patched(spec, union_all(base_dfs), layout.patches)
        if self.seed is not None:
            return self.seed.read(spec)
        if spec.optional:
            log.info(
                "There is no table %s in %s, so it counts as empty",
                spec.name,
                self.root,
            )
            return empty_table(self.spark, spec)
        raise FileNotFoundError(f"There is no table {spec.name} in {self.root}.")

    def read_before(self, spec: TableSpec, cutoff: datetime) -> DataFrame:
        """Read rows whose ``spec.clock`` timestamp is before ``cutoff``."""
        return self.read(spec).filter(F.col(spec.clock) < timestamp_literal(cutoff))

    def read_since(self, spec: TableSpec, cutoff: datetime) -> DataFrame:
        """Read rows whose ``spec.clock`` timestamp is at or after ``cutoff``."""
        df = self.read_dated(spec) if spec.dated_by == spec.clock else self.read(spec)
        return prune_days_before(df, cutoff).filter(
            F.col(spec.clock) >= timestamp_literal(cutoff)
        )

    def read_dated(self, spec: TableSpec) -> DataFrame:
        """Read the table, including the columns for :func:`prune_days_before` if ``dated_by`` is set."""
        return self.read(
            spec.plus(**{DAY: "date", MONTH: "date"}) if spec.dated_by else spec
        )

    def create(self, spec: TableSpec) -> None:
        """Create the table if it does not exist, linked to the seed's table or otherwise empty."""
        if not self._started(spec):
            self.replace(spec, empty_table(self.spark, spec))

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written files."""
        if spec.fed and self._delivered(spec):
            raise ValueError(
                f"A feed delivers {spec.name} to {self.root}; choose another target."
            )
        return self._scan(
            spec, [self._write(spec, df, self._next_version(spec), "full")]
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Call :meth:`replace` for a report or other table that has no declared schema."""
        return self.replace(TableSpec(name, dict(df.dtypes)), df)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append ``df`` to the table, keeping all existing rows."""
        layout = self._started(spec)
        if layout.patches:
            self.replace(
                spec, self.read(spec).unionByName(keyed.align_to_schema(df, spec.types))
            )
        elif layout:
            self._write(spec, df, self._next_version(spec), "append")
        else:
            self.replace(spec, df)

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert ``df``, whose keys must be new. Cheaper than :meth:`append` on a patched table."""
        write_fn = self.upsert if self.layout(spec).patches else self.append
        write_fn(spec, df)

    def upsert(
        self, spec: TableSpec, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Replace all existing rows for the keys in ``df`` or ``removed`` with the rows of ``df``."""
        layout = self._started(spec)
        if not layout:
            self.replace(spec, df)
            return
        if len(layout.patches) >= MAX_PATCHES:
            compacted_df = self._newest_patches(spec, layout.patches)
            self._write(
                _patch_spec(spec), compacted_df, self._next_version(spec), "patches"
            )
        self._write_patch(spec, keyed.align_to_schema(df, spec.types), removed)

    def layout(self, spec: TableSpec) -> Layout:
        """Resolve the paths that make up the table's current snapshot."""
        external_paths = self._delivered(spec)
        layout = Layout(list(external_paths))
        for marker in files.glob(
            self.spark, self.path(spec.name, "[0-9]*-*", "_SUCCESS")
        ):
            version_dir = posixpath.dirname(marker)
            if version_dir.endswith("-full"):
                layout = Layout(
                    [*external_paths, version_dir] if spec.fed else [version_dir]
                )
            elif version_dir.endswith("-link"):
                layout.linked = files.read_text(self.spark, f"{version_dir}/lake")
            elif version_dir.endswith("-patches"):
                layout.patches = [version_dir]
            else:
                (
                    layout.patches if version_dir.endswith("-patch") else layout.plain
                ).append(version_dir)
        return layout

    def superseded(self, spec: TableSpec) -> list[str]:
        """List the directories superseded by a full write or compaction.

        They can be deleted once no reader is using them.
        """
        layout = self.layout(spec)
        snapshot_dir = next(
            (path for path in layout.plain if path.endswith("-full")), ""
        )
        first_patch_dir = layout.patches[0] if layout.patches else snapshot_dir
        return [
            path
            for path in self._folders(spec)
            if path
            < (
                first_patch_dir
                if path.endswith(("-patch", "-patches"))
                else snapshot_dir
            )
        ]

    def files(self, spec: TableSpec) -> set[str]:
        """Return the table's data files. Files are immutable, so this set identifies its state."""
        layout = self.layout(spec)
        if not layout:
            return self.seed.files(spec) if self.seed else set()
        paths = layout.plain + layout.patches
        data_files = set(
            map(unquote, self._scan(spec, paths).inputFiles() if paths else ())
        )
        return (
            data_files | Lake(self.spark, layout.linked).files(spec)
            if layout.linked
            else data_files
        )

    def _started(self, spec: TableSpec) -> Layout:
        """Return the layout, first linking a missing table to a seed that has it or may create it."""
        layout = self.layout(spec)
        if (
            layout
            or self.seed is None
            or not (spec in STATE_TABLES or self.seed.has(spec))
        ):
            return layout
        seed_root = files.qualify_path(self.spark, self.seed.root)
        if seed_root == files.qualify_path(self.spark, self.root):
            return layout
        link_dir = self.path(spec.name, f"{self._next_version(spec):08d}-link")
        files.write_bytes(self.spark, f"{link_dir}/lake", seed_root.encode())
        files.write_bytes(self.spark, f"{link_dir}/_SUCCESS", b"")
        return Layout(linked=seed_root)

    def _delivered(self, spec: TableSpec) -> list[str]:
        path = self.path(f"{spec.name}.parquet")
        return [path] if files.exists(self.spark, path) else []

    def _folders(self, spec: TableSpec) -> list[str]:
        return files.glob(self.spark, self.path(spec.name, "[0-9]*-*"))

    def _next_version(self, spec: TableSpec) -> int:
        """Return the next unused version number, accounting for uncommitted writes."""
        version_dirs = self._folders(spec)
        return (
            int(posixpath.basename(version_dirs[-1]).split("-")[0]) + 1
            if version_dirs
            else 1
        )

    def _write(self, spec: TableSpec, df: DataFrame, version: int, kind: str) -> str:
        version_dir = self.path(spec.name, f"{version:08d}-{kind}")
        writer = _build_writer(
            spec, keyed.align_to_schema(df, spec.types), by_month=kind == "full"
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version_dir)
        log.info("Wrote %s", version_dir)
        catalog.refresh_table_views(self, spec)
        return version_dir

    def _write_patch(
        self, spec: TableSpec, df: DataFrame, removed: DataFrame | None
    ) -> None:
        version = self._next_version(spec)
        change_dfs = [df.withColumn("_live", F.lit(True))]
        if removed is not None:
            change_dfs.append(removed.select(*spec.key, F.lit(False).alias("_live")))
        patch_df = union_all(change_dfs).withColumn("_version", F.lit(version))
        self._write(_patch_spec(spec), patch_df, version, "patch")

    def _scan(self, spec: TableSpec, paths: list[str]) -> DataFrame:
        """Read and union the Parquet data at ``paths``.

        External deliveries and full snapshots are each read separately because they may be partitioned.
        """
        groups = groupby(
            paths, lambda path: path if path.endswith((".parquet", "-full")) else ""
        )
        return union_all(
            self.spark.read.schema(spec.ddl)
            .parquet(*group_paths)
            .selectExpr(*spec.columns)
            for _, group_paths in groups
        )

    def _patched(
        self, spec: TableSpec, base_df: DataFrame, patch_dirs: list[str]
    ) -> DataFrame:
        if not patch_dirs:
            return base_df
        changed_keys_df = (
            self._scan(_patch_spec(spec), patch_dirs).select(*spec.key).distinct()
        )
        unchanged_df = join_on(
            base_df, changed_keys_df, spec.key, "left_anti", match_nulls=True
        )
        upserts_df = self._newest_patches(spec, patch_dirs).filter("_live")
        return unchanged_df.unionByName(upserts_df.drop("_live", "_version"))

    def _newest_patches(self, spec: TableSpec, patch_dirs: list[str]) -> DataFrame:
        """Return each key's rows from the latest patch that contains that key."""
        patches_df = self._scan(_patch_spec(spec), patch_dirs)
        if len(patch_dirs) == 1:
            return patches_df
        max_versions_df = patches_df.groupBy(*spec.key).agg(
            F.max("_version").alias("_version")
        )
        return join_on(
            patches_df,
            max_versions_df,
            max_versions_df.columns,
            "left_semi",
            match_nulls=True,
        )


def prune_days_before(df: DataFrame, cutoff: date) -> DataFrame:
    """Add pushdown filters that skip days before ``cutoff``.

    Externally delivered rows have a null ``DAY`` and are always kept.
    """
    if DAY not in df.columns:
        return df
    cutoff_date = timestamp_literal(cutoff).cast("date")
    for column, lower_bound in (
        (MONTH, F.trunc(cutoff_date, "month")),
        (DAY, cutoff_date),
    ):
        df = df.filter(F.col(column).isNull() | (F.col(column) >= lower_bound))
    return df.drop(DAY, MONTH)


def _build_writer(spec: TableSpec, df: DataFrame, by_month: bool) -> DataFrameWriter:
    """Build a writer that clusters rows by ``dated_by`` so :func:`prune_days_before` can skip data."""
    if not spec.dated_by:
        return df.write
    df = df.withColumn(DAY, F.col(spec.dated_by).cast("date"))
    if by_month:
        df = df.withColumn(MONTH, F.trunc(DAY, "month"))
        return df.sortWithinPartitions(MONTH, DAY).write.partitionBy(MONTH)
    # Rows already arrive in ``clock`` order, so sort only when ``dated_by`` is a different column.
    return (df if spec.dated_by == spec.clock else df.sortWithinPartitions(DAY)).write


def _patch_spec(spec: TableSpec) -> TableSpec:
    """Add the patch metadata columns. A row with ``_live`` false is a tombstone for its key."""
    return spec.plus(_live="boolean", _version=LONG)
