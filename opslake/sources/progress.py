"""Checkpoint the input files processed for a derived table, so a refresh reads only new files."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame

from opslake.operators.joins import union_all
from opslake.runtime import files
from opslake.schema import TableSpec
from opslake.sources.lake import Lake
from opslake.sources.rows import empty_table


class FileProgress:
    """Track which current files of ``inputs`` in ``source`` have been processed into ``derived``.

    Create the tracker before reading the inputs and call :meth:`save` last, so a failure in between
    only causes the same files to be reprocessed. Checkpoints are scoped to one full write of the
    derived table.
    """

    def __init__(
        self,
        lake: Lake,
        derived: TableSpec,
        inputs: Iterable[TableSpec],
        source: Lake | None = None,
    ):
        self._lake, self._derived = lake, derived
        self._files = {spec.name: (source or lake).files(spec) for spec in inputs}
        self._present = set().union(*self._files.values())

    @cached_property
    def can_resume(self) -> bool:
        """Whether a checkpoint exists and input files have only been added since.

        Missing patch files are allowed because compaction loses no rows.
        """
        missing_files = (self._noted or set()) - self._present
        is_patch_file = (
            posixpath.dirname(file).endswith(("-patch", "-patches"))
            for file in missing_files
        )
        return self._noted is not None and all(is_patch_file)

    def after(self, previous: FileProgress) -> FileProgress:
        """Treat the files of an unsaved ``previous`` tracker as processed and return ``self``."""
        self._noted = previous._present
        return self

    def has_news(self, spec: TableSpec) -> bool:
        """Return whether the given input table has unprocessed files."""
        return not self._files[spec.name] <= self._noted

    def news(self, spec: TableSpec) -> DataFrame:
        """Read the input table's unprocessed files. Patches also yield a row for each deleted key."""
        dfs = [empty_table(self._lake.spark, spec)]
        external_dir = f"/{spec.name}.parquet/"
        new_files = sorted(self._files[spec.name] - self._noted)
        for base_path_parts, paths in groupby(
            new_files, lambda file: file.rpartition(external_dir)[:2]
        ):
            read_options = (
                {"basePath": "".join(base_path_parts)} if all(base_path_parts) else {}
            )
            df = (
                self._lake.spark.read.schema(spec.ddl)
                .options(**read_options)
                .parquet(*paths)
            )
            dfs.append(df.selectExpr(*spec.columns))
        return union_all(dfs)

    def save(self) -> None:
        """Checkpoint all tracked files as processed for the derived table's current snapshot."""
        if checkpoint_dir := self._notes_folder():
            manifest = "\n".join(sorted(self._present - (self._read_notes() or set())))
            files.write_bytes(
                self._lake.spark,
                f"{checkpoint_dir}/{uuid.uuid4().hex}",
                manifest.encode(),
            )

    @cached_property
    def _noted(self) -> set[str] | None:
        return self._read_notes()

    def _read_notes(self) -> set[str] | None:
        spark = self._lake.spark
        checkpoint_dir = self._notes_folder()
        checkpoints = files.glob(spark, f"{checkpoint_dir}/*") if checkpoint_dir else []
        processed_files = {
            file
            for path in checkpoints
            for file in files.read_text(spark, path).splitlines()
        }
        return processed_files if checkpoints else None

    def _notes_folder(self) -> str | None:
        snapshot_dirs = (
            path
            for path in self._lake.layout(self._derived).plain
            if path.endswith("-full")
        )
        dir_name = posixpath.basename(next(snapshot_dirs, ""))
        return (
            self._lake.path(self._derived.name, "seen", dir_name.split("-")[0])
            if dir_name
            else None
        )
