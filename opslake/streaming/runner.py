"""Read a lake table as a file stream and run a checkpointed query on it."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from opslake.operators.joins import union_all
from opslake.runtime import files
from opslake.runtime.scratch import materialized
from opslake.runtime.session import configured, get_missing_stream_settings
from opslake.schema import TableSpec
from opslake.sources.lake import Lake

# By default Spark skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process available files once, or poll at interval ``every`` until stopped."""

    files_per_batch: int = 1000
    every: timedelta | None = None


AVAILABLE_NOW = Pace()


def read_stream(lake: Lake, spec: TableSpec, trigger_config: Pace) -> DataFrame:
    """Stream the files visible to :meth:`Lake.read` and any that arrive later, each exactly once."""
    options = {
        "maxFilesPerTrigger": trigger_config.files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }

    def read_source(source_lake: Lake, folders: list[str]) -> DataFrame:
        # A stream cannot mix partitioned and flat folders, so read each month as a flat folder.
        patterns = (
            f"{folder}/*" if folder.endswith("-full") else folder for folder in folders
        )
        path_glob = source_lake.path(
            "{" + ",".join([f"{spec.name}.parquet", *patterns]) + "}"
        )
        return (
            source_lake.spark.readStream.schema(spec.ddl)
            .options(**options)
            .parquet(path_glob)
        )

    return union_all(
        read_source(*source).select(*spec.columns)
        for source in _list_source_folders(lake, spec)
    )


@dataclass(frozen=True)
class Stream:
    """A stream over one source table of ``lake``, checkpointed under ``name``."""

    lake: Lake
    table: TableSpec
    name: str
    pace: Pace

    def rows(self) -> DataFrame:
        """Return the table as a streaming DataFrame."""
        return read_stream(self.lake.seed, self.table, self.pace)

    def run(self, build_writer: Callable[[DataFrame], DataStreamWriter]) -> None:
        """Run the query from ``build_writer`` until it terminates, resuming from the checkpoint.

        A query only sees the folders that were committed when it started. A long-running query is
        therefore restarted, after at least one batch, whenever a job adds a folder.
        """
        interval_seconds = self.pace.every and self.pace.every.total_seconds()
        trigger = (
            {"processingTime": f"{interval_seconds} seconds"}
            if interval_seconds
            else {"availableNow": True}
        )
        while True:
            folders = self._folders()
            self._refuse_a_replaced_table(folders)
            writer = build_writer(self.rows()).trigger(**trigger)
            with configured(
                self.lake.spark, get_missing_stream_settings(self.lake.spark)
            ):
                query = writer.option("checkpointLocation", self._checkpoint()).start()
            try:
                while not (
                    interval_seconds
                    and query.lastProgress
                    and self._folders() != folders
                ):
                    if query.awaitTermination(interval_seconds) or not interval_seconds:
                        return
            finally:
                query.stop()

    def run_updates(
        self,
        aggregate: Callable[[DataFrame], DataFrame],
        apply_updates: Callable[[DataFrame], None],
    ) -> None:
        """Run a streaming aggregation, passing each batch's updated groups to ``apply_updates``.

        The groups hold running totals rather than deltas, so a replayed batch is not double counted.
        """

        def process_batch(changed_df: DataFrame, _batch_id: int) -> None:
            with materialized(self.lake.spark, changed_df) as materialized_df:
                if not materialized_df.isEmpty():
                    apply_updates(materialized_df)

        self.run(
            lambda df: aggregate(df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    def _checkpoint(self, *parts: str) -> str:
        return self.lake.path("_checkpoints", self.name, *parts)

    def _folders(self) -> list[str]:
        return [
            folder
            for _, folders in _list_source_folders(self.lake.seed, self.table)
            for folder in folders
        ]

    def _refuse_a_replaced_table(self, folders: list[str]) -> None:
        """Raise if the table was overwritten since the first run, as resuming would double count."""
        spark = self.lake.spark
        marker_path = self._checkpoint("origin")
        origin = " ".join(folder for folder in folders if folder.endswith("-full"))
        if not files.exists(spark, marker_path):
            files.write_bytes(spark, marker_path, origin.encode())
        elif files.read_text(spark, marker_path) != origin:
            raise ValueError(
                f"{self.table.name} was replaced after the stream {self.name} had read it. "
                "Start the stream again with a new target."
            )


def _list_source_folders(lake: Lake, spec: TableSpec) -> list[tuple[Lake, list[str]]]:
    """Return (lake, committed folders) pairs for this lake and any lakes the table links to."""
    layout = lake.layout(spec)
    local_folders = (
        posixpath.basename(path)
        for path in layout.plain
        if not path.endswith(".parquet")
    )
    linked_sources = (
        _list_source_folders(Lake.open(lake.spark, layout.linked), spec)
        if layout.linked
        else []
    )
    return [
        (lake, [f"{spec.name}/{folder}" for folder in local_folders]),
        *linked_sources,
    ]
