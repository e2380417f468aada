"""Compaction for a lake that has accumulated many small writes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from opslake.plans import quality
from opslake.runtime.threads import map_concurrently
from opslake.schema import BOARD, ENTITIES, STATE_TABLES, TableSpec
from opslake.sources.lake import Lake

log = logging.getLogger(__name__)


def compact_lake(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compact the model tables and the board if they are fragmented across appends and patches.

    Tables linked to another lake are skipped, since a rewritten table would miss data that lands
    there later. A target other than the source gets full copies of all tables. Row contents are
    unchanged. Superseded folders are only logged; deleting them is left to the retention process.
    Returns each model table's size and latest timestamp.
    """
    lake = Lake.for_job(spark, source, target)
    published = [entity.published for entity in ENTITIES if lake.seed.has(entity.table)]
    specs = [*published, *STATE_TABLES]

    def compact_table(spec: TableSpec) -> None:
        layout = lake.seed.layout(spec)
        is_fragmented = (
            not layout.linked and len(layout.plain) + len(layout.patches) > 1
        )
        if is_fragmented or (layout and lake.root != lake.seed.root):
            lake.replace(spec, lake.seed.read(spec))
        for folder in lake.superseded(spec):
            log.info("No longer needed: %s", folder)

    map_concurrently(spark, compact_table, [*specs, BOARD])
    return quality.table_health({spec: lake.read(spec) for spec in specs})
