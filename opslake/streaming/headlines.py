"""Update the headline KPIs incrementally from each batch's changes, avoiding a full recompute."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.model import Model
from opslake.operators.joins import lookup_join, union_all
from opslake.plans import metrics
from opslake.schema import (
    BOARD,
    INCIDENTS,
    LONG,
    MIRROR,
    ORDERS,
    TECHNICIANS,
    STRING,
    TableSpec,
)
from opslake.sources.lake import Lake
from opslake.sources.rows import empty_table

HEADLINE_FIGURES = TableSpec(
    "headline_figures",
    dict(
        total_open_incidents=LONG,
        open_p1_incidents=LONG,
        orders_in_provisioning=LONG,
        available_technicians=LONG,
        board_rows=LONG,
    ),
)

# The KPIs are stored with a hash of the list of files they were computed from.
_STORED_FIGURES = HEADLINE_FIGURES.plus(state=STRING)
_CHANGING_TABLES = (INCIDENTS.table, MIRROR, BOARD)
_STATIC_TABLES = (ORDERS.table, TECHNICIANS.table)


class HeadlineSnapshot:
    """A snapshot of the lake, which must be created before the batch's first write.

    The stored KPIs are updated incrementally only if they match this exact state. After an
    interrupted batch or a write by another job, they are fully recomputed.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self.current = (
            lake.owns(_STORED_FIGURES)
            and lake.read(_STORED_FIGURES).first().state == self._state()
        )
        self._before = {
            spec: lake.read(spec) for spec in _CHANGING_TABLES if self.current
        }

    def publish(self, incident_ids: DataFrame) -> None:
        """Write the updated KPIs after the given incidents changed. The IDs must be distinct."""
        lake = self._lake
        if not self.current:
            kpis_df = metrics.executive_summary(Model.from_lake(lake), lake.read(BOARD))
        else:
            before_df = self._share(self._before, incident_ids)
            after_df = self._share(
                {spec: lake.read(spec) for spec in _CHANGING_TABLES}, incident_ids
            )
            retraction_df = before_df.select(
                *((-F.col(name)).alias(name) for name in before_df.columns)
            )
            combined_df = union_all(
                [lake.read(HEADLINE_FIGURES), retraction_df, after_df]
            )
            kpis_df = combined_df.agg(
                *(F.sum(name).alias(name) for name in combined_df.columns)
            )
        lake.replace(_STORED_FIGURES, kpis_df.withColumn("state", F.lit(self._state())))

    def _share(
        self, tables: dict[TableSpec, DataFrame], incident_ids: DataFrame
    ) -> DataFrame:
        """Compute the given incidents' contribution to the KPIs."""
        inputs = {spec: empty_table(self._lake.spark, spec) for spec in _STATIC_TABLES}
        for spec, df in tables.items():
            inputs[spec] = lookup_join(
                df, incident_ids, spec.key, "left_semi", match_nulls=True
            )
        return metrics.executive_summary(Model(inputs.get), inputs[BOARD])

    def _state(self) -> str:
        files = sorted(
            file
            for spec in (*_CHANGING_TABLES, *_STATIC_TABLES)
            for file in self._lake.files(spec)
        )
        return hashlib.sha256("\n".join(files).encode()).hexdigest()
