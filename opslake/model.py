"""A point-in-time view of the eight input tables shared by all plans."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from opslake.clock import AS_OF
from opslake.functions.times import timestamp_literal, to_naive_utc
from opslake.operators import joins
from opslake.plans.conform import conform
from opslake.schema import (
    ACCOUNTS,
    AUDIT,
    BRIDGE,
    ENTITIES,
    INCIDENTS,
    MIRROR,
    ORDERS,
    TECHNICIANS,
    WRITEBACK,
    TableSpec,
)
from opslake.sources.lake import DAY, MONTH, Lake, prune_days_before

Reader = Callable[[TableSpec], DataFrame]

_ENTITY_OF = {entity.table: entity for entity in ENTITIES}


class Model:
    """Current accounts, incidents, orders and technicians, plus their operational state tables.

    ``reader`` returns a table's rows. For an entity it may return the landing log instead, which is
    detected by its ``seq`` column and conformed to get the current rows. Tables are read lazily,
    so a plan requires only the tables it references.
    """

    def __init__(self, reader: Reader, as_of: datetime = AS_OF):
        self.as_of = to_naive_utc(as_of)
        self._read = cache(reader)
        self._current: dict[TableSpec, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: str, as_of: datetime = AS_OF) -> Model:
        """Open the model stored in the ``source`` directory; see :meth:`from_lake`."""
        return cls.from_lake(Lake.open(spark, source), as_of)

    @classmethod
    def from_lake(cls, lake: Lake, as_of: datetime = AS_OF) -> Model:
        """Build a model from the last published entities, falling back to their landing logs."""

        def read_table(spec: TableSpec) -> DataFrame:
            unpublished = spec in _ENTITY_OF and not lake.has(spec)
            return (
                lake.read(_ENTITY_OF[spec].log)
                if unpublished
                else lake.read_dated(spec)
            )

        return cls(read_table, as_of)

    @classmethod
    def from_logs(cls, reader: Reader, as_of: datetime = AS_OF) -> Model:
        """Build a model from the landing logs, ignoring any published entity tables."""
        return cls(
            lambda spec: reader(_ENTITY_OF[spec].log if spec in _ENTITY_OF else spec),
            as_of,
        )

    def stored(self, spec: TableSpec) -> DataFrame:
        """Return a table's stored rows: cheap to scan, but may include superseded versions."""
        return self._read(spec)

    def table(self, spec: TableSpec) -> DataFrame:
        """Return a table's current rows."""
        if spec not in self._current:
            df = self.stored(spec)
            entity = _ENTITY_OF.get(spec)
            is_log = entity is not None and "seq" in df.columns
            current = conform(df, entity, self.as_of) if is_log else df.drop(DAY, MONTH)
            self._current[spec] = current
        return self._current[spec]

    def with_tables(self, tables: Mapping[TableSpec, DataFrame]) -> Model:
        """Return a copy of this model with the stored rows of the given tables overridden."""
        return Model(
            lambda spec: tables[spec] if spec in tables else self.stored(spec),
            self.as_of,
        )

    def narrowed_for(self, batch: DataFrame, *specs: TableSpec) -> Model:
        """Return a model for looking up the keys in ``batch``; the given tables may omit others."""
        return self.with_tables(
            {
                spec: joins.narrowed_for(batch, self.stored(spec), spec.key)
                for spec in specs
            }
        )

    def incidents_opened_from(self, start: date) -> DataFrame:
        """Return current incidents opened at or after ``start``, pruning older published data."""
        recent = prune_days_before(self.stored(INCIDENTS.table), start)
        incidents = self.with_tables({INCIDENTS.table: recent}).incidents
        return incidents.filter(incidents.opened_at >= timestamp_literal(start))

    @property
    def accounts(self) -> DataFrame:
        return self.table(ACCOUNTS.table)

    @property
    def incidents(self) -> DataFrame:
        return self.table(INCIDENTS.table)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS.table)

    @property
    def technicians(self) -> DataFrame:
        return self.table(TECHNICIANS.table)

    @property
    def bridge(self) -> DataFrame:
        return self.table(BRIDGE)

    @property
    def mirror(self) -> DataFrame:
        return self.table(MIRROR)

    @property
    def writeback(self) -> DataFrame:
        return self.table(WRITEBACK)

    @property
    def audit(self) -> DataFrame:
        return self.table(AUDIT)
