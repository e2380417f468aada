"""The dispatch board: incidents joined to their accounts and assigned technicians.

Incidents without a matching account are excluded, and an incident with several active assignments
has one row per assignment. Use the metrics to count incidents, never the board.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.codes import is_active_assignment
from opslake.model import Model
from opslake.operators.joins import (
    left_join_children,
    hot_parent_predicate,
    lookup_join,
    union_all,
)
from opslake.operators.ordering import Order
from opslake.plans.overlay import get_mirrored_incidents
from opslake.runtime.scratch import materialize, materialized
from opslake.runtime.session import fits_broadcast
from opslake.schema import (
    ACCOUNTS,
    BOARD,
    BRIDGE,
    INCIDENTS,
    MIRROR,
    TECHNICIANS,
    TableSpec,
)

_ACCOUNT_KEY = "customer_account_id"


def active_assignments(bridge: DataFrame, technicians: DataFrame) -> DataFrame:
    """Left join proposed and confirmed bridge rows to technicians; ``known`` flags a match."""
    active = bridge.filter(is_active_assignment()).drop("assigned_by")
    technician_lookup = technicians.selectExpr(
        "technician_id",
        "technician_name",
        "status AS technician_status",
        "true AS known",
    )
    return lookup_join(active, technician_lookup, ["technician_id"]).select(
        *active.columns, "technician_name", "technician_status", "known"
    )


def board_rows(incidents: DataFrame, model: Model) -> DataFrame:
    """Build board rows for ``incidents``, which must already have the status and notes to display."""
    assignments = active_assignments(model.bridge, model.technicians).withColumn(
        "technician_id", F.when(F.col("known"), F.col("technician_id"))
    )
    accounts = model.accounts.selectExpr(
        f"account_id AS {_ACCOUNT_KEY}", "account_name", "tier AS account_tier"
    )

    def join_accounts(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            accounts,
            [_ACCOUNT_KEY],
            "inner",
            drawn_from=model.stored(INCIDENTS.table),
        )

    is_hot_key = hot_parent_predicate(
        model.bridge.filter(is_active_assignment()), BOARD.key
    )
    if is_hot_key is None:
        # Join assignments first to reuse the incidents' existing partitioning.
        joined = join_accounts(incidents.join(assignments, "incident_id", "left"))
    else:
        # Join accounts first; otherwise a hot incident's assignment rows would skew the account join.
        joined = left_join_children(
            join_accounts(incidents), assignments, BOARD.key, is_hot_key
        )
    return joined.withColumnRenamed("status", "incident_status").select(*BOARD.columns)


def get_top_board_rows(
    incidents: DataFrame, model: Model, order: Order, limit: int
) -> DataFrame:
    """Build :func:`board_rows` for just enough incidents to cover the top ``limit`` rows by ``order``.

    Every incident with an account yields at least one row, so only the top ``limit`` are joined.
    """
    account_ids = (
        model.stored(ACCOUNTS.table)
        .selectExpr(f"account_id AS {_ACCOUNT_KEY}")
        .distinct()
    )
    stored = model.stored(INCIDENTS.table)
    eligible = lookup_join(
        incidents.drop("description"),
        account_ids,
        [_ACCOUNT_KEY],
        "semi",
        drawn_from=stored,
    )
    top_incidents = eligible.orderBy(*order).limit(limit)
    if all(fits_broadcast(model.stored(spec)) for spec in (BRIDGE, ACCOUNTS.table)):
        return board_rows(top_incidents, model)
    # Materialize the top incidents so their keys can filter the large tables during the scan.
    top_incidents = materialize(top_incidents)

    def filter_by_keys(spec: TableSpec, keys_df: DataFrame) -> DataFrame:
        return model.stored(spec).join(
            F.broadcast(keys_df), keys_df.columns, "left_semi"
        )

    filtered_tables = {
        INCIDENTS.table: top_incidents,
        BRIDGE: filter_by_keys(BRIDGE, top_incidents.select("incident_id")),
        ACCOUNTS.table: filter_by_keys(
            ACCOUNTS.table, top_incidents.selectExpr(f"{_ACCOUNT_KEY} AS account_id")
        ),
    }
    return board_rows(top_incidents, model.with_tables(filtered_tables))


def dispatch_board(model: Model) -> DataFrame:
    """Build the full board for all statuses, using the mirror's status and notes."""
    return board_rows(get_mirrored_incidents(model), model)


@contextmanager
def inputs_for(model: Model, incident_ids: DataFrame) -> Iterator[Model]:
    """Yield the subset of ``model`` needed to build the board rows for ``incident_ids``.

    All five inputs are filtered during the scan, before any is deduplicated to its current rows.
    """

    def filter_by_keys(spec: TableSpec, keys_df: DataFrame) -> DataFrame:
        stored = model.stored(spec)
        join_keys = keys_df.columns
        return lookup_join(
            stored, keys_df.distinct(), join_keys, "left_semi", match_nulls=True
        )

    spark = incident_ids.sparkSession
    filtered_model = model.with_tables(
        {
            spec: filter_by_keys(spec, incident_ids)
            for spec in (INCIDENTS.table, MIRROR, BRIDGE)
        }
    )
    with (
        materialized(spark, filtered_model.incidents.drop("description")) as incidents,
        materialized(
            spark, filtered_model.bridge.filter(is_active_assignment())
        ) as bridge,
    ):
        account_ids = incidents.selectExpr(f"{_ACCOUNT_KEY} AS account_id")
        yield filtered_model.with_tables(
            {
                INCIDENTS.table: incidents,
                BRIDGE: bridge,
                ACCOUNTS.table: filter_by_keys(ACCOUNTS.table, account_ids),
                TECHNICIANS.table: filter_by_keys(
                    TECHNICIANS.table, bridge.select("technician_id")
                ),
            }
        )


def get_affected_incident_ids(model: Model, changes: Model) -> DataFrame:
    """Return the distinct ids of incidents whose board rows may be affected by ``changes``.

    ``model`` is the state after the changes. ``changes`` holds the inserted, updated or deleted
    rows of each of the board's five inputs. Only key columns are scanned and logs are not
    deduplicated: at worst, a superseded version adds a false positive.
    """
    account_ids = (
        changes.stored(ACCOUNTS.table)
        .selectExpr(f"account_id AS {_ACCOUNT_KEY}")
        .distinct()
    )
    technician_ids = (
        changes.stored(TECHNICIANS.table).select("technician_id").distinct()
    )
    active = model.bridge.filter(is_active_assignment())
    affected_dfs = (
        *(changes.stored(spec) for spec in (INCIDENTS.table, MIRROR, BRIDGE)),
        lookup_join(
            model.stored(INCIDENTS.table), account_ids, [_ACCOUNT_KEY], "left_semi"
        ),
        lookup_join(active, technician_ids, ["technician_id"], "left_semi"),
    )
    return union_all(df.select("incident_id") for df in affected_dfs).distinct()
