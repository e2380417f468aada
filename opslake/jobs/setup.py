"""Lake setup jobs: the initial load and catalog registration of the model's tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from opslake.clock import AS_OF
from opslake.functions.times import timestamp_literal
from opslake.jobs.refresh import refresh_lake
from opslake.plans import quality
from opslake.plans.conform import get_current_versions
from opslake.runtime.threads import map_concurrently, run_concurrently
from opslake.schema import (
    AUDIT,
    BRIDGE,
    ENTITIES,
    EXPORT_FILES,
    INCIDENTS,
    MODEL_TABLES,
    STATE_TABLES,
    WRITEBACK,
    Entity,
)
from opslake.sources import catalog, exports
from opslake.sources.lake import Lake
from opslake.sources.store import Store


def import_export_folder(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load a folder of JSON exports into the export files table and return the unreadable files.

    The target can then be the source of :func:`bootstrap_landing` or :func:`semantic_setup`.
    """
    lake = Lake.for_job(spark, source, target)
    files = lake.replace(EXPORT_FILES, exports.read_export_folder(spark, source))
    return exports.find_unreadable_files(files)


def bootstrap_landing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the four landing logs with the records from the JSON exports.

    Unreadable files are listed in the table ``unreadable_exports``. The assignment and audit
    tables are created if missing. Returns the landed incidents with their source file ids.
    """
    lake = Lake.for_job(spark, source, target)
    _ingest_exports(lake, as_of)
    map_concurrently(spark, lake.create, [BRIDGE, AUDIT])
    return lake.read(INCIDENTS.log).select("file_id", *INCIDENTS.table.columns)


def semantic_setup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    store: Store | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Build a complete lake from JSON exports and assignments, replacing any existing one.

    Ingests the exports, then runs :func:`refresh_lake` and returns its summary metrics.
    """
    lake = Lake.for_job(spark, source, target)
    run_concurrently(
        spark,
        lambda: _ingest_exports(lake, as_of),
        lambda: lake.replace(BRIDGE, lake.seed.read(BRIDGE)),
        lambda: map_concurrently(spark, lake.create, [WRITEBACK, AUDIT]),
    )
    return refresh_lake(
        spark, lake.root, lake.root, as_of=as_of, store=store, namespace=namespace
    )


def deploy_model_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = AS_OF,
    namespace: str | None = None,
) -> DataFrame:
    """Create and load the model's eight catalog tables, and report their size and freshness.

    Each catalog entry reflects later writes to its table. The four entities are also exported as
    landing logs under ``export`` in the target, from which another lake can be refreshed. The
    default namespace is derived from the target.
    """
    lake = Lake.for_job(spark, source, target)
    export_lake = Lake(spark, lake.path("export"))
    namespace = namespace or catalog.default_namespace(lake)

    def load_entity(entity: Entity) -> None:
        current = get_current_versions(lake.seed.read(entity.log), entity, as_of)
        export_lake.replace(entity.log, lake.replace(entity.published, current))

    map_concurrently(spark, load_entity, ENTITIES)
    map_concurrently(
        spark, lambda spec: lake.replace(spec, lake.seed.read(spec)), STATE_TABLES
    )
    catalog.create_namespace(lake, namespace)
    table_names = map_concurrently(
        spark, lambda spec: catalog.register_table(lake, spec, namespace), MODEL_TABLES
    )
    return quality.table_health(
        dict(zip(MODEL_TABLES, map_concurrently(spark, spark.table, table_names)))
    )


def _ingest_exports(lake: Lake, as_of: datetime) -> None:
    files = lake.seed.read(EXPORT_FILES)

    def ingest_entity(entity: Entity) -> None:
        records = exports.parse_export_records(files, entity)
        lake.replace(
            entity.log, records.withColumn("landed_at", timestamp_literal(as_of))
        )

    run_concurrently(
        lake.spark,
        lambda: map_concurrently(lake.spark, ingest_entity, ENTITIES),
        lambda: lake.save("unreadable_exports", exports.find_unreadable_files(files)),
    )
