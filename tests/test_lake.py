"""Tests for lake table storage, catalog views and scratch storage."""

from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from opslake import Lake
from opslake.runtime import files, scratch
from opslake.runtime.session import configured
from opslake.runtime.threads import run_concurrently
from opslake.schema import INCIDENTS, WRITEBACK, TableSpec
from opslake.sources import catalog
from opslake.sources import lake as lake_module
from opslake.sources.rows import rows_to_table
from tests.small_carrier import at, incident
from tests.support import to_multiset, make_df, physical_plan

NOTES = TableSpec("notes", {"key": "string", "note": "string"}, ("key",))


@pytest.fixture
def lake(spark, target):
    return Lake(spark, target)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES.ddl, list(rows))


def test_reads_are_snapshot_isolated(lake, notes):
    lake.replace(NOTES, notes(("a", "first")))
    snapshot_df = lake.read(NOTES)
    lake.replace(NOTES, notes(("b", "second")))
    assert to_multiset(snapshot_df) == to_multiset([("a", "first")])
    assert to_multiset(lake.read(NOTES)) == to_multiset([("b", "second")])


def test_failed_write_leaves_table_unchanged(lake, notes):
    lake.replace(NOTES, notes(("a", "first")))
    with pytest.raises(Exception, match="disk full"):
        lake.replace(
            NOTES,
            lake.read(NOTES).selectExpr("key", "raise_error('disk full') AS note"),
        )
    assert to_multiset(lake.read(NOTES)) == to_multiset([("a", "first")])


def test_read_ignores_uncommitted_files(lake, notes):
    lake.replace(NOTES, notes(("a", "first")))
    uncommitted_dir = Path(lake.path("notes", "00000002-append"))
    uncommitted_dir.mkdir()
    pq.write_table(
        pa.table({"key": ["x"], "note": ["half"]}), uncommitted_dir / "part-0.parquet"
    )
    lake.append(NOTES, notes(("b", "second")))
    assert to_multiset(lake.read(NOTES)) == to_multiset(
        [("a", "first"), ("b", "second")]
    )


def test_patches_replace_all_rows_per_key_in_table_and_catalog_view(spark, lake, notes):
    lake.replace(NOTES, notes(("a", "1"), ("a", "2"), ("b", "1"), (None, "1")))
    lake.append(NOTES, notes(("c", "1"), ("d", "1")))
    lake.upsert(
        NOTES, notes(("a", "3"), ("e", "1")), removed=notes(("a", None), ("b", None))
    )
    lake.upsert(
        NOTES,
        notes(("b", "2"), ("b", "2"), (None, "2")),
        notes(("e", None), ("c", None)),
    )
    expected = to_multiset(
        [("a", "3"), ("b", "2"), ("b", "2"), ("d", "1"), (None, "2")]
    )
    assert len(lake.layout(NOTES).patches) == 2
    assert to_multiset(lake.read(NOTES)) == expected
    catalog.publish_view(lake, NOTES, "patched")
    assert to_multiset(spark.newSession().table("patched.notes")) == expected


def test_merge_on_read_uses_skew_join_for_hot_key(cluster, lake, notes):
    df = cluster.range(60_000, numPartitions=8)
    lake.replace(
        NOTES, df.selectExpr("string(if(id % 3 = 0, 0, id)) AS key", "uuid() AS note")
    )
    lake.upsert(NOTES, notes(("1", "patched")))
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    with configured(cluster, skew_join_settings):
        patched_df = lake.read(NOTES)
        assert len(patched_df.collect()) == 60_000
    assert "skew=true" in physical_plan(patched_df)


def test_patch_does_not_mask_later_append(lake, notes):
    lake.replace(NOTES, notes(("a", "1")))
    lake.upsert(NOTES, notes(("a", "2")))
    lake.append(NOTES, notes(("a", "3")))
    assert to_multiset(lake.read(NOTES)) == to_multiset([("a", "2"), ("a", "3")])


def test_insert_after_patch_does_not_rewrite_table(lake, notes):
    lake.replace(NOTES, notes(("a", "1"), ("b", "1")))
    lake.upsert(NOTES, notes(), removed=notes(("b", None)))
    lake.insert(NOTES, notes(("b", "2")))
    assert lake.superseded(NOTES) == []
    assert to_multiset(lake.read(NOTES)) == to_multiset([("a", "1"), ("b", "2")])


def test_patches_over_limit_are_compacted_without_rewriting_table(
    lake, notes, monkeypatch
):
    monkeypatch.setattr(lake_module, "MAX_PATCHES", 2)
    lake.replace(NOTES, notes(("gone", "x")))
    lake.upsert(NOTES, notes(), removed=notes(("gone", None)))
    for i in range(3):
        lake.upsert(NOTES, notes(("a", str(i)), (f"k{i}", "x")))
    assert to_multiset(lake.read(NOTES)) == to_multiset(
        [("a", "2"), *((f"k{n}", "x") for n in range(3))]
    )

    layout = lake.layout(NOTES)
    active_dirs = [Path(path).name for path in layout.plain + layout.patches]
    assert active_dirs == ["00000001-full", "00000006-patches", "00000007-patch"]
    assert [int(Path(path).name[:8]) for path in lake.superseded(NOTES)] == [2, 3, 4, 5]


def test_first_append_is_zero_copy_and_new_source_files_stay_visible(
    spark, deliver, lake, notes
):
    source = deliver({NOTES: [{"key": "a", "note": "first"}]})
    Lake.for_job(spark, source, lake.root).append(NOTES, notes(("b", "added")))
    catalog.publish_view(lake, NOTES, "linked")
    deliver({NOTES: [{"key": "c", "note": "later"}]})
    assert to_multiset(spark.read.parquet(*lake.layout(NOTES).plain)) == to_multiset(
        [("b", "added")]
    )
    expected = to_multiset([("a", "first"), ("b", "added"), ("c", "later")])
    assert (
        to_multiset(lake.read(NOTES))
        == to_multiset(spark.newSession().table("linked.notes"))
        == expected
    )


def test_job_lake_falls_back_to_source_without_modifying_it(
    spark, deliver, target, notes
):
    source = deliver({NOTES: [{"key": "a", "note": "delivered"}]})
    lake = Lake.for_job(spark, source, target)
    assert lake.has(NOTES) and not lake.owns(NOTES)
    lake.upsert(NOTES, notes(("b", "added")))
    assert to_multiset(Lake(spark, target).read(NOTES)) == to_multiset(
        [("a", "delivered"), ("b", "added")]
    )
    assert to_multiset(Lake(spark, source).read(NOTES)) == to_multiset(
        [("a", "delivered")]
    )


def test_replace_raises_if_it_would_mask_feed_files(spark, deliver, notes):
    feed_spec = replace(NOTES, fed=True)
    lake = Lake(spark, deliver({}))
    lake.replace(feed_spec, notes(("a", "loaded")))
    deliver({feed_spec: [{"key": "b", "note": "delivered"}]})
    with pytest.raises(ValueError, match="another target"):
        lake.replace(feed_spec, notes())
    assert to_multiset(lake.read(feed_spec)) == to_multiset(
        [("a", "loaded"), ("b", "delivered")]
    )


def test_append_supports_partitioned_source(spark, tmp_path, notes):
    source_table = pa.table({"key": ["a", "b"], "note": ["1", "2"], "day": [1, 2]})
    pq.write_to_dataset(
        source_table, tmp_path / "notes.parquet", partition_cols=["day"]
    )
    lake = Lake(spark, str(tmp_path))
    lake.append(NOTES, notes(("c", "3")))
    assert to_multiset(lake.read(NOTES)) == to_multiset(
        [("a", "1"), ("b", "2"), ("c", "3")]
    )


def test_month_partitioned_table_is_readable_when_empty_and_after_append_and_upsert(
    spark, lake
):
    spec = INCIDENTS.published

    def make_incidents_df(**opened_at_by_id):
        return rows_to_table(
            spark,
            [incident(key, opened_at=opened_at_by_id[key]) for key in opened_at_by_id],
            spec,
        )

    def collect_ids(df) -> list[str]:
        return sorted(row.incident_id for row in df.collect())

    lake.replace(spec, make_incidents_df())
    catalog.publish_view(lake, spec, "monthly")
    assert (
        collect_ids(lake.read(spec))
        == collect_ids(spark.newSession().table(f"monthly.{spec.name}"))
        == []
    )

    march, may = at("03-31 23:59"), at("05-01 00:00")
    lake.replace(spec, make_incidents_df(a=march, b=march, c=may, d=may, e=None))
    lake.append(spec, make_incidents_df(f=march, g=may))
    lake.upsert(spec, make_incidents_df(b=may, c=march))
    view_df = spark.newSession().table(f"monthly.{spec.name}")
    assert collect_ids(lake.read(spec)) == collect_ids(view_df) == list("abcdefg")
    assert collect_ids(
        lake_module.prune_days_before(lake.read_dated(spec), may)
    ) == list("bdeg")


def test_only_optional_tables_may_be_missing(spark, lake, tmp_path):
    assert lake.read(WRITEBACK).dtypes == list(WRITEBACK.types.items())
    with pytest.raises(FileNotFoundError, match="notes"):
        lake.read(NOTES)
    with pytest.raises(FileNotFoundError, match="mistyped"):
        Lake.open(spark, str(tmp_path / "mistyped"))


def test_timezone_aware_timestamps_are_read_as_utc(cluster, tmp_path):
    noon = datetime(2025, 7, 1, 12)
    pq.write_table(
        pa.table({"at": [noon.replace(tzinfo=timezone.utc)]}), tmp_path / "t.parquet"
    )
    spec = TableSpec("t", {"at": "timestamp_ntz"})
    lake = Lake(cluster, str(tmp_path))
    catalog.publish_view(lake, spec, "zoned")
    assert (
        to_multiset(lake.read(spec))
        == to_multiset(cluster.newSession().table("zoned.t"))
        == to_multiset([(noon,)])
    )


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark, notes):
    with scratch.materialized(spark, notes(("a", "1"))) as materialized_df:
        path, *_ = materialized_df.inputFiles()
        assert scratch.get_shared_folder(spark).removeprefix("file:") in path
        assert to_multiset(materialized_df) == to_multiset([("a", "1")])
    assert not files.exists(spark, path)


def test_scratch_storage_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
