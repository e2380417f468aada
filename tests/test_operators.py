"""Tests for the generic operators against brute-force results, including hot and null keys."""

from datetime import date
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from opslake.operators import changes, components, joins, keyed, ordering, skew
from opslake.operators.runs import collapse_runs
from opslake.operators.substrings import match_keywords
from opslake.runtime.session import configured
from tests.support import to_multiset, make_df, physical_plan

MANY_PARTITIONS_SETTINGS = {"spark.sql.shuffle.partitions": "12"}


def make_skewed_keys(size: int) -> list:
    """Generate keys that are about 1/3 'hot', 1/6 null and otherwise uniform over 90 values."""
    rng = Random(1)
    cold_keys = [f"k{i}" for i in range(90)]
    return rng.choices(["hot", None, *cold_keys], [60, 30, *[1] * 90], k=size)


def group_by_key(rows: list[tuple]) -> dict:
    groups = {}
    for key, *values in rows:
        groups.setdefault(key, []).append(tuple(values))
    return groups


def test_hot_key_predicate_matches_only_skewed_keys(cluster):
    df = make_df(cluster, "key string", [(key,) for key in make_skewed_keys(600)])
    is_hot = skew.hot_key_predicate(df, ["key"])
    assert to_multiset(df.filter(is_hot).distinct()) == to_multiset([("hot",), (None,)])
    assert df.filter(is_hot).count() + df.filter(~is_hot).count() == 600
    assert skew.hot_key_predicate(df.filter(~is_hot), ["key"]) is None
    assert skew.hot_key_predicate(df.limit(0), ["key"]) is None


def test_hot_key_predicate_supports_array_keys(cluster):
    df = cluster.range(600).selectExpr(
        "array('a', string(if(id % 3 = 0, 0, id))) AS key"
    )
    assert df.filter(skew.hot_key_predicate(df, ["key"])).count() == 200


def test_hot_keys_are_detected_by_sampling_large_table(cluster):
    df = cluster.range(6_000_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    is_hot = skew.hot_key_predicate(df, ["key"])
    assert to_multiset(df.filter(is_hot).distinct()) == to_multiset([(-1,)])


def test_oversized_keys_are_split_even_beyond_max_listed_keys(cluster, monkeypatch):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 10)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 3)
    keys = [None, *range(1, 20)] * 20 + list(range(100, 700))
    df = make_df(
        cluster, "key bigint, n bigint", [(key, n) for n, key in enumerate(keys)]
    )
    is_hot = skew.hot_key_predicate(df, ["key"])
    assert (df.filter(is_hot).count(), df.filter(~is_hot).count()) == (400, 600)
    key_counts_df = df.groupBy("key").count()
    assert to_multiset(joins.lookup_join(df, key_counts_df, ["key"])) == to_multiset(
        df.join(key_counts_df, "key", "left")
    )
    runs_df = collapse_runs(
        df.withColumn("state", F.lit("up")), ["key"], ["n"], "state"
    )
    assert to_multiset(runs_df["key", "length"]) == to_multiset(key_counts_df)


def test_salted_join_distributes_many_to_many_key_across_partitions(cluster):
    left_df = make_df(
        cluster, "n bigint, key string", list(enumerate(make_skewed_keys(900)))
    )
    right_df = make_df(
        cluster, "m bigint, key string", list(enumerate(make_skewed_keys(90)))
    )
    with configured(cluster, MANY_PARTITIONS_SETTINGS):
        joined_df = joins.salted_join(left_df, right_df, ["key"])
        assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, ["key"]))
        partition_sizes = to_multiset(joined_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_as_of_join_matches_latest_version_at_or_before_event(cluster):
    rng = Random(7)
    versions = [
        (key, rng.randrange(50), n)
        for n, key in enumerate(make_skewed_keys(300))
        if key
    ]
    events = [(key, rng.randrange(50)) for key in make_skewed_keys(400)]
    with configured(cluster, MANY_PARTITIONS_SETTINGS):
        joined_df = ordering.as_of_join(
            make_df(cluster, "key string, asked bigint", events),
            make_df(cluster, "key string, made bigint, n bigint", versions * 2),
            "key",
            "asked",
            ["made", "n"],
            "version",
        )
        actual = to_multiset(joined_df)
    versions_by_key = group_by_key(versions)
    assert actual == to_multiset(
        [
            (
                key,
                event_time,
                max(
                    (v for v in versions_by_key.get(key, []) if v[0] <= event_time),
                    default=None,
                ),
            )
            for key, event_time in events
        ]
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("keys", [["key"], ["key", "part"]])
def test_lookup_join_matches_standard_join(cluster, keys, how, match_nulls):
    key_values = make_skewed_keys(300)
    df = make_df(cluster, "key string, part bigint", [(key, 1) for key in key_values])
    lookup_rows = [(key, 1, f"about {key}") for key in set(key_values) - {"k1", "k2"}]
    lookup_df = make_df(
        cluster, "key string, part bigint, fact string", lookup_rows
    ).select(*keys, "fact")
    joined_df = joins.lookup_join(df, lookup_df, keys, how, match_nulls=match_nulls)
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        joins.join_on(df, lookup_df, keys, how, match_nulls=match_nulls)
    )


def test_left_join_children_preserves_unmatched_parents_and_duplicate_children(cluster):
    children_df = make_df(
        cluster, "key string, child bigint", [(key, 1) for key in make_skewed_keys(300)]
    )
    parents_df = make_df(
        cluster, "key string", [("hot",), ("k3",), ("childless",), (None,)]
    )
    is_hot = joins.hot_parent_predicate(children_df, ["key"])
    assert to_multiset(
        joins.left_join_children(parents_df, children_df, ["key"], is_hot)
    ) == to_multiset(parents_df.join(children_df, "key", "left"))


def test_skew_aware_joins_distribute_hot_key_across_partitions(cluster):
    skewed_df = cluster.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = cluster.range(60_000).selectExpr("id AS key", "id AS fact")

    def get_max_partition_fraction(joined_df) -> float:
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("fact")).collect()
        )
        return max(size for _, size in partition_sizes) / 60_000

    with configured(cluster, MANY_PARTITIONS_SETTINGS):
        assert get_max_partition_fraction(skewed_df.join(lookup_df, "key")) > 1 / 3
        assert (
            get_max_partition_fraction(joins.lookup_join(skewed_df, lookup_df, ["key"]))
            < 0.1
        )
        is_hot = joins.hot_parent_predicate(skewed_df, ["key"])
        assert (
            get_max_partition_fraction(
                joins.left_join_children(lookup_df, skewed_df, ["key"], is_hot)
            )
            < 0.1
        )


def test_row_numbers_are_consecutive_across_range_partitions(cluster):
    rows = list(zip(make_skewed_keys(400), Random(2).sample(range(400), 400)))
    df = make_df(cluster, "key string, value bigint", rows)
    with configured(cluster, MANY_PARTITIONS_SETTINGS):
        global_numbered_df = ordering.number_rows(df, [F.desc("value")])
        per_key_numbered_df = ordering.number_rows(df, ["value"], within=["key"])
        partitioned_df = ordering.slice_by_range(df, ["key", "value"])
    assert partitioned_df.filter("key = 'hot'").select("_slice").distinct().count() > 2
    assert to_multiset(global_numbered_df) == to_multiset(
        [(400 - value, key, value) for key, value in rows]
    )
    assert to_multiset(per_key_numbered_df) == to_multiset(
        [
            (row_number, key, value)
            for key, group in group_by_key(rows).items()
            for row_number, (value,) in enumerate(sorted(group), start=1)
        ]
    )


def test_running_max_propagates_across_range_partitions(cluster):
    rng = Random(3)
    rows = [
        (key, n, rng.randrange(1000)) for n, key in enumerate(make_skewed_keys(400))
    ]
    df = make_df(cluster, "key string, n bigint, value bigint", rows)
    with configured(cluster, MANY_PARTITIONS_SETTINGS):
        actual = to_multiset(ordering.running_max(df, ["key"], ["n"], "value"))
    assert actual == to_multiset(
        [
            (key, n, max_value)
            for key, group in group_by_key(rows).items()
            for (n, _), max_value in zip(
                group, accumulate((value for _, value in group), max)
            )
        ]
    )


@pytest.mark.parametrize("stretch", [1, 25, 400])
def test_collapse_runs_within_and_across_range_partitions(cluster, stretch):
    states = Random(4).choices(["up", "down", None], k=600)
    rows = [
        (key, n, states[n // stretch]) for n, key in enumerate(make_skewed_keys(600))
    ]
    expected = []
    for key, group in group_by_key(rows).items():
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[1])]
        run_ends = [run[0][0] for run in runs[1:]] + [None]
        for run_number, (run, end) in enumerate(zip(runs, run_ends), start=1):
            expected.append((key, run_number, run[0][1], run[0][0], end, len(run)))
    df = make_df(cluster, "key string, n bigint, state string", rows + rows[::7])
    with configured(cluster, MANY_PARTITIONS_SETTINGS):
        assert to_multiset(collapse_runs(df, ["key"], ["n"], "state")) == to_multiset(
            expected
        )


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    chain_nodes = Random(5).sample(range(300), 300)
    star_edges = [(1500, leaf) for leaf in range(1000, 1400)]
    edges_df = make_df(
        spark,
        "one bigint, other bigint",
        [*pairwise(chain_nodes), *star_edges, *star_edges, (7000, 7000)],
    )
    iterations = []
    original_large_star = components._large_star
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda df: iterations.append(1) or original_large_star(df),
    )
    assert to_multiset(components.connected_components(edges_df)) == to_multiset(
        [(node, 0) for node in range(1, 300)]
        + [(node, 1000) for node in [*range(1001, 1400), 1500]]
    )
    assert len(iterations) <= 10


@pytest.mark.parametrize("max_listed", [1000, 0], ids=["listed", "indexed"])
def test_keywords_match_as_literal_substrings(cluster, max_listed):
    rng = Random(6)

    def make_random_text(length_limit: int) -> str:
        return "".join(rng.choices("aab %_.\n回📶é", k=rng.randrange(length_limit)))

    documents = [
        (f"t{n}", make_random_text(30), rng.choice([None, make_random_text(60)]))
        for n in range(60)
    ]
    documents += [(None, "no id", None), ("long", "x", "y" * 50_000 + " the very end")]
    keywords = {make_random_text(5) for _ in range(90)} | {
        "",
        "no id",
        "the very end",
        "x y",
        "absent words",
    }
    matches_df = match_keywords(
        make_df(cluster, "id string, title string, body string", documents),
        "id",
        ["title", "body"],
        make_df(cluster, "keyword string", [(keyword,) for keyword in keywords] * 2),
        max_listed,
    )
    assert to_multiset(matches_df.select("id", "keyword")) == to_multiset(
        [
            (doc_id, keyword)
            for doc_id, title, body in documents
            for keyword in keywords
            if keyword in title or keyword in (body or "")
        ]
    )


def test_latest_by_key_is_independent_of_input_order_and_partitioning(spark):
    versions = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "x"),
        (None, 1, "p"),
        (None, 2, "q"),
    ]
    for num_partitions in (1, 5):
        versions.reverse()
        df = make_df(spark, "key string, n bigint, note string", versions).repartition(
            num_partitions
        )
        assert to_multiset(keyed.latest_by_key(df, ["key"], ["n"])) == to_multiset(
            [("a", 2, None), (None, 2, "q")]
        )


def test_align_to_schema_reorders_casts_and_fills_missing_columns(spark):
    df = make_df(spark, "day string, id bigint, extra string", [("junk", 7, "x")])
    column_types = {"id": "string", "day": "date", "size": "bigint"}
    aligned_df = keyed.align_to_schema(df, column_types)
    assert aligned_df.dtypes == list(column_types.items())
    assert to_multiset(aligned_df) == to_multiset([("7", None, None)])


def test_snapshot_merge_drops_stale_updates_and_fills_missing_columns(spark):
    due_date = date(2025, 1, 1)
    snapshot_df = make_df(
        spark,
        "key string, n bigint, due date",
        [("a", 5, due_date), ("b", 5, due_date)],
    )
    updates_df = make_df(spark, "n bigint, key string", [(4, "a"), (6, "b"), (1, "c")])
    assert to_multiset(
        keyed.merge_snapshot(snapshot_df, updates_df, ["key"], ["n"])
    ) == to_multiset([("a", 5, due_date), ("b", 6, None), ("c", 1, None)])


def test_insert_missing_is_idempotent(spark):
    target_df = make_df(spark, "key string, note string", [("a", "kept")])
    source_df = make_df(
        spark,
        "key string, note string",
        [("a", "ignored"), ("b", "new"), (None, "new")],
    )
    rerun_df = keyed.insert_missing(
        keyed.insert_missing(target_df, source_df, ["key"]), source_df, ["key"]
    )
    assert to_multiset(rerun_df) == to_multiset(
        [("a", "kept"), ("b", "new"), (None, "new")]
    )


def test_applying_change_feed_reproduces_new_snapshot(spark):
    old_df = make_df(
        spark,
        "key string, note string",
        [("same", None), ("edit", None), ("gone", None)],
    )
    new_df = make_df(
        spark, "key string, note string", [("same", None), ("edit", ""), ("new", None)]
    )
    change_feed_df = changes.build_change_feed(old_df, new_df, ["key"])
    assert to_multiset(change_feed_df) == to_multiset(
        [
            ("update_before", "edit", None),
            ("update_after", "edit", ""),
            ("delete", "gone", None),
            ("insert", "new", None),
        ]
    )
    upserts_df, deletes_df = changes.split_change_feed(change_feed_df)
    assert to_multiset(
        keyed.upsert(old_df, upserts_df, ["key"], deletes_df)
    ) == to_multiset(new_df)
