"""Tests of the generic operators against plain Python references on skewed and edge-case data."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartmill.operators import graph, minhash
from chartmill.operators.cooccurrence import find_top_partners
from chartmill.operators.ordering import add_row_numbers
from chartmill.operators.sizes import (
    ROWS_PER_TASK_SETTING,
    fits_broadcast,
    get_shuffle_partitions,
)
from chartmill.operators.skew import ROWS_PER_SALT_SETTING, HotKeys, salted_join
from chartmill.sources.scratch import (
    SHARED_FOLDER_SETTING,
    IterationStateStore,
    written,
)
from tests.builders import make_df
from tests.support import assert_same_rows, list_data_files, get_final_plan, settings

EDGES_SCHEMA = {"src": "bigint", "dst": "bigint"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 30 + ["unmatched"] * 30 + [None] * 30 + ["cold", "lone"]
    left_df = make_df(
        spark, {"key": "string", "n": "int"}, [(key, n) for n, key in enumerate(keys)]
    )
    right_df = make_df(
        spark, {"key": "string"}, [("hot",), ("hot",), ("cold",), (None,), ("unused",)]
    )
    with settings(spark, {**NO_BROADCAST_CONF, ROWS_PER_SALT_SETTING: 4}):
        assert len(HotKeys(left_df, ["key"]).salts()) == 3
        salted_df = salted_join(left_df, right_df, ["key"], how, spread_by=["n"])
        assert_same_rows(salted_df, left_df.join(right_df, "key", how))


def test_salted_join_distributes_duplicate_hot_key_rows_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    left_df = spark.range(60_000, numPartitions=60).select(key)
    right_df = left_df.groupBy("key").count()
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": 30,
        "spark.sql.adaptive.enabled": False,
    }

    def get_max_partition_size(joined_df):
        sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("count").alias("rows")
        )
        return sizes_df.agg(F.max("rows")).first()[0]

    with settings(
        spark,
        {**NO_BROADCAST_CONF, **fixed_partitions_conf, ROWS_PER_SALT_SETTING: 500},
    ):
        assert get_max_partition_size(left_df.join(right_df, "key")) > 20_000
        assert get_max_partition_size(salted_join(left_df, right_df, ["key"])) < 6_000


@pytest.mark.parametrize("shape", ["compressed", "exploded"])
def test_hot_key_is_salted_despite_small_size_estimate(spark, shape):
    if shape == "compressed":
        df = written(
            spark.range(2_000_000, numPartitions=4).select(F.lit(7).alias("key"))
        )
    else:
        df = spark.range(4).select(
            F.explode(F.array_repeat(F.lit(7), 500_000)).alias("key")
        )
    assert fits_broadcast(df)
    assert list(HotKeys(df, ["key"]).salts().values()) == [
        2 * get_shuffle_partitions(spark)
    ]


def test_number_of_salted_hot_keys_is_not_capped(spark):
    df = spark.range(1_500 * 300).select((F.col("id") % 1_500).alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": 2_000}):
        assert len(HotKeys(df, ["key"]).salts()) == 1_500


def test_salted_join_broadcasts_and_skips_key_counts_only_within_threshold(spark):
    left_df = spark.range(100_000)
    right_df = spark.range(10_000)
    failing_hot_keys = HotKeys(
        left_df.filter(F.raise_error("counted").isNull()), ["id"], weight="id"
    )
    assert "BroadcastHashJoin" in get_final_plan(
        salted_join(left_df, right_df, ["id"], hot=failing_hot_keys)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1_000}):
        assert "Broadcast" not in get_final_plan(salted_join(left_df, right_df, ["id"]))


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    ids_df = spark.range(1)
    with pytest.raises(ValueError, match="unmatched"):
        salted_join(ids_df, ids_df, ["id"], "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(ids_df, ids_df.select(F.col("id").cast("int")), ["id"])


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(1000).select((F.col("id") % 10 == 0).alias("group"), "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_rows = add_row_numbers(df, ["group"], [F.desc("id")]).collect()
    for group in (True, False):
        row_numbers = [
            row.place
            for row in sorted(numbered_rows, reverse=True)
            if row.group == group
        ]
        assert row_numbers == list(range(1, len(row_numbers) + 1))


@pytest.mark.parametrize("links_per_task", [0, 40, 10_000])
def test_connected_components_of_long_chain_star_and_isolated_node(
    spark, links_per_task
):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 500)),
        (999, 999),
    ]
    nodes_df = make_df(
        spark, {"node": "bigint"}, [(node,) for node in {*chain, *range(400, 501), 999}]
    )
    sizing_conf = {ROWS_PER_SALT_SETTING: 20, ROWS_PER_TASK_SETTING: links_per_task}
    with settings(spark, {**NO_BROADCAST_CONF, **sizing_conf}):
        components_df = graph.connected_components(
            nodes_df, graph.build_adjacency(make_df(spark, EDGES_SCHEMA, edges))
        )
    expected = [(n, 0, 300) for n in chain] + [(n, 400, 101) for n in range(400, 501)]
    assert_same_rows(components_df, [*expected, (999, 999, 1)])


def test_hop_distances_in_cycle_break_ties_by_lowest_predecessor(spark):
    adjacency = graph.build_adjacency(
        make_df(spark, EDGES_SCHEMA, [(n, (n + 1) % 6) for n in range(6)] + [(8, 9)])
    )
    distances_df = graph.compute_hop_distances(
        adjacency, make_df(spark, {"node": "bigint"}, [(0,)])
    )
    assert_same_rows(
        distances_df,
        [(0, 0, None), (1, 1, 0), (5, 1, 0), (2, 2, 1), (4, 2, 5), (3, 3, 2)],
    )


def test_hop_distances_in_ladder_graph_are_correct_after_pruning_visited_edges(spark):
    nodes = range(4 * graph.HOPS_PER_PRUNING + 6)
    edges = [(n - 2, n) for n in nodes[2:]] + [(n, n + 1) for n in nodes[::2]]
    adjacency = graph.build_adjacency(make_df(spark, EDGES_SCHEMA, edges))
    distances_df = graph.compute_hop_distances(
        adjacency, make_df(spark, {"node": "bigint"}, [(0,)])
    )
    assert_same_rows(
        distances_df, [(n, (n + 1) // 2, max(n - 2, 0) if n else None) for n in nodes]
    )


def test_pagerank_is_within_tolerance_on_star_with_attached_chain(spark):
    edges = [(0, leaf) for leaf in range(1, 200)] + [
        (n, n + 1) for n in range(199, 229)
    ]
    adjacency = np.zeros((230, 230))
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = 1
    exact_scores = np.linalg.solve(
        np.eye(230) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(230, 0.15)
    )
    scores = graph.pagerank(
        graph.build_adjacency(make_df(spark, EDGES_SCHEMA, edges)), tolerance=0.005
    ).collect()
    assert len(scores) == 230
    assert all(
        math.isclose(row.score, exact_scores[row.node], rel_tol=0.005) for row in scores
    )


def test_pagerank_retains_only_first_and_last_iteration_state(spark):
    adjacency = graph.build_adjacency(
        make_df(spark, EDGES_SCHEMA, [(n, n + 1) for n in range(30)])
    )
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    files_before = list_data_files(shared_folder)
    scores_df = graph.pagerank(adjacency, tolerance=1e-3)
    assert (
        len({file.parent for file in list_data_files(shared_folder) - files_before})
        == 2
    )
    assert scores_df.count() == 31


def test_failed_iteration_preserves_previous_state(spark):
    state_store = IterationStateStore()
    initial_df = state_store.written(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        state_store.written(
            initial_df.select(F.raise_error("made-up failure").cast("long").alias("id"))
        )
    assert_same_rows(state_store.written(initial_df.filter("id > 0")), [(1,), (2,)])


@pytest.mark.parametrize("max_roster", [1, 8, 1000])
def test_top_partners_are_exact_for_any_large_group_threshold(spark, max_roster):
    rng = random.Random(max_roster)
    groups = [
        rng.sample(range(150), size) for size in [140, 120, 100, 30, 1] + [2, 4, 7] * 20
    ]
    cooccurrences = defaultdict(Counter)
    groups_per_member = Counter(member for group in groups for member in group)
    for group in groups:
        for member, partner in permutations(group, 2):
            cooccurrences[member][partner] += 1
    expected = [
        (member, rank, partner, counts[partner], groups_per_member[member])
        for member, counts in cooccurrences.items()
        for rank, partner in enumerate(
            sorted(counts, key=lambda p: (-counts[p], p))[:3], 1
        )
    ]
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ] * 2
    memberships_df = make_df(spark, {"group": "int", "member": "int"}, rows)
    with settings(
        spark,
        {**NO_BROADCAST_CONF, ROWS_PER_SALT_SETTING: 50, ROWS_PER_TASK_SETTING: 50},
    ):
        assert_same_rows(find_top_partners(memberships_df, 3, max_roster), expected)


def make_sets_df(spark, sets):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return make_df(spark, {"owner": "int", "item": "int"}, rows)


def reference_similar_pairs(sets):
    pairs = combinations(sorted(sets), 2)
    sizes = ((a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs)
    return [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in sizes
        if intersection / union >= 0.5
    ]


def test_similar_sets_include_all_pairs_of_identical_sets(spark):
    sets = {owner: set(range(20)) for owner in (5, 1, 9)}
    sets |= {owner: set(range(2, 22)) for owner in (3, 7)} | {
        2: {0, 50, 51},
        4: {0, 60, 61},
    }
    with settings(spark, {**NO_BROADCAST_CONF, ROWS_PER_SALT_SETTING: 2}):
        similar_df = minhash.find_similar_sets(make_sets_df(spark, sets), 0.5)
        assert_same_rows(similar_df, reference_similar_pairs(sets))


def test_splitting_oversized_buckets_preserves_similar_pairs(spark):
    rng = random.Random(0)
    sets = {
        owner: set(rng.sample(range(14), rng.randint(1, 10))) for owner in range(80)
    }
    unsplit_pairs = set(
        minhash.find_similar_sets(
            make_sets_df(spark, sets), 0.5, max_bucket=80
        ).collect()
    )
    split_pairs = set(
        minhash.find_similar_sets(
            make_sets_df(spark, sets), 0.5, max_bucket=1
        ).collect()
    )
    assert unsplit_pairs and unsplit_pairs <= split_pairs <= set(
        reference_similar_pairs(sets)
    )


def test_candidate_pairs_stay_bounded_when_all_sets_share_items(spark, monkeypatch):
    sets = {
        owner: {-1, -2, -3, *range(4 * owner, 4 * owner + 4)} for owner in range(400)
    }
    sets[400] = sets[0] | {-4}
    original_compare = minhash._compared
    candidate_counts = []

    def count_and_compare(pairs_df, items_df):
        candidate_counts.append(pairs_df.count())
        return original_compare(pairs_df, items_df)

    monkeypatch.setattr(minhash, "_compared", count_and_compare)
    similar_df = minhash.find_similar_sets(make_sets_df(spark, sets), 0.5, max_bucket=8)
    assert_same_rows(similar_df, [(0, 400, 7, 7 / 8)])
    assert candidate_counts[0] <= minhash.BANDS * math.comb(8, 2)
