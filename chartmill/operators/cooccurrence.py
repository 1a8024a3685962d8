"""Exact top-k co-occurring partners per member, without materializing every pair in a group.

For small groups, the member list is attached to each member, and each task counts co-occurrences
locally and emits only the top partners. Large groups are never collected into lists. Their members
are paired only with the few candidates that could reach a top k through large groups alone.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.frames import union_all
from chartmill.operators.ordering import add_row_numbers, top_per_group
from chartmill.operators.sizes import get_rows_per_task
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.sources.scratch import written

MAX_GROUP_SIZE = 500

# A higher value prunes more candidates but never changes the result.
FREQUENT_MEMBERS_PER_LARGE_GROUP = 32

# Bits reserved for a member id in a packed pair. Ids are assigned in member sort order.
ID_BITS = 40

Batches = Iterator[pa.RecordBatch]


def find_top_partners(
    memberships: DataFrame, k: int, max_group_size: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Find each member's `k` partners with the most shared groups, given (`group`, `member`) rows.

    Returns `member`, `place` (the rank), `partner`, `shared` and the member's total number of
    `groups`. Ties are broken by partner in ascending order.
    """
    deduplicated = written(
        memberships.select("group", F.col("member").alias("name")).distinct()
    )
    group_counts = written(
        deduplicated.groupBy("name").agg(F.count("*").alias("groups"))
    )
    members = written(add_row_numbers(group_counts, [], ["name"], "member"))
    indexed = salted_join(
        deduplicated, members, ["name"], hot=HotKeys(members, ["name"], "groups")
    )

    large_groups = written(
        deduplicated.groupBy("group").count().filter(F.col("count") > max_group_size)
    )
    if large_groups.isEmpty():
        pair_counts = _count_shared_groups(indexed, k)
    else:
        hot_keys = HotKeys(large_groups, ["group"], weight="count")
        small_group_rows = salted_join(
            indexed, large_groups, ["group"], "left_anti", hot_keys
        )
        large_group_rows = salted_join(
            indexed.select("group", "member"),
            large_groups,
            ["group"],
            "inner",
            hot_keys,
        )
        pair_counts = _add_large_group_counts(
            written(_count_shared_groups(small_group_rows, k)),
            written(large_group_rows),
            k,
        )

    top_pairs = written(
        top_per_group(pair_counts, ["member"], [F.desc("shared"), "partner"], k)
    )
    partners = members.select(
        F.col("member").alias("partner"), F.col("name").alias("partner_name")
    )
    return (
        salted_join(top_pairs, partners, ["partner"])
        .join(members, "member")
        .select("name", "place", "partner_name", "shared", "groups")
        .toDF("member", "place", "partner", "shared", "groups")
    )


def _count_shared_groups(memberships: DataFrame, k: int) -> DataFrame:
    """Count shared small groups for each member's top `k` partners (all, if it is in a large group)."""
    num_salts = F.ceil(F.col("groups") / get_rows_per_task(memberships.sparkSession))
    return (
        memberships.groupBy("group")
        .agg(F.collect_list(F.struct("member", "groups")).alias("present"))
        .select("group", F.inline("present"), F.col("present.member").alias("roster"))
        .repartition("member", F.pmod(F.xxhash64("group"), num_salts))
        .select("member", "groups", "roster")
        .sortWithinPartitions("member")
        .mapInArrow(
            _make_partner_counter(k), "member bigint, partner bigint, shared bigint"
        )
        .groupBy("member", "partner")
        .agg(F.sum("shared").alias("shared"))
    )


def _make_partner_counter(k: int) -> Callable[[Batches], Batches]:
    """Build a per-batch partner counter. It truncates to the top `k` only when a batch contains all
    of a member's groups, so the result is exact however salting and batching split the rows.
    """

    def count_partners(batches: Batches) -> Batches:
        for batch in batches:
            member_ids = batch["member"].to_numpy()
            members, first_row, member_idx, row_counts = np.unique(
                member_ids, return_index=True, return_inverse=True, return_counts=True
            )
            has_all_groups = row_counts == batch["groups"].to_numpy()[first_row]
            exploded_member_idx = np.repeat(
                member_idx, batch["roster"].value_lengths().to_numpy()
            )
            packed_pairs = (
                exploded_member_idx << ID_BITS | batch["roster"].flatten().to_numpy()
            )
            pairs, pair_counts = np.unique(packed_pairs, return_counts=True)
            member_idx, partners = np.divmod(pairs, 1 << ID_BITS)

            # The sort is stable, so ties stay ordered by partner.
            order = np.lexsort((-pair_counts, member_idx))
            order = order[partners[order] != members[member_idx[order]]]
            rank = np.arange(len(order)) - np.searchsorted(
                member_idx[order], member_idx[order]
            )
            selected = order[(rank < k) | ~has_all_groups[member_idx[order]]]
            yield pa.record_batch(
                {
                    "member": members[member_idx[selected]],
                    "partner": partners[selected],
                    "shared": pair_counts[selected],
                }
            )

    return count_partners


def _add_large_group_counts(
    pair_counts: DataFrame, large_group_rows: DataFrame, k: int
) -> DataFrame:
    """Add large-group counts for existing pairs and for each member paired with its groups' candidates."""
    candidates = written(
        _find_large_group_candidates(large_group_rows, k).withColumnRenamed(
            "member", "partner"
        )
    )
    members = large_group_rows.select("group", "member")
    partners = large_group_rows.withColumnRenamed("member", "partner")

    candidate_groups = salted_join(partners, candidates, ["partner"], "left_semi")
    hot_keys = HotKeys(candidate_groups, ["group"], weight="count")
    candidate_matches = salted_join(
        members, candidate_groups, ["group"], hot=hot_keys, spread_by=["member"]
    )
    candidate_matches = candidate_matches.filter(F.col("member") != F.col("partner"))

    non_candidate_pairs = salted_join(
        pair_counts.drop("shared"), candidates, ["partner"], "left_anti"
    )
    pair_groups = salted_join(
        non_candidate_pairs, members, ["member"], spread_by=["partner"]
    )
    hot_keys = HotKeys(pair_groups, ["group", "partner"])
    non_candidate_matches = salted_join(
        pair_groups, partners, ["group", "partner"], "left_semi", hot_keys, ["member"]
    )

    cooccurrences = union_all([candidate_matches, non_candidate_matches]).withColumn(
        "shared", F.lit(1)
    )
    partial_counts = union_all(
        [pair_counts, cooccurrences.select(*pair_counts.columns)]
    )
    return partial_counts.groupBy("member", "partner").agg(
        F.sum("shared").alias("shared")
    )


def _find_large_group_candidates(large_group_rows: DataFrame, k: int) -> DataFrame:
    """Return the members that could be a top-`k` partner through large groups alone.

    A member is pruned if more than `k` lower-id members each belong to all of its large groups:
    anyone sharing only large groups with it then has `k` higher-ranked partners. Only the most
    frequent members of each large group are checked as dominating members.
    """
    group_counts = large_group_rows.groupBy("member").agg(F.count("*").alias("crowds"))
    with_counts = written(salted_join(large_group_rows, group_counts, ["member"]))
    frequent_members = top_per_group(
        with_counts,
        ["group"],
        [F.desc("crowds"), "member"],
        FREQUENT_MEMBERS_PER_LARGE_GROUP + k,
    ).select("group", F.col("member").alias("regular"))
    dominated_members = (
        salted_join(with_counts, frequent_members, ["group"], spread_by=["member"])
        .filter(F.col("regular") < F.col("member"))
        .groupBy("member", "crowds", "regular")
        .agg(F.count("*").alias("together"))
        .groupBy("member")
        .agg(F.count_if(F.col("together") == F.col("crowds")).alias("betters"))
        .filter(F.col("betters") > k)
    )
    return group_counts.join(dominated_members, "member", "left_anti").select("member")
