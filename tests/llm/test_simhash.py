"""Tests for SimHash grouping against a brute-force, all-pairs reference."""

import random

import pytest
from xxhash import xxh64_intdigest

from chartmill.llm import queries, simhash
from chartmill.llm.simhash import SimHashConfig
from tests.builders import make_df
from tests.llm import corpus
from tests.support import LARGE_SCALE_CONF, assert_same_rows, settings

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = corpus.split_words(corpus.lower_ascii(text or ""))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(values, is_adjacent):
    groups = []
    for value in set(values):
        adjacent = [
            group
            for group in groups
            if any(is_adjacent(value, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return {value: frozenset(group) for group in groups for value in group}


def within_hamming_distance(radius):
    return lambda left, right: ((left ^ right) & UINT64_MASK).bit_count() <= radius


def expected_groups(rows):
    hashed = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    groups = find_connected_components(
        [value for _, value in hashed], within_hamming_distance(3)
    )
    for doc_id, value in hashed:
        ids = [other_id for other_id, other in hashed if other in groups[value]]
        yield doc_id, value, min((n for n in ids if n is not None), default=None), len(
            ids
        )


def make_fingerprints_df(spark, values):
    return make_df(spark, {"fingerprint": "bigint"}, [(value,) for value in values])


def flip_random_bits(value, num_bits, rng):
    flipped = (
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    ) & UINT64_MASK
    return flipped - (flipped >> 63 << 64)


@pytest.mark.parametrize(
    "chosen",
    [
        SimHashConfig(),
        SimHashConfig(tile_size=4, shard_size=16),
        SimHashConfig(radius=5, tile_size=9, shard_size=99),
    ],
)
def test_components_match_brute_force_across_tile_and_shard_sizes(spark, chosen):
    rng = random.Random(0)
    values = [0, -1, 7, 15, -(2**63)]
    for _ in range(25):
        values.append(flip_random_bits(0, 32, rng))
        for _ in range(16):
            values.append(
                flip_random_bits(values[-1], rng.randint(0, chosen.radius + 1), rng)
            )
    with settings(spark, LARGE_SCALE_CONF):
        edge_rows = simhash.build_near_duplicate_edges(
            make_fingerprints_df(spark, values), chosen
        ).collect()
    edges = {frozenset(row) for row in edge_rows}
    actual = find_connected_components(
        values, lambda left, right: {left, right} in edges
    )
    assert actual == find_connected_components(
        values, within_hamming_distance(chosen.radius)
    )


def test_near_duplicate_pairs_share_a_shard_in_large_corpus(spark):
    rng = random.Random(0)
    values = [flip_random_bits(0, 32, rng) for _ in range(500)]
    pairs = [(value, flip_random_bits(value, 3, rng)) for value in values]
    df = make_df(spark, {"one": "bigint", "other": "bigint"}, pairs)
    shards_df = df.select(
        *(
            simhash._assign_shards(df[column], 10**11, SimHashConfig())
            for column in df.columns
        )
    )
    assert all(set(left) & set(right) for left, right in shards_df.collect())


def test_edge_count_is_linear_for_dense_near_duplicate_cluster(spark):
    rng = random.Random(0)
    cluster = {
        flip_random_bits(0x0F0F0F0F0F0F0F0F, rng.randint(1, 2), rng)
        for _ in range(5000)
    }
    assert simhash.build_near_duplicate_edges(
        make_fingerprints_df(spark, cluster)
    ).count() <= 8 * len(cluster)


def make_near_duplicates():
    text = corpus.prose(9, 3000)
    return [
        (50, text),
        (40, text.upper()),
        (60, f"{text} more"),
        (70, corpus.prose(8, 3000)),
    ]


def test_groups_edge_case_rows_and_near_duplicates(spark):
    rows = (
        corpus.make_edge_case_rows()
        + make_near_duplicates()
        + [(99, "the same again")] * 20
    )
    with settings(spark, LARGE_SCALE_CONF):
        df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
        actual = simhash.find_near_duplicate_groups(df).collect()
    assert_same_rows(
        [(a, b & UINT64_MASK, c, d) for a, b, c, d in actual], expected_groups(rows)
    )
    assert {row.doc_id for row in actual if row.component_id == 40} == {40, 50, 60}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    df = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows() + make_near_duplicates())
    )
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [1, 0, 4, 4, 5, -(2**63), 2**63 - 1, 6, 7, 40, 70]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected]
    )


def test_empty_input_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(
        corpus.make_numbered_documents(spark, [])
    ).isEmpty()


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in corpus.read_sample_rows(sample_dir)]
    expected = [(a, f"{b:016x}", c, d) for a, b, c, d in expected_groups(rows)]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
