"""Near-duplicate detection using SimHash (Charikar, 2002), with exact tiled comparison.

A tile is an array of distinct fingerprints with the same popcount. NumPy computes all Hamming
distances between two tiles with a vectorized XOR and bit count. Tiles whose popcounts differ by
more than the radius cannot contain a match and are never paired.

That pruning alone would still be quadratic, so tiles are built within shards of bounded size.
Matching fingerprints differ in at most `radius` bit blocks (Manku, Jain and Das Sarma, 2007). Each
fingerprint is assigned to one shard per block combination, so every matching pair shares a shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartmill.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    build_keyed_rows,
    deduplicate_by_key,
)
from chartmill.llm.expressions import text_or_empty
from chartmill.operators import graph
from chartmill.operators.skew import salted_join
from chartmill.sources.scratch import written

BITS = 64
SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 2**15
MAX_EXTRA_BLOCKS = 3


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle (`shingle_words`) and maximum Hamming distance (`radius`).

    `tile_size` and `shard_size` are the target numbers of fingerprints per tile and per shard.
    They affect memory use and speed, but never the result.
    """

    shingle_words: int = 3
    radius: int = 3
    tile_size: int = 1024
    shard_size: int = 8192

    def __post_init__(self):
        if min(self.shingle_words, self.tile_size, self.shard_size) < 1:
            raise ValueError("Shingles, tiles and shards need a size of at least 1.")
        if not 0 <= self.radius < BITS // 4:
            raise ValueError(f"The radius must be between 0 and {BITS // 4 - 1}.")


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a signed long), `component_id` and `component_size`.

    Groups are the connected components of the near-duplicate graph. A component's id is its lowest
    `doc_id`, or null if all are null. Texts that are null or have no words get fingerprint 0 and are
    matched like any other. Duplicate rows are all returned and all count towards the size.
    """
    members = _assign_components(documents, config)
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    labelled = salted_join(members, components, ["root"], spread_by=DOCUMENT_KEY)
    return labelled.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each component, with all its columns.

    Ties are broken by content hashes, so the result is deterministic.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), *DOCUMENT_KEY)
    representatives = (
        _assign_components(documents, config)
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
    )
    keys_to_keep = representatives.select(
        *(F.col("first")[name].alias(name) for name in DOCUMENT_KEY)
    )
    deduplicated = deduplicate_by_key(build_keyed_rows(documents), DOCUMENT_KEY)
    return deduplicated.join(keys_to_keep, DOCUMENT_KEY, "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    is treated as a single shingle. The result is signed to match Spark's long type.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.array(
        [xxh64_intdigest(s, SHINGLE_SEED) for s in map(b" ".join, shingles)], ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(">i8")[0])


def build_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Build edges (`src`, `dst`) with the same connected components as the near-duplicate graph.

    Fingerprints are deduplicated before comparison, and the matches in each batch of tile pairs are
    reduced to star graphs, so the edge count grows linearly with the size of a cluster.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            star_edges = [
                _find_edges_between_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), config.radius
                )
                for left, right in zip(*batch.columns)
            ]
            if star_edges:
                src, dst = graph.find_local_components(
                    *map(np.concatenate, zip(*star_edges))
                )
                yield pa.record_batch({"src": src, "dst": dst})

    distinct_fingerprints = written(fingerprints.select("fingerprint").distinct())
    tile_pairs = _build_tile_pairs(
        _build_tiles(distinct_fingerprints, config), config.radius
    )
    return tile_pairs.mapInArrow(compare_tiles, "src long, dst long")


def _assign_components(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's id, key and `fingerprint`, with the `root` fingerprint of its component."""

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (
            fingerprint(text.as_py(), config.shingle_words) for text in texts
        )
        return pa.array(fingerprints, pa.int64())

    fingerprint_col = compute_fingerprints(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    fingerprinted = written(
        documents.select("doc_id", *document_key(), fingerprint_col)
    )
    roots = graph.find_component_roots(
        graph.build_adjacency(build_near_duplicate_edges(fingerprinted, config))
    )
    roots = roots.withColumnRenamed("node", "fingerprint")
    with_roots = salted_join(
        fingerprinted, roots, ["fingerprint"], "left", spread_by=DOCUMENT_KEY
    )
    return written(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def _build_tiles(distinct_fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Build tiles by `shard` and popcount (`ones`), splitting oversized groups by a salt (`piece`)."""
    sharded = distinct_fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(
            _assign_shards(F.col("fingerprint"), distinct_fingerprints.count(), config)
        ).alias("shard"),
    )
    group_keys = ["shard", "ones"]
    num_tiles = F.ceil(F.count("*") / config.tile_size).alias("pieces")
    oversized_groups = written(
        sharded.groupBy(*group_keys).agg(num_tiles).filter(F.col("pieces") > 1)
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("pieces", F.lit(1))).alias(
        "piece"
    )
    with_tile_counts = salted_join(
        sharded, oversized_groups, group_keys, "left", spread_by=["fingerprint"]
    )
    return written(
        with_tile_counts.groupBy(*group_keys, salt).agg(
            F.collect_list("fingerprint").alias("tile")
        )
    )


def _assign_shards(
    fingerprint_col: Column, num_fingerprints: int, config: SimHashConfig
) -> Column:
    """Return a fingerprint's shard ids. Any two fingerprints within the radius share a shard."""
    shards_per_mask = math.ceil(num_fingerprints / config.shard_size)
    if shards_per_mask <= 1:
        return F.array(F.lit(0).cast("long"))
    # Use the fewest matching blocks that provide enough bits to address this many shards.
    for num_matching_blocks in range(1, MAX_EXTRA_BLOCKS + 1):
        num_blocks = config.radius + num_matching_blocks
        if 2 ** (BITS // num_blocks * num_matching_blocks) >= shards_per_mask:
            break
    shards = []
    for mask_index, block_ids in enumerate(
        combinations(range(num_blocks), num_matching_blocks)
    ):
        mask = (
            np.packbits(np.isin(np.arange(BITS) % num_blocks, block_ids))
            .view(">i8")
            .item()
        )
        bucket = F.pmod(
            F.xxhash64(fingerprint_col.bitwiseAND(mask)), F.lit(shards_per_mask)
        )
        shards.append(bucket + mask_index * shards_per_mask)
    return F.array(*shards)


def _build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return each unordered pair of tiles in a shard whose popcounts differ by at most `radius`.

    Pairs are generated from the tile keys and then joined to the tile data, so a skewed shard's
    pairs are distributed across as many tasks as it has tiles.
    """
    left_keys = ["shard", "ones", "piece"]
    right_keys = ["shard", "other_ones", "other_piece"]
    candidate_popcounts = F.explode(F.sequence("ones", F.col("ones") + radius)).alias(
        "other_ones"
    )
    key_pairs = (
        tiles.select(*left_keys, candidate_popcounts)
        .join(tiles.select(*left_keys).toDF(*right_keys), ["shard", "other_ones"])
        .filter(
            (F.col("ones") < F.col("other_ones"))
            | (F.col("piece") <= F.col("other_piece"))
        )
    )
    # Tiles are few but costly to compare; a broadcast join would leave the work to a few scan tasks.
    tile_data = tiles.select(*left_keys, "tile").hint("shuffle_hash")
    pairs = key_pairs.join(tile_data, left_keys).join(
        tile_data.toDF(*right_keys, "other_tile"), right_keys
    )
    return pairs.select("tile", "other_tile")


def _find_edges_between_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the matches between two tiles and reduce them to edges from each node to its root."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    left_indices, right_indices = np.nonzero(distances <= radius)
    nodes, roots = graph.find_local_components(left[left_indices], right[right_indices])
    return nodes[nodes != roots], roots[nodes != roots]
