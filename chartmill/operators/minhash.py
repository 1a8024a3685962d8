"""Set similarity search with MinHash LSH (Broder, 1997). Sets are rows of `owner` and `item`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.ordering import add_row_numbers
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.sources.scratch import written

# A pair with Jaccard similarity s shares a bucket with probability 1 - (1 - s^4)^64, which is over
# 98% at s = 0.5 and under one in a million at s = 0.01.
BANDS = 64
HASHES_PER_BAND = 4

# Larger buckets fall back to prefix filtering instead of generating all pairs.
MAX_BUCKET_SIZE = 64


def compute_lsh_buckets(sets: DataFrame, bands: int, hashes_per_band: int) -> DataFrame:
    """Return one LSH `bucket` per `owner` and band. More similar sets collide more often."""
    min_hashes = (
        F.min(F.xxhash64("hash", "band", F.lit(seed)))
        for seed in range(hashes_per_band)
    )
    return (
        sets.select("owner", F.xxhash64("item").alias("hash"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(bands))))
        .groupBy("owner", "band")
        .agg(F.xxhash64("band", *min_hashes).alias("bucket"))
        .drop("band")
    )


def find_similar_sets(
    sets: DataFrame, threshold: float, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return similar owner pairs (`low` < `high`) with their exact `shared` count and `jaccard`.

    Only sets that share a bucket are compared, so a few pairs near the threshold may be missed,
    and recall drops for thresholds below 0.5. Identical sets are deduplicated and compared once,
    through a single representative owner.
    """
    sets = written(sets.select("owner", "item").distinct())
    owners = written(_assign_representatives(sets))
    representatives = owners.filter(F.col("owner") == F.col("stand_in")).select(
        "owner", "size"
    )
    buckets = written(
        compute_lsh_buckets(sets, BANDS, HASHES_PER_BAND).join(representatives, "owner")
    )
    buckets = _split_oversized_buckets(buckets, sets, threshold, max_bucket)
    candidates = written(_find_candidate_pairs(buckets, threshold))
    similar_pairs = _compared(candidates, sets).filter(F.col("jaccard") >= threshold)

    self_pairs = representatives.select(
        F.col("owner").alias("one"),
        F.col("owner").alias("two"),
        F.col("size").alias("shared"),
        F.lit(1.0).alias("jaccard"),
    )
    return _expand_representative_pairs(similar_pairs.unionByName(self_pairs), owners)


def _assign_representatives(sets: DataFrame) -> DataFrame:
    """Return each owner's set `size` and `stand_in`, the lowest owner with its 128-bit digest."""
    digest_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
        for half in ("left", "right")
    ]
    digests = written(
        sets.groupBy("owner").agg(F.count("*").alias("size"), *digest_halves)
    )
    digest_cols = ["size", "left", "right"]
    representatives = digests.groupBy(*digest_cols).agg(
        F.min("owner").alias("stand_in")
    )
    return salted_join(digests, representatives, digest_cols).select(
        "owner", "size", "stand_in"
    )


def _split_oversized_buckets(
    buckets: DataFrame, sets: DataFrame, threshold: float, max_bucket: int
) -> DataFrame:
    """Replace oversized buckets, caused by frequent items, without losing any similar pair."""
    oversized_buckets = written(
        buckets.groupBy("bucket").count().filter(F.col("count") > max_bucket)
    )
    if oversized_buckets.isEmpty():
        return buckets
    hot_keys = HotKeys(oversized_buckets, ["bucket"], weight="count")
    small_buckets = salted_join(
        buckets, oversized_buckets, ["bucket"], "left_anti", hot_keys
    )
    affected_owners = (
        salted_join(buckets, oversized_buckets, ["bucket"], "left_semi", hot_keys)
        .drop("bucket")
        .distinct()
    )
    affected_sets = written(
        salted_join(sets, affected_owners, ["owner"], spread_by=["item"])
    )
    return written(
        small_buckets.unionByName(
            _build_prefix_filter_buckets(affected_sets, threshold)
        )
    )


def _build_prefix_filter_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Bucket each set by its rarest items (prefix filtering; Bayardo, Ma and Srikant, 2007).

    Similar sets share at least `threshold * size` items, so with items sorted by frequency, their
    rarest shared item falls in both prefixes. Frequent items sort last and produce no bucket.
    """
    item_counts = written(sets.groupBy("item").agg(F.count("*").alias("owners")))
    hot_keys = HotKeys(item_counts, ["item"], weight="owners")
    sets_with_counts = salted_join(
        sets, item_counts, ["item"], hot=hot_keys, spread_by=["owner"]
    )
    in_prefix = (F.col("size") - F.col("place") + 1) / F.col("size") >= threshold
    return (
        add_row_numbers(sets_with_counts, ["owner"], ["owners", "item"])
        .filter(in_prefix & (F.col("owners") > 1))
        .select("owner", "size", F.xxhash64("item").alias("bucket"))
    )


def _find_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that share a bucket and whose size ratio meets the threshold."""
    left = buckets.withColumnsRenamed({"owner": "one", "size": "one_size"})
    right = buckets.withColumnsRenamed({"owner": "two", "size": "two_size"})
    bucket_sizes = buckets.groupBy("bucket").count()
    hot_keys = HotKeys(bucket_sizes, ["bucket"], weight=F.pow("count", 2))
    return (
        salted_join(left, right, ["bucket"], hot=hot_keys, spread_by=["one"])
        .filter(F.col("one") < F.col("two"))
        .filter(
            F.least("one_size", "two_size") / F.greatest("one_size", "two_size")
            >= threshold
        )
        .drop("bucket")
        .distinct()
    )


def _compared(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity with item-level joins, so no set has to fit in one task."""
    hot_keys = HotKeys(candidates, ["one"], weight="one_size")
    left_items = sets.withColumnRenamed("owner", "one")
    shared_count = F.count("*")
    return (
        salted_join(left_items, candidates, ["one"], hot=hot_keys, spread_by=["item"])
        .join(sets.withColumnRenamed("owner", "two"), ["two", "item"], "left_semi")
        .groupBy("one", "two", "one_size", "two_size")
        .agg(
            shared_count.alias("shared"),
            (
                shared_count / (F.col("one_size") + F.col("two_size") - shared_count)
            ).alias("jaccard"),
        )
        .drop("one_size", "two_size")
    )


def _expand_representative_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all pairs of the owners they represent."""
    owner_counts = owners.groupBy("stand_in").count()
    hot_keys = HotKeys(owner_counts, ["stand_in"], weight=F.pow("count", 2))
    for side in ("one", "two"):
        members = owners.select(
            F.col("stand_in").alias(side), F.col("owner").alias(f"{side}_owner")
        )
        pairs = salted_join(
            members, pairs, [side], hot=hot_keys, spread_by=[f"{side}_owner"]
        )
    is_canonical_pair = (F.col("one") != F.col("two")) | (
        F.col("one_owner") < F.col("two_owner")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least("one_owner", "two_owner").alias("low"),
        F.greatest("one_owner", "two_owner").alias("high"),
        "shared",
        "jaccard",
    )
