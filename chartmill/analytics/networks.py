"""Graph analytics on raw tracks: performer collaborations and track id entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.text import null_if_empty, performers
from chartmill.operators import graph
from chartmill.operators.sizes import get_shuffle_partitions
from chartmill.operators.skew import salted_join
from chartmill.sources.scratch import written

PERFORMERS_PER_BLOCK = 200


def split_credits(tracks: DataFrame) -> DataFrame:
    """Split each distinct credit into `performers`, materialized to avoid parsing it again."""
    credits = tracks.select("artist_name").dropna().distinct()
    return written(credits.select(performers(F.col("artist_name")).alias("performers")))


def build_credit_edges(credits: DataFrame) -> DataFrame:
    """Build distinct bidirectional edges between the performers in each `split_credits` row."""
    return written(build_performer_pairs(credits).distinct())


def build_performer_pairs(credits: DataFrame) -> DataFrame:
    """Generate ordered performer pairs per credit, pairing large credits in blocks across tasks."""
    block_size = PERFORMERS_PER_BLOCK
    is_large = F.size("performers") > block_size
    num_partitions = get_shuffle_partitions(credits.sparkSession)
    block_starts = F.explode(
        F.sequence(F.lit(1), F.size("performers"), F.lit(block_size))
    )
    block_pairs = (
        credits.filter(is_large)
        .withColumn("one", block_starts)
        .repartition(num_partitions, "one", "performers")
        .withColumn("other", block_starts)
        .select(
            *(
                F.slice("performers", F.col(start), block_size)
                for start in ("one", "other")
            )
        )
    )
    blocks = (
        credits.filter(~is_large).select("performers", "performers").union(block_pairs)
    )
    exploded = blocks.toDF("ones", "others").select(
        F.explode("ones").alias("src"), "others"
    )
    return exploded.select("src", F.explode("others").alias("dst")).filter(
        F.col("src") != F.col("dst")
    )


def find_performer_components(tracks: DataFrame) -> DataFrame:
    """Return each performer's connected component and degree in the joint-credit graph."""
    credits = split_credits(tracks)
    edges = build_credit_edges(credits)
    nodes = credits.select(F.explode("performers").alias("node")).distinct()
    components = graph.connected_components(nodes, edges)
    return components.join(graph.compute_degrees(edges), "node", "left").select(
        F.col("node").alias("performer"),
        "component",
        "component_size",
        F.coalesce("degree", F.lit(0)).alias("partners"),
    )


def compute_performer_pagerank(tracks: DataFrame) -> DataFrame:
    """Compute the PageRank of each performer who has a joint credit."""
    scores = graph.pagerank(build_credit_edges(split_credits(tracks)))
    return scores.withColumnsRenamed({"node": "performer", "degree": "partners"})


def compute_distances_from_hub(tracks: DataFrame) -> DataFrame:
    """Compute hop distances from the highest-degree performer to every reachable performer."""
    edges = build_credit_edges(split_credits(tracks))
    hub = graph.compute_degrees(edges).orderBy(F.desc("degree"), "node").limit(1)
    return graph.compute_hop_distances(edges, hub).withColumnRenamed(
        "node", "performer"
    )


def cluster_track_ids(tracks: DataFrame) -> DataFrame:
    """Cluster track ids into songs, matching ids that ever share a normalized title and artist.

    Ids with the same match key are linked only to their minimum id rather than pairwise.
    """
    match_key = ["track_name", "artist_name"]
    normalized_columns = (
        null_if_empty(F.lower(F.trim(name))).alias(name) for name in match_key
    )
    valid_tracks = tracks.filter(F.col("track_id").isNotNull())
    keyed_ids = written(
        valid_tracks.select(F.col("track_id").alias("src"), *normalized_columns)
        .dropna()
        .distinct()
    )
    min_ids = keyed_ids.groupBy(*match_key).agg(F.min("src").alias("dst"))
    edges = graph.build_adjacency(salted_join(keyed_ids, min_ids, match_key))
    nodes = valid_tracks.select(F.col("track_id").alias("node")).distinct()
    return graph.connected_components(nodes, edges).toDF(
        "track_id", "song_id", "cluster_size"
    )
