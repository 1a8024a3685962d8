"""Entity resolution for artist names across markets, spellings, scripts and joint credits.

1. Split featured artists from each credit. Split a remaining act further only if one of its parts
   also appears in another act, so a band name such as "Salt, Smoke & Rain" stays intact.
2. Match performers that have the same normalized name.
3. Fuzzy-match normalized names that have the same digits, have phonetic keys within a small edit
   distance for their length, and share rare titles. Name similarity alone is not enough, because
   many distinct artists differ by one letter.

Step 3 compares every pair of names that share both a blocking key and a title. Similarity and
evidence are pairwise, so a block cannot be reduced to a single representative name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.names import (
    single_deletion_hashes,
    normalize_name,
    phonetic_key,
)
from chartmill.functions.text import null_if_empty, performers, normalize_whitespace
from chartmill.operators import graph
from chartmill.operators.frames import union_all
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.sources.scratch import written

FEATURING_PATTERN = r"(?i) (?:feat\.?|ft\.?|featuring) "
PERFORMER_SEPARATORS = " & |, "

# Maximum edit distance as a fraction of the longer phonetic key's length.
MAX_EDIT_RATIO = 0.2
# A title shared by n names contributes 1 / (n - 1) to a pair's evidence.
MIN_EVIDENCE = 0.5


def resolve_artists(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Return one row per raw `artist_name` and credited `performer`, with the resolved artist.

    `artist_key` identifies the artist and `canonical_name` is their most frequent spelling.
    `matched_by` is 'same' for that spelling, 'spelling' for step 2 and 'sound_and_title' for step
    3. `is_joint` flags a name that credits multiple performers; `row_count` counts its raw rows.
    """
    names = union_all(
        table.select("artist_name") for table in (raw_tracks, raw_artists)
    )
    credits = names.dropna().groupBy("artist_name").agg(F.count("*").alias("row_count"))
    mentions = written(_extract_performers(credits))

    normalized_names = written(mentions.select(F.col("plain").alias("node")).distinct())
    adjacency = graph.build_adjacency(
        _build_fuzzy_match_edges(normalized_names, mentions, raw_tracks)
    )
    artist_keys = graph.connected_components(normalized_names, adjacency).select(
        F.col("node").alias("plain"), F.col("component").alias("artist_key")
    )
    resolved_mentions = written(salted_join(mentions, artist_keys, ["plain"]))

    canonical_names = (
        resolved_mentions.groupBy("artist_key", "performer", "plain")
        .agg(F.sum("row_count").alias("rows"))
        .groupBy("artist_key")
        .agg(F.min(F.struct(-F.col("rows"), "performer", "plain")).alias("canonical"))
    )
    matched_by = (
        F.when(F.col("performer") == F.col("canonical.performer"), "same")
        .when(F.col("plain") == F.col("canonical.plain"), "spelling")
        .otherwise("sound_and_title")
    )
    return salted_join(resolved_mentions, canonical_names, ["artist_key"]).select(
        "artist_name",
        "performer",
        "artist_key",
        F.col("canonical.performer").alias("canonical_name"),
        matched_by.alias("matched_by"),
        "is_joint",
        "row_count",
    )


def _extract_performers(credits: DataFrame) -> DataFrame:
    """Split each credit into performers, with their normalized names in `plain`."""
    credit = normalize_whitespace(F.col("artist_name"))
    act = F.col("act")
    credited_acts = written(
        credits.withColumn("acts", performers(credit, FEATURING_PATTERN))
        .withColumn("has_guest", F.size("acts") > 1)
        .select("artist_name", "row_count", "has_guest", F.explode("acts").alias("act"))
    )
    candidates = written(
        credited_acts.select("act")
        .distinct()
        .withColumn("pieces", performers(act, PERFORMER_SEPARATORS))
        .withColumn(
            "pieces", F.when(F.size("pieces") > 1, F.col("pieces")).otherwise(F.array())
        )
        .select(
            "act",
            F.posexplode(F.array_prepend("pieces", act)).alias("index", "performer"),
        )
        .withColumns(
            {
                "plain": normalize_name(F.col("performer")),
                "is_piece": F.col("index") > 0,
            }
        )
    )
    normalized_acts = candidates.filter("NOT is_piece").select(
        "act", F.col("plain").alias("plain_act")
    )
    multi_act_names = (
        candidates.join(normalized_acts, "act")
        .groupBy("plain")
        .agg(F.count_distinct("plain_act").alias("acts"))
        .filter(F.col("acts") > 1)
    )
    shared_parts = salted_join(
        candidates.filter("is_piece"), multi_act_names, ["plain"], "left_semi"
    )
    acts_to_split = shared_parts.select("act", F.lit(True).alias("split")).distinct()
    act_performers = candidates.join(acts_to_split, "act", "left").filter(
        "is_piece = (split IS NOT NULL)"
    )
    return (
        salted_join(credited_acts, act_performers, ["act"], spread_by=["artist_name"])
        .withColumn("is_joint", F.col("has_guest") | F.col("is_piece"))
        .select("artist_name", "row_count", "performer", "plain", "is_joint")
        .distinct()
    )


def _build_fuzzy_match_edges(
    names: DataFrame, mentions: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Build edges between normalized names that fuzzy-match as the same artist (step 3)."""
    title = null_if_empty(normalize_whitespace(F.lower("track_name"))).alias("title")
    titles = tracks.select("artist_name", title).dropna().distinct()
    hot_artists = HotKeys(mentions, ["artist_name"], weight="row_count")
    performer_titles = salted_join(
        titles, mentions, ["artist_name"], hot=hot_artists, spread_by=["title"]
    )
    name_titles = written(
        performer_titles.select(F.col("plain").alias("src"), "title").distinct()
    )
    shared_titles = (
        name_titles.groupBy("title")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )

    keyed_titles = salted_join(
        name_titles, _build_blocking_keys(names), ["src"], spread_by=["title"]
    )
    src_candidates = written(
        salted_join(
            keyed_titles, shared_titles, ["title"], hot=HotKeys(name_titles, ["title"])
        )
    )
    dst_candidates = src_candidates.drop("holders").withColumnsRenamed(
        {"src": "dst", "sound": "dst_sound"}
    )
    src_phonetic = F.col("sound")
    dst_phonetic = F.col("dst_sound")
    return (
        salted_join(
            src_candidates, dst_candidates, ["slip", "title"], spread_by=["src"]
        )
        .filter(F.col("src") > F.col("dst"))
        .filter(
            F.levenshtein(src_phonetic, dst_phonetic)
            <= MAX_EDIT_RATIO
            * F.greatest(F.length(src_phonetic), F.length(dst_phonetic))
        )
        .select("src", "dst", "title", "holders")
        .distinct()
        .groupBy("src", "dst")
        .agg(F.sum(1 / (F.col("holders") - 1)).alias("evidence"))
        .filter(F.round("evidence", 9) >= MIN_EVIDENCE)
    )


def _build_blocking_keys(names: DataFrame) -> DataFrame:
    """Return each name (`src`) with its phonetic key (`sound`) and shared blocking keys (`slip`).

    Names with the same digits and phonetic keys one edit apart share a blocking key.
    """
    digits = F.regexp_replace("src", r"\P{N}+", "")
    blocking_keys = written(
        names.select(
            F.col("node").alias("src"), phonetic_key(F.col("node")).alias("sound")
        )
        .select(
            "src",
            "sound",
            F.explode(single_deletion_hashes(F.col("sound"))).alias("slip"),
        )
        .withColumn("slip", F.xxhash64("slip", digits))
    )
    shared_keys = blocking_keys.groupBy("slip").count().filter(F.col("count") > 1)
    return salted_join(blocking_keys, shared_keys, ["slip"], "left_semi")
