"""Artist popularity and chart co-occurrence metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.analytics.charts import count_entries
from chartmill.functions.text import null_if_empty
from chartmill.functions.tracks import best_rank
from chartmill.operators.cooccurrence import find_top_partners
from chartmill.operators.ordering import top_per_group
from chartmill.operators.skew import salted_join
from chartmill.plans.staging import clean_artists
from chartmill.schemas import ARTIST_KEY, CHART_WEEK_KEY
from chartmill.sources.scratch import written

CO_CHARTING_MAX_RANK = 5
FIRST_PLACE_POINTS = 1_000
MAX_GENRE_TAGS = 3
TAG_SEPARATOR = " | "


def popularity(entries: DataFrame) -> DataFrame:
    """Compute each artist's popularity score and most frequent genres per market.

    An artist's best rank on a chart earns `points` each week: `FIRST_PLACE_POINTS` divided by the
    rank and rounded up, so that every position counts. `popularity` log-scales the points to a
    range of 0 to 100, where the market's top artist scores 100.
    """
    cleaned_entries = clean_artists(entries)
    artist_stats = written(
        cleaned_entries.groupBy(*ARTIST_KEY, *CHART_WEEK_KEY)
        .agg(best_rank().alias("chart_rank"))
        .groupBy(*ARTIST_KEY)
        .agg(
            F.count("*").alias("chart_weeks"),
            F.min("chart_rank").alias("best_rank"),
            F.sum(F.ceil(FIRST_PLACE_POINTS / F.col("chart_rank"))).alias("points"),
        )
    )
    max_points = written(
        artist_stats.groupBy("chart_market").agg(F.max("points").alias("most_points"))
    )
    score = F.round(100 * F.log1p("points") / F.log1p("most_points")).cast("int")
    return (
        salted_join(artist_stats, max_points, ["chart_market"])
        .select(*artist_stats.columns, score.alias("popularity"))
        .join(_aggregate_genre_tags(cleaned_entries), list(ARTIST_KEY), "left")
    )


def find_co_charting_artists(
    entries: DataFrame, k: int = CO_CHARTING_MAX_RANK
) -> DataFrame:
    """Return each artist's top `k` co-occurring artists, ranked by shared chart weeks."""
    memberships = entries.select(
        F.struct(*CHART_WEEK_KEY).alias("group"),
        null_if_empty(F.trim("artist_name")).alias("member"),
    )
    return find_top_partners(memberships.dropna(subset="member"), k).select(
        F.col("member").alias("artist_name"),
        "place",
        F.col("partner").alias("other_artist"),
        F.col("shared").alias("shared_weeks"),
        (F.col("shared") / F.col("groups")).alias("share"),
    )


def _aggregate_genre_tags(entries: DataFrame) -> DataFrame:
    counts = count_entries(entries.filter(F.col("genre") != ""), [*ARTIST_KEY, "genre"])
    top_genres = top_per_group(
        counts, ARTIST_KEY, [F.desc("entries"), "genre"], MAX_GENRE_TAGS
    )
    sorted_genres = F.sort_array(F.collect_list(F.struct("place", "genre")))["genre"]
    return top_genres.groupBy(*ARTIST_KEY).agg(
        F.array_join(sorted_genres, TAG_SEPARATOR).alias("genre_tags")
    )
