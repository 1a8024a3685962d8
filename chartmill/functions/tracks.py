"""Business rules for classifying tracks: price tier, release age and market order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum premium price, and maximum age in days for new and recent releases.
PREMIUM_PRICE = 1.29
NEW_RELEASE_DAYS = 30
RECENT_DAYS = 365

# Ordered price tiers, release categories and home markets (which are loaded first).
PRICE_TIERS = ("free", "standard", "premium")
RELEASE_CATEGORIES = ("new_release", "recent", "catalogue")
HOME_MARKETS = ("us", "gb")


def price_tier_sql(price_col: str) -> str:
    """Build SQL that maps a price to its tier. Currency is ignored and null prices are premium."""
    return (
        f"CASE WHEN {price_col} = 0 THEN 'free' "
        f"WHEN {price_col} < {PREMIUM_PRICE}D THEN 'standard' ELSE 'premium' END"
    )


def price_tier(price_col: str) -> Column:
    """Map a price column to its tier."""
    return F.expr(price_tier_sql(price_col))


def release_age_days(
    release_date_col: str = "release_date", as_of_col: str = "extracted_at"
) -> Column:
    """Return signed calendar days from release to `as_of_col`; null unless valid YYYY-MM-DD."""
    date_str = F.substring(release_date_col, 1, 10)
    # A plain cast would also accept "2026" and "2026-1-5" as dates.
    release_date = F.when(
        date_str.rlike(r"^\d{4}-\d\d-\d\d"), date_str.try_cast("date")
    )
    return F.datediff(F.col(as_of_col).cast("date"), release_date)


def release_category(age_days: Column) -> Column:
    """Categorize a release by age. Future releases are new and null ages are catalogue."""
    return (
        F.when(age_days <= NEW_RELEASE_DAYS, "new_release")
        .when(age_days <= RECENT_DAYS, "recent")
        .otherwise("catalogue")
    )


def best_rank() -> Column:
    """Return an aggregate expression for the best 1-based chart rank in a group."""
    return F.min("entry_pos") + 1


def position_block() -> Column:
    """Return a grouping key that buckets entries into blocks of 64 positions."""
    return F.shiftright("entry_pos", 6)


def count_distinct_positions() -> Column:
    """Count distinct entry positions in rows grouped by fetch and `position_block`.

    Positions are aggregated into a bitmap, which shuffles far fewer rows than `count_distinct`.
    """
    return F.bit_count(
        F.bit_or(F.expr("shiftleft(1L, CAST(pmod(entry_pos, 64) AS INT))"))
    )


def extract_feed_market(url_col: str = "feed_url") -> Column:
    """Extract the market from the first path segment of a feed URL."""
    return F.split_part(url_col, F.lit("/"), F.lit(4))


def market_sort_keys(market_col: str = "chart_market") -> list[Column]:
    """Return sort keys that order home markets first, then the rest alphabetically."""
    home_rank = F.array_position(F.lit(list(HOME_MARKETS)), F.col(market_col))
    return [F.when(home_rank > 0, home_rank).asc_nulls_last(), F.col(market_col)]
