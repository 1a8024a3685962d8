"""Mixes sources according to target weights that vary over the course of training.

Training progress runs from position 0 to 1. A source's `schedule` gives its weight at evenly spaced
positions, linearly interpolated in between. The schedule's integral determines how many words the
source contributes, and its cumulative integral determines when. A source's documents repeat each
epoch in a seeded random order, and each is positioned by inverting the cumulative integral.

Planning shuffles only ids and sizes. Sources stay in a DataFrame, so there can be millions of them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    build_keyed_rows,
    deduplicate_by_key,
)
from chartmill.llm.expressions import WORD_PATTERN, text_or_empty
from chartmill.operators.ordering import add_row_numbers_presorted, add_row_numbers
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.sources.scratch import written


@dataclass(frozen=True)
class Budget:
    """Size limits for a mix: `share` times the corpus word count, up to `max_epochs` per source.

    `seed` sets the document order within each source, and thus what a partial epoch samples.
    """

    share: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "share must not be negative, and max_epochs must be at least 1."
            )


class Mixer:
    """Computes document sizes once and reuses them to plan any number of mixes.

    Requires `doc_id`, `text` and `source` columns. Sizes are word counts, with 0 for null text.
    A null source is treated as a source of its own. Duplicate rows count as separate documents.
    """

    def __init__(self, documents: DataFrame):
        self._documents = documents
        self._sizes = written(
            documents.select(
                "doc_id",
                *document_key(),
                _source_key("source"),
                _word_count().alias("size"),
                # Only distinguishes exact duplicates, so results do not depend on partitioning.
                F.monotonically_increasing_id().alias("serial"),
            )
        )
        self._sources = written(
            self._sizes.groupBy("source_key").agg(
                F.sum("size").alias("source_size"), F.count("*").alias("rows")
            )
        )
        self._large_sources = HotKeys(self._sources, ["source_key"], weight="rows")

    def schedules_in_turn(self, schedules: Sequence[Sequence[float]]) -> DataFrame:
        """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
        sources_df = self._sources.select(F.col("source_key")[0].alias("source"))
        numbered_df = add_row_numbers(
            sources_df, [], [F.col("source").asc_nulls_last()]
        )
        choices = F.array(
            *(F.lit([float(weight) for weight in weights]) for weights in schedules)
        )
        schedule_index = ((F.col("place") - 1) % len(schedules)).cast("int")
        return numbered_df.select("source", choices[schedule_index].alias("schedule"))

    def plan(self, schedules: DataFrame, budget: Budget = Budget()) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        Columns are `doc_id`, `source`, `size`, `source_size`, `target`, `taken` and `positions`.
        `positions` has one entry per occurrence in the mix, and is empty for empty text.

        `schedules` has one (`source`, `schedule`) row per source; missing sources get weight 0.
        A source's shortfall is redistributed to the others by weight. A document is sampled whole
        if its midpoint falls within the source's `target`, so the target is met to within half a
        document.
        """
        plan_df = self._planned(schedules, budget)
        source = F.col("source_key")[0].alias("source")
        taken = (F.col("size") * F.size("positions")).alias("taken")
        return plan_df.select(
            "doc_id", source, "size", "source_size", "target", taken, "positions"
        )

    def mix(
        self,
        schedules: DataFrame,
        budget: Budget = Budget(),
        position: str | None = None,
    ) -> DataFrame:
        """Return one full document row per sampled occurrence, range-sorted by position.

        If set, `position` names an output column for the position, replacing any existing one.
        Rows with the same id, text and source are all represented by the one with the lowest hash.
        """
        sorted_df = self._in_training_order(self._planned(schedules, budget))
        if position:
            sorted_df = sorted_df.withColumn(
                "row", F.col("row").withField(position, F.col("at"))
            )
        return sorted_df.select("row.*")

    def mix_and_count(
        self, schedules: DataFrame, budget: Budget = Budget()
    ) -> DataFrame:
        """Build the sorted mix and report each input row's contribution to it.

        Returns the columns of `plan`, with `taken` computed from the mixed text, plus `places`:
        the 1-based row numbers of the document's occurrences in training order.
        """
        plan_df = written(self._planned(schedules, budget))
        mixed_df = self._in_training_order(plan_df).select("serial", "at", "row.text")
        samples_df = add_row_numbers_presorted(
            mixed_df.select("serial", "at", _word_count().alias("words")), []
        )
        stats_df = samples_df.groupBy("serial").agg(
            F.sum("words").alias("taken"),
            F.sort_array(F.collect_list("at")).alias("positions"),
            F.sort_array(F.collect_list("place")).alias("places"),
        )
        docs_df = plan_df.drop("positions").withColumn("source", F.col("source_key")[0])
        return docs_df.join(stats_df, "serial", "left").select(
            *("doc_id", "source", "size", "source_size", "target"),
            F.coalesce("taken", F.lit(0)).alias("taken"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("positions", "places")
            ),
        )

    def _in_training_order(self, plan_df: DataFrame) -> DataFrame:
        """Join each planned sample to its document (`row`) and range-sort by position (`at`)."""
        keys = [*DOCUMENT_KEY, "source_key"]
        samples_df = plan_df.select(*keys, "serial", F.explode("positions").alias("at"))
        docs_df = build_keyed_rows(self._documents).select(
            "*", _source_key("row.source")
        )
        hot_keys = HotKeys(self._sizes, keys)
        joined_df = salted_join(
            samples_df,
            deduplicate_by_key(docs_df, keys),
            keys,
            "inner",
            hot_keys,
            ["at"],
        )
        return joined_df.repartitionByRange("at", *keys).sortWithinPartitions(
            "at", *keys
        )

    def _planned(self, schedules: DataFrame, budget: Budget) -> DataFrame:
        sources_df = _with_targets(_with_demand(self._sources, schedules), budget)
        offsets_df = self._lined_up(sources_df, budget.seed)
        first_midpoint = F.col("start") + F.col("size") / 2
        epochs = F.sequence(F.lit(0), F.lit(budget.max_epochs - 1))
        midpoints = F.transform(
            epochs, lambda epoch: epoch * F.col("source_size") + first_midpoint
        )
        sampled = F.filter(
            midpoints, lambda mid: (F.col("size") > 0) & (mid < F.col("target"))
        )
        positions = F.transform(
            sampled, lambda mid: _schedule_position(mid / F.col("target"))
        )
        return offsets_df.withColumn("positions", positions)

    def _lined_up(self, sources_df: DataFrame, seed: int) -> DataFrame:
        """Join each row to its source's columns and add `start`, its word offset in that source.

        Large sources are split into range buckets of the random sort key. Running sums are computed
        within each bucket, so only the bucket totals go through a single task.
        """
        bucket_keys = ["source_key", "stretch"]
        sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOCUMENT_KEY), 32)
        n_buckets = self._large_sources.pieces(["source_key"])
        bucketed_df = self._sizes.withColumns(
            {"draw": sort_key, "stretch": F.shiftright(sort_key * n_buckets, 32)}
        )
        totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
        offsets_df = totals_df.select(
            *bucket_keys,
            _preceding_word_count(["source_key"], ["stretch"]).alias("base"),
        )
        joined_df = bucketed_df.join(
            offsets_df.join(sources_df, "source_key"), bucket_keys
        )
        offset_in_bucket = _preceding_word_count(
            bucket_keys, ["draw", *DOCUMENT_KEY, "serial"]
        )
        return joined_df.withColumn("start", F.col("base") + offset_in_bucket)


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def _source_key(source_col: str) -> Column:
    """Wrap the source in an array to make a null-safe join key."""
    return F.array(F.col(source_col).cast("string")).alias("source_key")


def _preceding_word_count(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("size").over(window), F.lit(0))


def _with_demand(sources_df: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add each source's `knots`, the cumulative integral at each knot (`demand`), and `weight`."""
    schedule = F.col("schedule").cast("array<double>")
    weights_valid = F.forall(
        schedule, lambda weight: (weight >= 0) & (weight < math.inf)
    )
    error = F.raise_error(
        "Each source needs one schedule, of finite weights from 0 up."
    )
    validated = F.when(
        (F.col("count") == 1) & (F.size(schedule) > 0) & weights_valid, schedule
    )
    valid_df = (
        schedules.groupBy(_source_key("source"))
        .agg(F.count("*").alias("count"), F.max("schedule").alias("schedule"))
        .select("source_key", validated.otherwise(error).alias("schedule"))
    )
    knots = F.col("knots")
    constant = F.array_repeat(F.coalesce(F.get(schedule, 0), F.lit(0.0)), 2)

    def integrate_to_knot(weight: Column, index: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice(knots, 1, index + 1), F.lit(0.0), lambda acc, w: acc + w
        )
        return (prefix_sum - (knots[0] + weight) / 2) / (F.size(knots) - 1)

    return written(
        sources_df.join(valid_df, "source_key", "left")
        .withColumn("knots", F.when(F.size(schedule) > 1, schedule).otherwise(constant))
        .withColumn("demand", F.transform(knots, integrate_to_knot))
        .select("source_key", "source_size", "knots", "demand")
        .withColumn("weight", F.element_at("demand", -1))
    )


def _with_targets(sources_df: DataFrame, budget: Budget) -> DataFrame:
    """Add each source's `target`: its weight times a shared rate, capped at its capacity.

    Each iteration raises the rate to redistribute the shortfall of exhausted sources. This is
    Newton's method on a piecewise linear function, and converges exactly in a few iterations.
    """
    capacity = (F.col("source_size") * budget.max_epochs).cast("double")
    rate = 0.0
    while True:
        is_exhausted = F.col("weight") * rate >= capacity
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_exhausted, capacity).otherwise(0.0)),
            # Decimal sums are order-independent, which makes reruns exactly reproducible.
            F.sum(F.when(~is_exhausted, F.col("weight").cast("decimal(38, 20)"))),
        ).first()
        next_rate = (
            (total_words * budget.share - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * rate, capacity)
            )
        rate = next_rate


def _schedule_position(fraction: Column) -> Column:
    """Return the position where a schedule's cumulative integral is `fraction` of its total."""
    knots, demand = F.col("knots"), F.col("demand")
    n_segments = F.size(knots) - 1
    target = fraction * F.col("weight")
    segment = F.size(
        F.filter(F.slice(demand, 2, n_segments - 1), lambda value: value < target)
    )
    area = (target - demand[segment]) * n_segments
    left = knots[segment]
    right = knots[segment + 1]
    # Solve left * t + (right - left) * t^2 / 2 = area, in a form that is valid when right = left.
    sqrt_discriminant = F.sqrt(
        F.greatest(left * left + 2 * (right - left) * area, F.lit(0.0))
    )
    return (segment + 2 * area / (left + sqrt_discriminant)) / n_segments
