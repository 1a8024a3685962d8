"""Removes boilerplate by dropping lines that are duplicated across many documents.

Only line hashes and positions are shuffled to find duplicates. They are range-partitioned by hash
and sorted by document and position, so one pass over each hash group finds the line's first
occurrence in every document. The result is a small bitmap per document, to store or apply later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.llm.documents import DOCUMENT_KEY, document_key, build_keyed_rows
from chartmill.llm.expressions import (
    WHITESPACE_CHARS,
    ascii_lower,
    bind,
    lines,
    record,
    stretch,
    text_or_empty,
)
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.sources.scratch import written

# Use a 128-bit hash, because a 64-bit hash would collide on a corpus of 10^11 lines.
LINE_HASH_COLUMNS = ["hash_high", "hash_low"]
LINE_POSITION_KEY = [*DOCUMENT_KEY, "position"]


def line_key(line: Column) -> Column:
    """Return the deduplication key: the line with whitespace trimmed and ASCII letters lowercased."""
    return ascii_lower(F.btrim(line, F.lit(WHITESPACE_CHARS)))


def build_keep_bitmaps(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return each document's key, `n_lines`, `keep` bitmap, and number of input `rows`.

    A line is dropped if its `line_key` is non-empty and occurs in at least `min_documents`
    documents. `keep_first` retains its first occurrence in the corpus, by id and position. The
    bitmap is run-length encoded as the zero-based `start` and `length` of each run of kept lines.

    Null or empty text is one empty line. Rows with the same id and text count as one document.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1.")
    occurrences = written(_explode_lines(documents))
    with_frequency = _with_document_frequency(
        occurrences.dropna(subset=LINE_HASH_COLUMNS).drop("n_lines")
    )
    dropped_lines = with_frequency.filter(F.col("documents") >= min_documents)
    if keep_first:
        dropped_lines = dropped_lines.filter(
            F.struct(*LINE_POSITION_KEY) != F.col("first_place")
        )
    line_counts = occurrences.filter(F.col("n_lines").isNotNull()).select(
        *DOCUMENT_KEY, "n_lines"
    )
    per_document = (
        line_counts.unionByName(
            dropped_lines.select(*LINE_POSITION_KEY), allowMissingColumns=True
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.count("n_lines").alias("rows"),
            F.sort_array(F.collect_set("position")).alias("dropped"),
        )
    )
    keep_runs = _runs_between(F.col("dropped"), F.col("n_lines")).alias("keep")
    return written(per_document.select(*DOCUMENT_KEY, "n_lines", keep_runs, "rows"))


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input `row` as a struct, along with `n_lines`, `n_dropped` and `kept_text`.

    A document with no matching bitmap, e.g. one edited after they were built, keeps all its lines.
    """
    bitmaps_with_drops = bitmaps.filter(
        ~F.get("keep", 0)["length"].eqNullSafe(F.col("n_lines"))
    )
    joined = salted_join(
        build_keyed_rows(documents),
        bitmaps_with_drops.select(*DOCUMENT_KEY, "keep"),
        DOCUMENT_KEY,
        "left",
        hot=HotKeys(bitmaps, DOCUMENT_KEY, weight="rows"),
    )

    def filter_lines(all_lines: Column) -> Column:
        runs = F.transform(
            "keep", lambda run: stretch(all_lines, run["start"], run["length"])
        )
        return bind(
            F.coalesce(F.flatten(runs), all_lines),
            lambda kept_lines: record(
                n_lines=F.size(all_lines).cast("long"),
                n_dropped=(F.size(all_lines) - F.size(kept_lines)).cast("long"),
                kept_text=F.array_join(kept_lines, "\n"),
            ),
        )

    result = bind(lines(text_or_empty("row.text")), filter_lines)
    return joined.select("row", result.alias("outcome")).select("row", "outcome.*")


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Filter `text` to the lines kept by `build_keep_bitmaps`, preserving all rows and columns.

    Text that is null or has all its lines dropped becomes an empty string.
    """
    filtered = apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_documents, keep_first)
    )
    rows = filtered.select(
        F.col("row").withField("text", F.col("kept_text")).alias("row")
    )
    return rows.select("row.*")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per line, with a null hash if blank. Only first lines have `n_lines` set."""

    def hash_line_key(key: Column) -> Column:
        line_hash = record(
            hash_high=F.xxhash64(key), hash_low=F.xxhash64(F.lit(1), key)
        )
        return F.when(key != "", line_hash)

    hashes = F.transform(
        lines(text_or_empty()), lambda line: bind(line_key(line), hash_line_key)
    )
    return (
        documents.select(*document_key(), hashes.alias("hashes"))
        .withColumn("n_lines", F.size("hashes"))
        .select(
            *DOCUMENT_KEY,
            "n_lines",
            F.posexplode_outer("hashes").alias("position", "hash")
        )
        .withColumn("n_lines", F.when(F.col("position") == 0, F.col("n_lines")))
        .select("hash.*", *LINE_POSITION_KEY, "n_lines")
    )


def _with_document_frequency(occurrences: DataFrame) -> DataFrame:
    """Add each line's document frequency (`documents`) and first occurrence (`first_place`).

    Lines too frequent for one task are salted by document key, so a document never spans salts.
    Totals for these few hot lines are aggregated separately and override the per-salt values.
    """
    hot_keys = HotKeys(occurrences, LINE_HASH_COLUMNS)
    num_salts = hot_keys.pieces(LINE_HASH_COLUMNS)
    partition_cols = [*LINE_HASH_COLUMNS, "slice"]
    ordered_window = Window.partitionBy(*partition_cols).orderBy(*LINE_POSITION_KEY)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_key = F.struct(*DOCUMENT_KEY)
    with_frequency = (
        occurrences.withColumn("slice", F.pmod(F.hash(*DOCUMENT_KEY), num_salts))
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, *LINE_POSITION_KEY)
        .withColumn(
            "is_first", ~F.lag(doc_key).over(ordered_window).eqNullSafe(doc_key)
        )
        .withColumns(
            {
                "documents": F.count_if("is_first").over(full_window),
                "first_place": F.first(F.struct(*LINE_POSITION_KEY)).over(full_window),
            }
        )
    )
    if not hot_keys.salts():
        return with_frequency
    hot_totals = (
        occurrences.filter(num_salts > 1)
        .groupBy(*LINE_HASH_COLUMNS)
        .agg(
            F.count_distinct(*DOCUMENT_KEY).alias("all_documents"),
            F.min(F.struct(*LINE_POSITION_KEY)).alias("very_first_place"),
        )
    )
    # There are at most two hot lines per shuffle partition, which bounds the broadcast size.
    return with_frequency.join(
        F.broadcast(hot_totals), LINE_HASH_COLUMNS, "left"
    ).withColumns(
        {
            "documents": F.coalesce("all_documents", "documents"),
            "first_place": F.coalesce("very_first_place", "first_place"),
        }
    )


def _runs_between(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the non-empty line ranges before, between and after the sorted `dropped_positions`."""
    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: record(
            start=prev_pos + 1, length=next_pos - prev_pos - 1
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
