"""Predefined queries that run the operators on a data directory with their standard settings.

Each takes `(spark, data_dir)` and returns one row per input row or piece. Where an operator outputs
full text, the query returns a digest instead, for easier auditing and comparison.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm import (
    identifiers,
    language_id,
    line_dedup,
    packing,
    quality_rules,
    simhash,
)
from chartmill.llm.main_text import default_labeller, extract_main_text
from chartmill.llm.mixing import Mixer
from chartmill.llm.sanitising import INFERRED, sanitise
from chartmill.operators.sizes import ensure_min_parallelism
from chartmill.sources.tables import table_path

# Weights at the start, middle and end of training. The schedules are decreasing, increasing and
# constant, with mean weights of 3, 1 and 2.
CURRICULUM = ((4, 3, 2), (0.5, 0.75, 2), (2,))


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, repartitioning if it has too few splits to use all cores."""
    return ensure_min_parallelism(spark.read.parquet(table_path(data_dir, name)))


def detect_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's direct identifiers and the terms they could be inferred from."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    direct_spans = F.filter("spans", lambda span: span["kind"] != INFERRED)
    return sanitise(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in identifiers.KINDS),
        F.sha2(format_spans(direct_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(INFERRED).alias("n_inferred"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id among its near duplicates."""
    groups_df = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after dropping lines found in ten or more documents."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    deduped_df = line_dedup.apply_bitmaps(
        documents, line_dedup.build_keep_bitmaps(documents)
    )
    kept_sha256 = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("row.doc_id", "n_lines", "n_dropped", kept_sha256)


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked `held_out` from training."""
    documents = read_corpus_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language_id.train(documents.filter(~held_out))
    scored_df = language_id.identify_languages(documents, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its first and last training positions."""
    mixer = Mixer(read_corpus_table(spark, data_dir))
    stats_df = mixer.mix_and_count(mixer.schedules_in_turn(CURRICULUM))
    first_position = F.array_min("positions")
    last_position = F.array_max("positions")
    return stats_df.select(
        *("doc_id", "size", "source_size", "target", "taken", "source"),
        first_position.alias("first_position"),
        last_position.alias("last_position"),
        F.array_min("places").alias("first_place"),
        F.array_max("places").alias("last_place"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count metrics and the quality rules it fails."""
    base_rules = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.assess_quality(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of every document piece in the 4,096-token training sequences."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return build_piece_index(packing.pack_documents(documents))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), default_labeller(spark)
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")


def build_piece_index(sequences: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per packed piece, with a checksum of its token ids and any `extra_cols`."""
    return packing.explode_sequence_pieces(sequences).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", *extra_cols),
    )


def get_reference_sql(name: str) -> str:
    """Return a query's equivalent DuckDB statement. Only queries expressible in SQL have one."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
