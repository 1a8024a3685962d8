"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its
result is written as Parquet to shared storage, so completed stages survive executor loss.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm import line_dedup, packing, quality_rules, simhash
from chartmill.llm.mixing import Mixer
from chartmill.llm.queries import CURRICULUM, build_piece_index, read_corpus_table
from chartmill.sources.scratch import written


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.filter_passing_documents(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, keeping rows that become empty.

    Recomputes `n_chars` if the column is present.
    """
    cleaned_df = line_dedup.drop_common_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order documents for training, using each at most twice and skipping those with no words."""
    mixer = Mixer(docs)
    return mixer.mix(mixer.schedules_in_turn(CURRICULUM))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each piece with its position and token `ids`.

    The mixing stage's part files are numbered in training order. Each file's number becomes the
    `phase` of its sequences, so reading by phase follows the curriculum. Input without a part
    number gets phase 0.
    """
    part_number = F.regexp_extract(
        F.input_file_name(), r"/part-(\d+)[^/]*$", 1
    ).try_cast("long")
    sequences = packing.pack_documents(docs, phase=F.coalesce(part_number, F.lit(0)))
    return build_piece_index(sequences, "phase", "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives an empty result."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
