"""Synthetic test documents and helpers shared by several brute-force checks."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Names that collide with the operators' internal columns, plus some that are hard to quote.
CONFLICTING_COLUMN_NAMES = """
    row id_key text_key source_key size keep rows position n_lines fingerprint root verdict kept
    digests found spans draw place _place _salt at phase x_0 a.b Part
""".split()


def prose(seed: int, words: int = 60) -> str:
    """Generate one line of random words and English stop words, different for each seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        return rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else random_word

    return " ".join(generate_word() for _ in range(words)) + "."


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, and duplicate ids and rows."""
    long_text = "\n".join(prose(seed, 12) for seed in range(1000, 4000))
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\r\n\v\f\n", "en", "a"),
        (None, prose(1), "en", "b"),
        (None, None, "en", "b"),
        (0, prose(1), None, "b"),
        (4, prose(2), "en", None),
        (4, prose(2), "en", None),
        (4, prose(3), "en", "a"),
        (5, "Ünï\u00a0CODE İ ß 😀 e\u0301\u2028x\x00y\x1c\x85 z\r\nÜNÏ", "de", "é"),
        (-(2**63), "one", "en", ""),
        (2**63 - 1, "two words", "en", "B"),
        (6, long_text, "en", "a"),
        (7, "x" * 100_000, "en", "b"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(rows)).repartition(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in rows.columns
    )
    return rows.select("*", *extra_columns)


def read_sample_rows(sample_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def write_documents(output_dir: str, rows: Iterable[tuple]) -> str:
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((n, pa.string()) for n in list(DOCUMENTS_SCHEMA)[1:]),
        ]
    )
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA, row)) for row in rows], schema
    )
    pq.write_table(table, f"{output_dir}/documents.parquet")
    return output_dir


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)
