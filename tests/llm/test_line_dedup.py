"""Tests for line deduplication, checked against Python and SQL reference implementations."""

import random
from collections import defaultdict

import duckdb
import pytest

from chartmill.llm import queries
from chartmill.llm.line_dedup import (
    apply_bitmaps,
    drop_common_lines,
    build_keep_bitmaps,
)
from tests.llm import corpus
from tests.support import LARGE_SCALE_CONF, assert_same_rows, settings


def normalize_line(line):
    return corpus.lower_ascii(line.strip(" \t\n\v\f\r"))


def remove_common_lines(rows, min_documents):
    docs_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize_line(line)].add((doc_id, text))
    common_lines = {
        key for key, docs in docs_by_line.items() if key and len(docs) >= min_documents
    }
    for doc_id, text, *_ in rows:
        yield doc_id, "\n".join(
            x for x in (text or "").split("\n") if normalize_line(x) not in common_lines
        )


@pytest.mark.parametrize(
    "chosen", [{}, LARGE_SCALE_CONF], ids=["plain", "with hot lines sliced"]
)
def test_deduplicated_text_matches_python_reference(spark, chosen):
    rng = random.Random(0)
    line_pool = [
        "Hot",
        " hot\r",
        "HOT\t",
        "\u00a0hot",
        "É",
        "é",
        "",
        " ",
        *map(str, range(25)),
    ]
    weights = [20, 20, 20, *[1] * (len(line_pool) - 3)]
    rows = [
        (100 + n, "\n".join(rng.choices(line_pool, weights, k=160))) for n in range(12)
    ]
    rows += [*corpus.make_edge_case_rows(), *[rows[0]] * 30]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    with settings(spark, chosen):
        deduped_df = drop_common_lines(docs_df, min_documents=10)
        assert deduped_df.columns == docs_df.columns
        assert_same_rows(
            deduped_df.select("doc_id", "text"), remove_common_lines(rows, 10)
        )


def test_default_threshold_counts_documents_not_occurrences(spark):
    texts = [f"nine\nten\nnine\nown {n}\nten" for n in range(9)] + ["TEN"]
    bitmaps = build_keep_bitmaps(corpus.make_numbered_documents(spark, texts)).collect()
    runs = {row.id_key: [tuple(run) for run in row.keep] for row in bitmaps}
    assert runs == {**dict.fromkeys(range(9), [(0, 1), (2, 2)]), 9: []}


@pytest.mark.parametrize(
    "chosen", [{}, LARGE_SCALE_CONF], ids=["plain", "with hot lines sliced"]
)
def test_keep_first_retains_first_occurrence_in_corpus(spark, chosen):
    texts = ["own\nshared\nshared", *(f"shared\n{n}" for n in range(1, 30))]
    with settings(spark, chosen):
        deduped_df = drop_common_lines(
            corpus.make_numbered_documents(spark, texts),
            min_documents=2,
            keep_first=True,
        )
        expected = [(0, "own\nshared"), *((n, str(n)) for n in range(1, 30))]
        assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_stale_bitmap_is_not_applied_to_changed_text(spark):
    bitmaps_df = build_keep_bitmaps(
        corpus.make_numbered_documents(spark, ["a\nb", "a\nc"]), min_documents=2
    )
    deduped_df = apply_bitmaps(
        corpus.make_numbered_documents(spark, ["a\nb", "new\nc"]), bitmaps_df
    )
    assert_same_rows(
        deduped_df.select("n_dropped", "kept_text"), [(1, "b"), (0, "new\nc")]
    )


def test_drops_alternating_lines_from_very_long_document(spark):
    unique_lines = [str(number) for number in range(150_000)]
    docs_df = corpus.make_numbered_documents(
        spark, ["\nshared\n".join(unique_lines), "shared"]
    )
    deduped_df = drop_common_lines(docs_df, min_documents=2)
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(0, "\n".join(unique_lines)), (1, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(corpus.make_numbered_documents(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(queries.get_reference_sql("common_lines")).fetchall()
    assert_same_rows(queries.common_lines(spark, sample_dir), expected)
