"""Tests for the corpus pipeline with synthetic cases, edge-case rows and transient task failures."""

from collections import Counter

from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from chartmill.sources.scratch import written
from tests.llm import corpus
from tests.llm.corpus import prose
from tests.support import settings


def inject_transient_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_every_stage_takes_effect_despite_transient_task_failures(spark):
    footer = prose(0, 8)
    clean_texts = {n: prose(n) for n in range(100, 130)}
    rows = [
        (n, f"{text}\n{footer}", "en", f"s{n % 3}") for n, text in clean_texts.items()
    ]
    # Add synthetic spam and a duplicate that only matches after the footer is removed.
    rows += [
        (200, "spam " * 50, "en", "s0"),
        (201, clean_texts[100].capitalize(), "en", "s1"),
    ]
    docs_df = corpus.documents(spark, rows)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = written(stage(spark, inject_transient_failure(docs_df), ""))
        results[name] = docs_df.collect()

    assert {row.doc_id for row in results["quality_rules"]} == {*clean_texts, 201}
    assert not any(footer in row.text for row in results["line_dedup"])
    assert {
        row.doc_id: row.text for row in results["simhash_near_dedup"]
    } == clean_texts
    assert Counter(row.source for row in results["source_mixing"]) == {
        "s0": 20,
        "s1": 8,
        "s2": 17,
    }
    packed_counts = Counter(row.doc_id for row in results["packing"] if row.start == 0)
    assert packed_counts == Counter(row.doc_id for row in results["source_mixing"])


def test_handles_edge_cases_and_conflicting_columns_and_packs_phases_in_mix_order(
    spark,
):
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    expected_dtypes = docs_df.dtypes
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            stage_df = stage(spark, docs_df, "")
            docs_df = written(stage_df)
            assert docs_df.dtypes == expected_dtypes
    ordered_ids = [row.doc_id for row in stage_df.collect()]
    first_pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, "").filter("start = 0").collect()
    )
    phases = sorted({row.phase for row in first_pieces})
    assert len(phases) > 1
    for phase in phases:
        doc_counts = Counter(row.doc_id for row in first_pieces if row.phase == phase)
        assert doc_counts == Counter(
            ordered_ids.pop(0) for _ in range(doc_counts.total())
        )
    assert not ordered_ids


def test_line_dedup_updates_character_count(spark):
    texts_df = corpus.make_numbered_documents(
        spark, ["footer", *(f"é{n}\nfooter" for n in range(9))]
    )
    docs_df = texts_df.withColumn("n_chars", F.length("text").cast("long"))
    deduped_df = corpus_pipeline.drop_common_lines(spark, docs_df, "")
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.n_chars for row in deduped_df.collect()) == [0] + [2] * 9


def test_empty_corpus_returns_no_pieces(spark, folder):
    assert corpus_pipeline.run(spark, corpus.write_documents(folder, [])).isEmpty()
