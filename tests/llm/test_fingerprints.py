"""Tests for paragraph fingerprints, checked against Python set differences."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from chartmill.llm.fingerprints import Sketcher, compare_versions, fingerprint_documents
from tests.builders import make_df
from tests.llm import corpus
from tests.support import get_final_plan

VERSIONS_SCHEMA = {"old": "string", "new": "string"}


def digests(text):
    paragraphs = filter(None, (text or "").split("\n"))
    return {
        int.from_bytes(xxh64_digest(para.encode(), 42), signed=True)
        for para in paragraphs
    }


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(0)
    edge_cases = [row[1] for row in corpus.make_edge_case_rows()]
    pairs = [
        *zip(edge_cases, edge_cases),
        *zip(edge_cases, edge_cases[1:]),
        ("a\nb\na\n\n", "b\na"),
    ]
    pairs += [(make_paragraphs(range(5000)), make_paragraphs(range(1, 5002)))]
    pairs += [(make_paragraphs(range(20_000)), make_paragraphs(range(10_000, 30_000)))]
    pairs += [
        tuple(make_paragraphs(rng.sample(range(2 * n), n)) for _ in "ab")
        for n in range(90)
    ]
    versions_df = corpus.with_conflicting_columns(
        make_df(spark, VERSIONS_SCHEMA, pairs)
    )
    results = compare_versions(versions_df, "old", ["new", "old"]).collect()
    assert len(results) == len(pairs)
    return results


def test_decoding_recovers_added_and_removed_paragraphs(compared):
    for row, _, (change, _) in compared:
        old, new = digests(row.old), digests(row.new)
        assert (change.removed, change.added) == (sorted(old - new), sorted(new - old))
        assert change.likeness == (len(old & new) / len(old | new) if old | new else 1)


def test_fingerprints_are_compact_and_match_only_for_equal_paragraph_sets(compared):
    for row, fingerprint, (change, unchanged) in compared:
        assert (unchanged.fingerprint, unchanged.likeness) == (fingerprint, 1)
        assert (change.fingerprint == fingerprint) == (
            digests(row.old) == digests(row.new)
        )
        assert len(fingerprint) < 2000


def test_sketch_width_scales_with_diff_size_not_text_size(compared):
    changes = {len(digests(row.old)): change for row, _, (change, _) in compared}
    assert changes[5000].width == 16 and len(changes[5000].added) == 2
    assert changes[3000].width >= 1024 and len(changes[3000].removed) == 3000


def test_compares_stored_fingerprints_without_source_text(spark):
    texts = [
        make_paragraphs(range(300)),
        make_paragraphs(range(1, 300)),
        make_paragraphs(range(150)),
    ]
    stored = dict(
        fingerprint_documents(corpus.make_numbered_documents(spark, texts)).collect()
    )
    pairs_df = make_df(
        spark, VERSIONS_SCHEMA, [(stored[0], stored[1]), (stored[0], stored[2])]
    )
    diff_col = Sketcher().subtract(F.col("old"), F.col("new"))
    (small_diff,), (oversized_diff,) = pairs_df.select(diff_col).collect()
    assert (set(small_diff.removed), small_diff.added, oversized_diff) == (
        digests("paragraph 0"),
        [],
        None,
    )
    with pytest.raises(PySparkException, match="not made with width 16"):
        pairs_df.withColumn("old", F.lit("8")).select(diff_col).collect()


def test_comparison_avoids_shuffles_and_python_udfs_and_handles_empty_input(spark):
    empty_df = make_df(spark, VERSIONS_SCHEMA, []).checkpoint()
    result_df = compare_versions(empty_df, "old", ["new"])
    assert not any(
        node in get_final_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )
    assert result_df.isEmpty()
