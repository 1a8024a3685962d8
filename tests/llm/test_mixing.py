"""Tests for curriculum mixing, checked against a reference budget allocation and the schedules."""

import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from chartmill.llm import queries
from chartmill.llm.mixing import Budget, Mixer
from tests.llm import corpus
from tests.support import LARGE_SCALE_CONF, assert_same_rows, settings


def make_schedules_df(spark, **weights):
    rows = [
        (source, [float(weight) for weight in knots])
        for source, knots in weights.items()
    ]
    return spark.createDataFrame(rows, "source string, schedule array<double>")


def reference_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(corpus.split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    pending_weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while pending_weights:
        rate = (1.5 * sizes.total() - sum(targets.values())) / sum(
            pending_weights.values()
        )
        capped_sources = [
            source
            for source in pending_weights
            if pending_weights[source] * rate > 2 * sizes[source]
        ]
        for source in capped_sources or list(pending_weights):
            targets[source] = min(pending_weights.pop(source) * rate, 2 * sizes[source])
    return sizes, targets


def assert_follows_targets(plan, rows):
    sizes, targets = reference_targets(rows)
    expected = [
        (doc_id, len(corpus.split_words(text)), source)
        for doc_id, text, _, source in rows
    ]
    assert_same_rows([(row.doc_id, row["size"], row.source) for row in plan], expected)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(math.isclose(row.target, target) for row in source_rows)
        assert all(
            row.taken in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_edge_cases_and_skewed_source_meet_targets_regardless_of_partitioning(spark):
    rows = corpus.make_edge_case_rows() + [
        (n, "w " * (n % 90), "en", "hot") for n in range(100, 900)
    ]
    rows += [(8, "again and again", "en", "copies")] * 200 + [(9, "", "en", "wordless")]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    plans = []
    for conf, num_partitions in (
        ({}, 1),
        ({**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": 9}, 5),
    ):
        with settings(spark, conf):
            mixer = Mixer(docs_df.repartition(num_partitions))
            plans.append(
                mixer.plan(mixer.schedules_in_turn(queries.CURRICULUM)).collect()
            )
    assert_follows_targets(plans[0], rows)
    assert_same_rows(*plans)


def test_sorted_mix_follows_each_source_schedule(spark):
    sources = ("rising", "steady", "ends")
    uniform_rows = [
        (n, "five words in a text", "en", sources[n % 3]) for n in range(900)
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, uniform_rows))
    schedules_df = make_schedules_df(
        spark, rising=[0, 2], steady=[1], ends=[4, 0, 0, 0, 4]
    )
    mixed_df = Mixer(docs_df).mix(schedules_df, position="position")
    assert mixed_df.columns == docs_df.columns
    rows = mixed_df.collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    for progress, ends_fraction in (
        (0.125, 0.375),
        (0.3, 0.5),
        (0.7, 0.5),
        (0.875, 0.625),
        (1, 1),
    ):
        source_counts = Counter(row.source for row in rows if row.position <= progress)
        for source, fraction in zip(sources, (progress**2, progress, ends_fraction)):
            assert abs(source_counts[source] - 450 * fraction) <= 1


def test_query_reports_document_positions_in_sorted_mix(spark, folder):
    rows = [(n, "w " * (n % 7), "en", "abc"[n % 3]) for n in range(90)]
    docs_df = corpus.documents(spark, rows + rows[:9])
    docs_df.write.parquet(f"{folder}/documents.parquet")
    results = queries.curriculum_mix(spark, folder).collect()
    assert_follows_targets(results, rows + rows[:9])
    positions = [
        (n, row.doc_id)
        for row in results
        for n in {row.first_place, row.last_place} - {None}
    ]
    mixer = Mixer(docs_df)
    mixed_rows = mixer.mix(mixer.schedules_in_turn(queries.CURRICULUM)).collect()
    assert sorted(positions) == [
        (position, row.doc_id) for position, row in enumerate(mixed_rows, 1)
    ]


def test_excludes_sources_without_weight_and_caps_oversized_budget_at_max_epochs(spark):
    rows = [
        (1, "a b", "en", "x"),
        (1, "a b", "en", "x"),
        (2, "c", "en", "y"),
        (3, "d", "en", "z"),
    ]
    mixer = Mixer(corpus.documents(spark, rows))
    mixed_df = mixer.mix(
        make_schedules_df(spark, x=[1], y=[0]), Budget(share=100, max_epochs=3)
    )
    assert_same_rows(mixed_df, rows[:1] * 6)


@pytest.mark.parametrize("knots", [[], [1, -1], [math.nan]])
def test_rejects_invalid_schedule(spark, knots):
    with pytest.raises(PySparkException, match="finite weights"):
        Mixer(corpus.documents(spark, [(1, "a", "en", "x")])).plan(
            make_schedules_df(spark, x=knots)
        )


def test_empty_input_returns_empty_mix(spark):
    mixer = Mixer(corpus.make_numbered_documents(spark, []))
    assert mixer.mix(mixer.schedules_in_turn(queries.CURRICULUM)).isEmpty()


def test_meets_targets_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row[name] for name in corpus.DOCUMENTS_SCHEMA)
        for row in corpus.read_sample_rows(sample_dir)
    ]
    assert_follows_targets(queries.curriculum_mix(spark, sample_dir).collect(), rows)
