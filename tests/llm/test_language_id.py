"""Tests for language identification: held-out accuracy and decoding of hand-crafted margins."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from chartmill.llm import language_id, queries
from chartmill.llm.language_id import (
    LanguageModel,
    generate_codewords,
    identify_languages,
    train,
)
from tests.llm import corpus
from tests.support import assert_same_rows


def generate_synthetic_text(language, seed, num_words=25):
    """Generate text in a synthetic language with its own 12 syllables from a shared alphabet."""
    language_rng = random.Random(language)
    text_rng = random.Random(f"{language}/{seed}")
    syllables = [
        "".join(language_rng.choices("abdefgiklmnoprstuжя語", k=2)) for _ in range(12)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_language_model(code, reliability):
    return LanguageModel(
        tuple(map(str, range(len(code)))), code, reliability, np.zeros(0)
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (40, 15)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(languages, distance):
    code = generate_codewords(languages)
    assert (
        min((left != right).sum() for left, right in combinations(code, 2)) >= distance
    )
    assert (abs(code.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors():
    code = generate_codewords(6)
    model = make_language_model(code, np.full(code.shape, 1 / code.shape[1]))
    for language, codeword in enumerate(code):
        margins = 3.0 * codeword * np.where(np.arange(len(codeword)) < 7, -1, 1)
        assert model.decode(margins).argmax() == language


def test_decoding_weights_classifiers_by_reliability():
    code = np.array([[1, 1], [-1, -1]])
    margins = np.array([2.0, -3.0])
    assert make_language_model(code, np.full((2, 2), 0.5)).decode(margins).argmax() == 1
    assert (
        make_language_model(code, np.array([[0.9, 0.1]] * 2)).decode(margins).argmax()
        == 0
    )


def test_identifies_languages_despite_class_imbalance_and_flags_mixed_text_as_ambiguous(
    spark,
):
    sizes = {f"l{n}": 12 for n in range(11)} | {"big": 400}
    rows = [
        (n, generate_synthetic_text(lang, n), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    model = train(corpus.documents(spark, rows), per_language=20)
    for lang in sizes:
        assert all(
            model.identify(generate_synthetic_text(lang, -n))[::2] == (lang, False)
            for n in range(1, 9)
        )
    word_counts = range(60, 141, 5)
    mixed_texts = (
        f"{generate_synthetic_text('l0', -1, n)} {generate_synthetic_text('l1', -1, 200 - n)}"
        for n in word_counts
    )
    assert any(model.identify(text)[2] for text in mixed_texts)
    # A prefix alone must not determine the prediction, even when it is long.
    assert (
        model.identify(
            f"{generate_synthetic_text('l0', -1, 3000)} {generate_synthetic_text('l1', -1, 30_000)}"
        )[0]
        == "l1"
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(language_id, "fit", lambda *args: samples.append(args))
    docs_df = corpus.documents(
        spark, [(n, generate_synthetic_text(n % 3, n), str(n % 3)) for n in range(600)]
    )
    for num_partitions in (1, 7):
        train(docs_df.repartition(num_partitions), per_language=50, max_sample=30)
    (first, labels, _), (second, _, _) = samples
    assert labels == ["0"] * 20 + ["1"] * 20 + ["2"] * 20
    assert all(np.array_equal(left[0], right[0]) for left, right in zip(first, second))


def test_preserves_edge_case_rows_and_marks_text_without_letters_undetermined(spark):
    rows = [*corpus.make_edge_case_rows(), (8, "12 ?! \u0301 Ⅷ", "xx")]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    predictions = identify_languages(docs_df, train(docs_df)).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred == "und") for row in predictions], expected
    )
    assert all(
        row.lang_pred in ("en", "de", "und") and 0 <= row.score <= 1
        for row in predictions
    )


def test_trains_on_single_language_or_empty_input(spark):
    assert train(corpus.documents(spark, [(1, "abc", "en")])).identify("xyz") == (
        "en",
        1,
        False,
    )
    empty_df = corpus.make_numbered_documents(spark, [])
    assert train(empty_df).identify("xyz") == ("und", 0, True)
    assert identify_languages(empty_df, train(empty_df)).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, folder):
    is_held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(30)]
    rows = [
        (n, generate_synthetic_text(held_out, n), "secret" if held_out else "en")
        for n, held_out in enumerate(is_held_out)
    ]
    result_df = queries.detect_document_languages(
        spark, corpus.write_documents(folder, rows)
    )
    expected = [(n, held_out, "en") for n, held_out in enumerate(is_held_out)]
    assert_same_rows(result_df.select("doc_id", "held_out", "lang_pred"), expected)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in corpus.read_sample_rows(sample_dir)}
    held_out = (
        queries.detect_document_languages(spark, sample_dir)
        .filter("held_out")
        .collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )
