"""Tests for quality rules using a Python reference, synthetic bad text and labelled sample data."""

import random
import unicodedata
from collections import Counter

from chartmill.llm import queries
from chartmill.llm.quality_rules import Rule, assess_quality, filter_passing_documents
from tests.llm import corpus
from tests.llm.corpus import prose, split_words
from tests.support import assert_same_rows, get_final_plan

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def counted(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (doc_id, *counts)


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    rows = corpus.make_edge_case_rows() + [
        (100 + n, "a " * n) for n in (7, 8, 9, 400_000)
    ]
    rows += [
        (200 + n, "".join(rng.choices(["a ", "b\n", "<#> "], k=n * 3)))
        for n in range(80)
    ]
    result_df = assess_quality(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    )
    assert_same_rows(
        result_df.select(*COUNT_COLUMNS), [counted(*row[:2]) for row in rows]
    )


def test_letter_capital_and_ellipsis_ratios_match_reference(spark):
    rng, fragments = random.Random(0), [
        *"azQÉß語😀7#.… \t\n\v\f\r\u00a0\u0301",
        "...",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(300)]

    def compute_ratios(text):
        categories = [
            unicodedata.category(character) for character in "".join(split_words(text))
        ]
        num_letters = sum(category[0] in "LM" for category in categories)
        lines = [line.rstrip(" \t\r") for line in text.split("\n") if split_words(line)]
        num_ellipsis_lines = sum(line.endswith(("...", "…")) for line in lines)
        fractions = (
            (num_letters, len(categories)),
            (categories.count("Lu"), num_letters),
            (num_ellipsis_lines, len(lines)),
        )
        return [count / max(total, 1) for count, total in fractions]

    ratio_columns = ("letter_ratio", "capital_ratio", "ellipsis_line_ratio")
    result_df = assess_quality(corpus.make_numbered_documents(spark, texts)).select(
        *COUNT_COLUMNS, *ratio_columns
    )
    assert_same_rows(
        result_df,
        [(*counted(n, text), *compute_ratios(text)) for n, text in enumerate(texts)],
    )


def test_each_rule_flags_only_its_target_defect(spark):
    # Each failing case is synthetic prose deliberately corrupted to violate one rule.
    words = prose(0, 80).split()
    lines = [prose(seed, 6) for seed in range(12)]
    cases = {
        "": " ".join(words),
        "too_short": " ".join(words[:19]),
        "repeated_words": " ".join(words + words[:20]),
        "word_length": " ".join(word * 9 for word in words[:30]),
        "symbols": " | ".join(words),
        "few_letters": " ".join(f"{word}0123456" for word in words[:30]),
        "capitals": " ".join(words).upper(),
        "few_stop_words": " ".join(f"q{word}" for word in words),
        "repeated_lines": "\n".join(f"{line}\nmenu\nhome" for line in lines),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}.. " for line in lines),
    }
    result_df = assess_quality(
        corpus.make_numbered_documents(spark, cases.values())
    ).select("doc_id", "failed_rules", "kept")
    assert_same_rows(
        result_df, [(n, name.split(), not name) for n, name in enumerate(cases)]
    )


def test_text_exactly_at_threshold_passes(spark):
    words = prose(0, 85).split()
    texts = [words[:20], words + words[:15], words[:-1] + words[:15]]
    result_df = assess_quality(
        corpus.make_numbered_documents(spark, map(" ".join, texts))
    ).select("doc_id", "kept")
    assert_same_rows(result_df, [(0, True), (1, True), (2, False)])


def test_custom_rules_replace_defaults(spark):
    docs_df = corpus.make_numbered_documents(spark, ["one", "one two", None])
    assert filter_passing_documents(docs_df, []).count() == 3
    passing_df = filter_passing_documents(
        docs_df, [Rule("single", "n_words", least=1, most=1)]
    )
    assert_same_rows(passing_df.select("text"), [("one",)])


def test_filter_preserves_columns_and_avoids_shuffles_and_python_udfs(spark):
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    ).checkpoint()
    passing_df = filter_passing_documents(docs_df)
    assert passing_df.columns == docs_df.columns
    assert_same_rows(
        passing_df.select("doc_id"), [(None,), (0,), (4,), (4,), (4,), (6,)]
    )
    assert not any(
        node in get_final_plan(passing_df) for node in ("Exchange", "Python", "Arrow")
    )
    assert assess_quality(docs_df.limit(0)).isEmpty()


def test_matches_reference_counts_and_labels_on_sample_data(spark, sample_dir):
    results = queries.document_quality(spark, sample_dir).collect()
    expected = [
        counted(row["doc_id"], row["text"])
        for row in corpus.read_sample_rows(sample_dir)
    ]
    assert_same_rows([row[: len(COUNT_COLUMNS)] for row in results], expected)
    for row in results:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = {
        row["doc_id"]: row["quality"] == 1
        for row in corpus.read_sample_rows(sample_dir, "labels")
    }
    eval_rows = [row for row in results if row.doc_id in labels and not row.base_failed]
    assert (
        sum(row.kept == labels[row.doc_id] for row in eval_rows)
        >= 0.99 * len(eval_rows)
        > 0
    )
