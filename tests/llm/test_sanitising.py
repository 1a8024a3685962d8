"""Tests for PII detection against reference regexes and inferred-term masking on synthetic corpora.

All addresses, numbers and names in this module are fictitious test data.
"""

import hashlib
import math
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings as examples
from hypothesis import strategies as st

from chartmill.llm import queries
from chartmill.llm.identifiers import KINDS, find_identifiers
from chartmill.llm.sanitising import DisclosureConfig, sanitise
from tests.llm import corpus
from tests.support import LARGE_SCALE_CONF, assert_same_rows, settings

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_.@+- (9é😀٣",
    "1.",
    "025.",
    "256",
    "x@y",
    ".org",
    "+49 30",
    "4111 1111 1111 1111",
]


def is_valid_match(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    luhn_sum = sum(
        d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits))
    )
    return {
        "email": True,
        "ip": kind == "ip" and max(map(int, matched_text.split("."))) <= 255,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    matches = (
        (k, m) for k in KINDS for m in re.finditer(REFERENCE_PATTERNS[k], text or "")
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


@examples(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert [span[:3] for span in find_identifiers(text)] == reference_spans(text)


def test_invalid_matches_are_not_rescanned_and_identifier_kinds_can_overlap():
    assert find_identifiers("999.1.2.3.4 and 0 0 0 0 4111 1111 1111 1111") == []
    spans = find_identifiers("😀10.0.0.1@mail.example")
    assert [span[:3] for span in spans] == [("email", 1, 22), ("ip", 1, 9)]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "+1(", "a@"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    start = time.process_time()
    find_identifiers(unit * 200_000 + "@")
    assert time.process_time() - start < 10


@pytest.mark.parametrize("chosen", [{}, LARGE_SCALE_CONF], ids=["plain", "salted"])
def test_generalises_or_redacts_quasi_identifiers_and_preserves_other_text(
    spark, chosen
):
    filler = [f"write to the quilter {n} about it" for n in range(60)]
    texts = [
        "write to Quillfeather at ana@mail.example about Zyx",
        "ANA@mail.example, the quillfeather of zyx. Unique QUILLFEATHER",
        "write to Solitaire at +1 (555) 010-0199",
    ]
    with settings(spark, chosen):
        rows = sanitise(corpus.make_numbered_documents(spark, texts + filler)).collect()
    assert [row.sanitised for row in sorted(rows)] == [
        "write to quil* at [EMAIL] about [REMOVED]",
        "[EMAIL], the quil* of [REMOVED]. Unique quil*",
        "write to Solitaire at [PHONE]",
        *filler,
    ]
    spans = [span[:3] for span in min(rows).spans]
    assert spans == [("inferred", 9, 21), ("email", 25, 41), ("inferred", 48, 51)]


@pytest.mark.parametrize("chosen", [{}, LARGE_SCALE_CONF], ids=["plain", "salted"])
def test_masks_quasi_identifiers_regardless_of_distance_from_identifier(spark, chosen):
    # The names are fictitious. "Zyx" is far from the address in both texts, "Quillfeather" in one.
    gap, filler = " and" * 300, ["and"] * 60
    texts = [
        f"Quillfeather ana@mail.example{gap} Zyx",
        f"Zyx Quillfeather{gap} ana@mail.example",
    ]
    with settings(spark, chosen):
        rows = sanitise(corpus.make_numbered_documents(spark, texts + filler)).collect()
    assert [row.sanitised for row in sorted(rows)] == [
        f"[REMOVED] [EMAIL]{gap} [REMOVED]",
        f"[REMOVED] [REMOVED]{gap} [EMAIL]",
        *filler,
    ]


def test_term_inside_identifier_counts_as_cooccurrence(spark):
    # The name and address are fictitious.
    texts = ["Zyx zyx@mail.example"] * 2 + ["zyx@mail.example"] * 4 + ["other"] * 58
    text_counts = Counter(
        row.sanitised
        for row in sanitise(corpus.make_numbered_documents(spark, texts)).collect()
    )
    assert text_counts == {"[REMOVED] [EMAIL]": 2, "[EMAIL]": 4, "other": 58}


def test_protects_each_entity_when_document_sets_overlap(spark):
    # The addresses are fictitious.
    texts = [
        "aa cc 10.0.0.1 10.0.0.2",
        "aa bb 10.0.0.1 10.0.0.2 10.0.0.3",
        "bb cc 10.0.0.3",
    ]
    rows = sanitise(
        corpus.make_numbered_documents(spark, texts + ["other"] * 60)
    ).collect()
    assert [row.sanitised for row in sorted(rows)[:3]] == [
        "[REMOVED] cc [IP] [IP]",
        "[REMOVED] [REMOVED] [IP] [IP] [IP]",
        "[REMOVED] cc [IP]",
    ]


def test_threshold_applies_to_fraction_of_information_disclosed(spark):
    # "kk" occurs in 8 of 64 documents, including all 4 with the entity, so it discloses 3 of 4 bits.
    docs_df = corpus.make_numbered_documents(
        spark, ["kk 10.0.0.1"] * 4 + ["kk"] * 4 + ["other"] * 56
    )
    assert math.log2(4 / 8 / (4 / 64)) / math.log2(64 / 4) == 0.75
    for threshold, masked_text in ((0.74, "[REMOVED] [IP]"), (0.76, "kk [IP]")):
        text_counts = Counter(
            row.sanitised
            for row in sanitise(docs_df, DisclosureConfig(threshold)).collect()
        )
        assert text_counts == {masked_text: 4, "kk": 4, "other": 56}


def test_entity_in_every_document_has_no_quasi_identifiers(spark):
    result_df = sanitise(
        corpus.make_numbered_documents(spark, ["call 10.0.0.1@mail.example now"] * 3)
    )
    assert_same_rows(result_df.select("sanitised"), [("call [EMAIL] now",)] * 3)


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    rows = corpus.make_edge_case_rows()
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows + [(None, "1.2.3.4")] * 2)
    )
    expected = [(doc_id, text or "") for doc_id, text, *_ in rows] + [
        (None, "[IP]")
    ] * 2
    assert_same_rows(sanitise(docs_df).select("doc_id", "sanitised"), expected)
    assert sanitise(docs_df.limit(0)).isEmpty()


def test_finds_all_reference_spans_in_sample_data_and_none_in_clean_documents(
    spark, sample_dir
):
    results_by_id = {
        row.doc_id: row
        for row in queries.detect_personal_data(spark, sample_dir).collect()
    }
    for document in corpus.read_sample_rows(sample_dir):
        row, spans = results_by_id.pop(document["doc_id"]), reference_spans(
            document["text"]
        )
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
    assert not results_by_id
