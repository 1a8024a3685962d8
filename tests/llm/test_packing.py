"""Tests for sequence packing: exact round trips and a brute-force check of the placement rule."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from chartmill.llm import packing, queries, tokenizing
from chartmill.llm.packing import (
    PackingConfig,
    Piece,
    find_best_fill_level,
    pack_documents,
    pack_stream,
)
from tests.llm import corpus
from tests.support import assert_same_rows, get_final_plan

FRAGMENTS = [
    *"aZÉßÿİΣ語😀 \n\t\u00a0\x1c\u0301\u030c.,!'<|1J",
    "'S",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(packing.get_default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize(
    ("name", "remembers"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_ids_match_reference_tokenizer(monkeypatch, name, remembers):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 300)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(
        encoding="utf-8"
    )
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.remembers_words == remembers

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6
        )
    )
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected

    assert_ids_match()


def test_encoder_handles_word_hash_collisions(monkeypatch, ids_of):
    monkeypatch.setattr(
        tokenizing, "_hashes", lambda words: np.zeros(len(words), np.int64)
    )
    encoder = tokenizing.Encoder(
        Path(packing.get_default_tokenizer_file()).read_text(encoding="utf-8")
    )
    assert encoder.remembers_words
    for text in map(corpus.prose, (0, 1, 0)):
        assert encoder.encode(pa.array([text])).to_pylist() == [ids_of(text)[:-1]]


@pytest.mark.parametrize("cuts_words", [False, True])
def test_encodes_consecutive_uncached_words_even_if_pre_tokenizer_splits_them(
    cuts_words,
):
    tokenizer = Tokenizer.from_file(packing.get_default_tokenizer_file())
    if cuts_words:
        steps = [pre_tokenizers.Split("q", "isolated"), tokenizer.pre_tokenizer]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
    encoder = tokenizing.Encoder(tokenizer.to_str())
    assert encoder.remembers_words
    texts = [f"{corpus.prose(seed, 500)} Straße déjà 4x 語 it's" for seed in range(3)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_best_fill_level_minimises_sum_of_squares():
    rng = np.random.default_rng(0)
    for _ in range(500):
        level_counts = np.array([0, *rng.integers(0, 3, 11), 0])
        length = int(rng.integers(1, 13))
        costs = {}
        for level in [0, *np.flatnonzero(level_counts[: 13 - length])]:
            updated_counts = level_counts.copy()
            updated_counts[level] -= 1
            updated_counts[level + length] += 1
            costs[level] = (updated_counts[1:-1] ** 2).sum()
        assert find_best_fill_level(level_counts, length) == min(
            costs, key=lambda x: (costs[x], -x)
        )


def stream(lengths):
    return (
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )


def test_packs_sizes_adversarial_to_best_fit_without_splits_and_with_little_waste():
    lengths = random.Random(0).choices([2, 3], k=6000)
    windows = list(pack_stream(stream(lengths), PackingConfig(window=9, least_cut=9)))
    assert sum(map(len, windows)) == len(lengths)
    assert 9 * len(windows) - sum(lengths) < 0.005 * sum(lengths)


def test_open_windows_are_bounded_when_no_two_documents_fit_together():
    consumed, emitted_tokens = [], 0
    tracked_stream = (consumed.append(piece) or piece for piece in stream([60] * 1000))
    for window in pack_stream(
        tracked_stream, PackingConfig(window=100, least_cut=1, max_open=10)
    ):
        assert 60 * len(consumed) - emitted_tokens <= 600
        assert sum(len(piece.ids) for piece in window) == 100
        emitted_tokens += 100
    assert emitted_tokens == 60_000


def test_edge_case_rows_round_trip_through_packed_sequences(spark, ids_of):
    rows = corpus.make_edge_case_rows() + [
        (100 + n, "a " * n) for n in (62, 63, 64, 127, 128)
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    sequences_df = pack_documents(
        docs_df, packing=PackingConfig(window=64, least_cut=4)
    )
    actual = [
        (piece.doc_id, piece.doc_tokens, piece.start + offset, token)
        for piece in packing.explode_sequence_pieces(sequences_df).collect()
        for offset, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    ]
    encoded = [(doc_id, ids_of(text)) for doc_id, text, *_ in rows]
    expected = [(n, len(ids), *token) for n, ids in encoded for token in enumerate(ids)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert pack_documents(docs_df.limit(0)).isEmpty()


def test_packs_phases_separately_and_pads_unless_length_is_power_of_two(spark):
    config = PackingConfig(window=16)
    docs_df = corpus.make_numbered_documents(spark, ["a a a", "a a a a"]).coalesce(1)
    sequences_df = pack_documents(docs_df, packing=config, phase=F.col("doc_id"))
    padded_df = sequences_df.select(
        "phase", "n_tokens", F.length(packing.pad_token_ids(config)) / 4
    )
    assert_same_rows(padded_df, [(0, 4, 4.0), (1, 5, 16.0)])


def test_packs_sample_data_losslessly_and_densely_without_shuffle(
    spark, sample_dir, ids_of
):
    pieces_df = queries.packed_pieces(spark, sample_dir)
    assert "Exchange" not in get_final_plan(pieces_df)
    pieces_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        pieces_by_doc[piece.doc_id].append(piece)
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.99 * 4096 * len(sequence_lengths)
    for row in corpus.read_sample_rows(sample_dir):
        ids = np.array(ids_of(row["text"]), "<u4")
        doc_offset = 0
        for piece in sorted(pieces_by_doc[row["doc_id"]]):
            assert (piece.start, piece.doc_tokens) == (doc_offset, len(ids))
            doc_offset += piece.length
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : doc_offset].tobytes()
            )
        assert doc_offset == len(ids)
