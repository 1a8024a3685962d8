"""Tokenizes Arrow batches of text within a Spark task.

A tokenizer that ignores case and whitespace gives a word the same token ids in any context. Each
distinct word can then be encoded once and cached, which is many times faster than encoding every
text. A probe text checks for this property; other tokenizers fall back to encoding full texts.
"""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED_WORDS = 1_000_000
TEXTS_PER_BATCH = 256
WORDS_PER_CHUNK = 64

# Latin letters with optional trailing punctuation. Any other word is encoded verbatim.
LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
PLAIN_WORD_PATTERN = f"^(?P<letters>{LETTERS_PATTERN})(?P<marks>[!-/:-@]*)$"
PROBE_TEXT = " One\ttwo,  THREE'S\r\n\n4.5 Été?! ß' ΟΣ (so)\vFAR.\f"

_ID_LISTS = pa.list_(pa.uint32())


class Encoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`.

    Truncation and padding are disabled regardless of the tokenizer's configuration.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ends = _word_ends(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LISTS)
        # Sorted word hashes and their cache indices. A trailing sentinel keeps searches in bounds.
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._places = np.zeros(1, np.int32)
        probe = pa.array([PROBE_TEXT])
        self.remembers_words = self._word_by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        # Arrow's memory pool retains freed memory, which accumulates in long-lived workers.
        pa.default_memory_pool().release_unused()
        return self._word_by_word(texts) if self.remembers_words else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], _ID_LISTS)]
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            batch = texts[start : start + TEXTS_PER_BATCH].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        return pa.concat_arrays(id_batches)

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        matches = pc.extract_regex(words.dictionary, PLAIN_WORD_PATTERN)
        base_words = pc.coalesce(
            pc.utf8_lower(pc.struct_field(matches, "letters")), words.dictionary
        )
        punctuation = pc.struct_field(matches, "marks").fill_null("")
        interleave_order = np.arange(2 * len(base_words)).reshape(2, -1).T.ravel()
        segments = (
            pa.concat_arrays([base_words, punctuation])
            .take(interleave_order)
            .dictionary_encode()
        )
        ids_per_segment = self._recall(segments.dictionary).take(segments.indices)
        ids_per_word = _concat_lists(
            ids_per_segment, np.arange(0, len(segments) + 1, 2)
        )
        return _concat_lists(ids_per_word.take(words.indices), word_lists.offsets)

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        """Look up each word's token ids in the cache, encoding any misses.

        Entries are never evicted, since the words seen first tend to be the most frequent.
        """
        hashes = _hashes(distinct_words)
        order = hashes.argsort()
        words = distinct_words.take(order)
        hashes = hashes[order]
        slots = self._hashes.searchsorted(hashes)
        cache_indices = pa.array(self._places[slots], mask=slots == len(self._words))
        # Compare the words themselves so that hash collisions are treated as cache misses.
        is_cached = np.array(
            pc.equal(self._words.take(cache_indices), words).fill_null(False)
        )
        is_new = ~is_cached
        new_words = words.filter(is_new)
        new_ids = self._new_words(new_words)
        token_ids = pa.concat_arrays(
            [self._word_ids.take(cache_indices.filter(is_cached)), new_ids]
        )
        if len(new_words) and len(self._words) + len(new_words) <= REMEMBERED_WORDS:
            new_indices = len(self._words) + np.arange(len(new_words))
            self._hashes = np.insert(self._hashes, slots[is_new], hashes[is_new])
            self._places = np.insert(self._places, slots[is_new], new_indices)
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return token_ids.take(
            np.concatenate([order[is_cached], order[is_new]]).argsort()
        )

    def _new_words(self, words: pa.Array) -> pa.ListArray:
        has_other_chars = ~np.array(
            pc.match_substring_regex(words, f"^{LETTERS_PATTERN}$")
        )
        id_arrays = [
            self._in_runs(words.filter(~has_other_chars)),
            self._whole(words.filter(has_other_chars)),
        ]
        return pa.concat_arrays(id_arrays).take(
            has_other_chars.argsort(kind="stable").argsort()
        )

    def _in_runs(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words in space-joined chunks to amortize the per-text overhead.

        The token ids are split at end-of-word tokens. If that does not yield exactly one list per
        word, each word is encoded individually instead.
        """
        chunk_offsets = np.append(np.arange(0, len(words), WORDS_PER_CHUNK), len(words))
        if len(self._word_ends):
            ids = self._whole(
                pc.binary_join(pa.ListArray.from_arrays(chunk_offsets, words), " ")
            ).values
            end_offsets = np.flatnonzero(np.isin(ids.to_numpy(), self._word_ends)) + 1
            if len(end_offsets) == len(words):
                return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)
        return self._whole(words)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """Return one encoder per Python worker, so that its word cache is reused across tasks."""
    return Encoder(tokenizer_json)


def _word_ends(tokenizer: Tokenizer) -> np.ndarray:
    """Return the ids of end-of-word tokens, or an empty array if the model has no such suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab() if suffix else {}
    return np.array(
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)],
        np.uint32,
    )


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
    )


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
