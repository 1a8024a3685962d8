"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed character n-grams.
Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): a text's distance from a codeword is
the sum of the classifier losses, weighted by each classifier's reliability on that language. The
codewords are well separated, so some classifiers can be wrong without changing the prediction.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.batches import map_rows
from chartmill.llm.documents import document_key
from chartmill.operators.ordering import top_per_group

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_FEATURES = 2**16
NGRAM_HASH_MULTIPLIER = np.uint32(2654435761)

# Up to this many languages, use an exhaustive code with one bit per binary split.
MAX_EXHAUSTIVE_LANGUAGES = 6
BITS_PER_DOUBLING = 10
CODE_TRIALS = 200

# Each training text is augmented with one excerpt so that the model also handles short texts.
EXCERPT_CHARS = 60
LEAST_EPOCHS, LEAST_UPDATES = 2, 3000
LEARNING_RATE = 0.2

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """`code` (+1/-1) and `reliability` have shape (languages, bits); `weights` (features, bits)."""

    languages: tuple[str, ...]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins into a softmax score for each language."""
        losses = (self.reliability * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        scores = np.exp(2 * (losses.min() - losses))
        return scores / scores.sum()

    def identify(
        self, text: str | None, min_gap: float = 0.5
    ) -> tuple[str, float, bool]:
        """Return the top language, its score, and whether it leads by less than `min_gap`."""
        indices, values = extract_ngram_features(text or "")
        if not self.languages or not len(indices):
            return UNDETERMINED, 0.0, True
        scores = self.decode(values @ self.weights.take(indices, axis=0))
        second_best, best = np.sort([0.0, *scores])[-2:]
        return (
            self.languages[scores.argmax()],
            float(best),
            bool(best - second_best < min_gap),
        )


def train(
    labelled_docs: DataFrame,
    per_language: int = 1000,
    max_sample: int = 20_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on rows with a non-null `lang` and at least one letter in `text`.

    Full texts are sampled by hash: at most `per_language` for each language, or fewer if the
    total would exceed `max_sample`. Only the sample's sparse features are collected to the
    driver. If no rows qualify, the returned model has no languages.
    """
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *document_key()), 11) / 2**53
    )
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        F.col("lang").cast("string").alias("lang"), "text", sample_key.alias("draw")
    )
    lang_counts = dict(
        valid_docs.groupBy("lang").agg(F.count_distinct("draw")).take(max_sample + 1)
    )
    if len(lang_counts) > max_sample:
        raise ValueError(
            "max_sample must allow for at least one text of each language."
        )
    if not lang_counts:
        return LanguageModel(
            (), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros((NUM_FEATURES, 0))
        )
    quota = min(per_language, max_sample // len(lang_counts))
    # Prefilter to an approximate sample with headroom, so the exact top-N shuffles few texts.
    candidates = valid_docs.filter(
        F.col("draw") * _lookup(lang_counts, F.col("lang")) < 1.2 * quota + 30
    )
    sample = top_per_group(candidates.distinct(), ["lang"], ["draw"], quota).select(
        "lang", "text"
    )
    examples = map_rows(
        sample, _iter_training_examples, "lang string, grams binary, values binary"
    ).collect()
    examples.sort()
    features = [
        (np.frombuffer(row.grams, np.uint16), np.frombuffer(row.values, np.float32))
        for row in examples
    ]
    return fit(features, [row.lang for row in examples], seed)


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_gap: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, a `score` from 0 to 1, and an `ambiguous` flag for each row.

    Predictions use the full text and nothing else. If the text is null or has no letters, or the
    model has no languages, the result is `und`, score 0 and ambiguous. Ties are broken by language
    name. The model is broadcast; its size depends only on the number of languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, *broadcast_model.value.identify(text, min_gap)

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return map_rows(documents.select("doc_id", "text"), predict, schema)


def extract_ngram_features(text: str) -> Features:
    """Return hashed n-grams of letters and word boundaries, with sqrt relative frequencies."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    symbols = _build_alphabet_table().take(code_points)
    in_word = symbols > 0
    if not in_word.any() or not any(map(str.isalpha, text)):
        return np.zeros(0, np.uint16), np.zeros(0, np.float32)
    symbols = symbols[np.append(True, in_word[1:] | in_word[:-1])] + np.uint32(1)
    ngrams = [symbols * NGRAM_HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngrams.append((ngrams[-1][:-1] ^ symbols[length:]) * NGRAM_HASH_MULTIPLIER)
    hashes, counts = np.unique(np.concatenate(ngrams) >> 16, return_counts=True)
    return hashes.astype(np.uint16), np.sqrt(counts / counts.sum(), dtype=np.float32)


def generate_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Return one +1/-1 row per language: exhaustive for few languages, else the best random code."""
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (num_languages - 1))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    num_bits = math.ceil(BITS_PER_DOUBLING * math.log2(num_languages))
    balanced_code = np.tile(2 * (np.arange(num_languages)[:, None] % 2) - 1, num_bits)
    rng = np.random.default_rng(seed)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(CODE_TRIALS))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def fit(
    features: Sequence[Features], labels: Sequence[str], seed: int = 0
) -> LanguageModel:
    """Train all bit classifiers together with AdaGrad and estimate their per-language reliability."""
    languages, class_ids = np.unique(labels, return_inverse=True)
    code = generate_codewords(len(languages), seed)
    weights = np.zeros((NUM_FEATURES, code.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-3)
    rng = np.random.default_rng(seed)
    # Sample languages round-robin so that rare and common languages carry equal weight.
    num_rounds = max(LEAST_UPDATES, LEAST_EPOCHS * len(class_ids)) // len(languages) + 1
    examples_by_class = (
        np.flatnonzero(class_ids == class_id) for class_id in range(len(languages))
    )
    for i in np.column_stack(
        [np.resize(rng.permutation(ids), num_rounds) for ids in examples_by_class]
    ).flat:
        (indices, values), bits = features[i], code[class_ids[i]]
        active_weights = weights.take(indices, axis=0)
        neg_grad = np.outer(
            values,
            (bits * _sigmoid(-bits * (values @ active_weights))).astype(np.float32),
        )
        squared_grad_sums[indices] = updated_sums = (
            squared_grad_sums.take(indices, axis=0) + neg_grad**2
        )
        weights[indices] = active_weights + LEARNING_RATE * neg_grad / np.sqrt(
            updated_sums
        )

    reliability = np.zeros(code.shape)
    for (indices, values), class_id in zip(features, class_ids):
        reliability[class_id] += _sigmoid(
            code[class_id] * (values @ weights.take(indices, axis=0))
        )
    reliability /= reliability.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages.tolist()), code, reliability, weights)


def _iter_training_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    for lang, text in rows:
        midpoint = len(text) // 2
        for example_text in (text, text[midpoint : midpoint + EXCERPT_CHARS]):
            indices, values = extract_ngram_features(example_text)
            yield lang, indices.tobytes(), values.tobytes()


def _lookup(table: dict[str, int], key: Column) -> Column:
    return F.map_from_arrays(F.lit(list(table)), F.lit(list(table.values())))[key]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@cache
def _build_alphabet_table() -> np.ndarray:
    """Build a code point lookup table mapping letters and marks to themselves and the rest to 0."""
    code_points = range(sys.maxunicode + 1)
    in_word = (
        unicodedata.category(character)[0] in "LM"
        for character in map(chr, code_points)
    )
    return np.fromiter(in_word, bool) * np.arange(len(code_points), dtype=np.uint32)
