"""Masks personal data and the terms that could be used to re-identify it from the corpus.

The protected entities are the values of direct identifiers. Following Sánchez and Batet (2016), a
term's disclosure risk for an entity is PMI(entity; term) / IC(entity), with all probabilities
estimated from document frequencies. The risk is 1 if the term occurs only with the entity, and 0 if
the two are independent. A term that reaches the risk threshold is generalised to its longest safe
prefix, such as `quil*`, or removed if no prefix is safe.

Terms are counted over all documents, but only texts with an identifier are materialized or shuffled.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.batches import map_rows
from chartmill.llm.expressions import text_or_empty
from chartmill.llm.identifiers import PREFILTER_PATTERN, Identifier, find_identifiers
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.sources.scratch import written

TERM_PATTERN = re.compile(r"\w+")
INFERRED = "inferred"
WILDCARD = "*"
REMOVED = "[REMOVED]"
MAX_TERMS_IN_MEMORY = 500_000
SMALL_ROWS_PER_BATCH = 16_384

SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, replacement: string>>"
)

Span = tuple[str, int, int, str]


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings that determine when a term discloses an entity.

    A term co-occurs with an entity if both appear in the same document, at any distance. Disclosure
    requires a risk of at least `threshold` and co-occurrence in at least `min_documents`, since a
    document is not evidence about itself. `prefix_lengths` lists the generalisations to try, in order.
    """

    threshold: float = 0.9
    min_documents: int = 2
    prefix_lengths: tuple[int, ...] = (4, 2)

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    def forms(self, term: str) -> list[str]:
        """Return the term followed by its prefix generalisations."""
        return [
            term,
            *(term[:n] + WILDCARD for n in self.prefix_lengths if len(term) > n),
        ]

    def all_forms(self, terms: set[str]) -> set[str]:
        """Return the union of `forms` over all the given terms."""
        prefix_sets = (
            {term[:n] for term in terms if len(term) > n} for n in self.prefix_lengths
        )
        return terms | {
            prefix + WILDCARD for prefixes in prefix_sets for prefix in prefixes
        }


def sanitise(
    documents: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each document's `doc_id`, masked `spans` in text order, and `sanitised` text.

    A span has a `kind` (an identifier kind or `inferred`), `start` and `end` offsets in code points,
    and a `replacement`. A disclosing term is masked throughout each document in which it co-occurs
    with its entity, so documents without identifiers are never changed.

    Null text is treated as empty. Every row counts as a document, including duplicates and null ids.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    is_flagged = F.col("text").rlike(PREFILTER_PATTERN)
    flagged_docs = written(
        texts.filter(is_flagged).withColumn("row", F.monotonically_increasing_id())
    )
    disclosing_forms = find_disclosing_forms(flagged_docs, texts, config)

    def mask_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, forms in rows:
            spans = _find_sensitive_spans(text, set(forms or ()), config)
            yield doc_id, spans, mask_spans(text, spans)

    docs_with_forms = flagged_docs.join(disclosing_forms, "row", "left").select(
        "doc_id", "text", "forms"
    )
    masked = map_rows(
        docs_with_forms,
        mask_documents,
        f"doc_id long, spans {SPANS_SCHEMA}, sanitised string",
    )
    return masked.union(
        texts.filter(~is_flagged).select("doc_id", F.array().cast(SPANS_SCHEMA), "text")
    )


def find_disclosing_forms(
    flagged_docs: DataFrame, corpus: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Return the `forms` that disclose an entity in each flagged `row`, omitting rows with none.

    The co-occurrence count of an entity and a form is bounded by the lower of their document
    frequencies. Pairs that are safe even at that bound are pruned before counting, which does not
    affect the result.
    """

    def extract_row_forms(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_id, text in rows:
            yield row_id, list(_extract_forms(text, config))

    mentions = written(_find_recurring_mentions(flagged_docs, config))
    docs_with_mentions = flagged_docs.join(mentions, "row", "left_semi").select(
        "row", "text"
    )
    forms_per_doc = written(
        map_rows(docs_with_mentions, extract_row_forms, "row long, forms array<string>")
    )
    forms = forms_per_doc.select("row", F.explode("forms").alias("form"))
    frequencies = _compute_document_frequencies(corpus, config)
    recurring_forms = frequencies.filter(F.col("with_form") >= config.min_documents)
    cooccurrences = salted_join(
        forms, recurring_forms, ["form"], spread_by=["row"]
    ).join(mentions, "row")

    pair_keys = ["entity", "form"]
    corpus_size = corpus.count()
    upper_bound = F.least("with_entity", "with_form")
    candidates = written(
        cooccurrences.filter(
            _meets_disclosure_threshold(upper_bound, corpus_size, config)
        )
    )
    pair_counts = candidates.groupBy(*pair_keys, "with_entity", "with_form").count()
    disclosing_pairs = pair_counts.filter(
        _meets_disclosure_threshold(F.col("count"), corpus_size, config)
    ).select(*pair_keys)
    matches = salted_join(
        candidates, written(disclosing_pairs), pair_keys, "left_semi", spread_by=["row"]
    )
    return matches.groupBy("row").agg(F.collect_set("form").alias("forms"))


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span in the text. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for _, start, end, replacement in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _meets_disclosure_threshold(
    pair_count: Column, corpus_size: int, config: DisclosureConfig
) -> Column:
    """Check PMI >= threshold * IC, using PMI = IC - surprisal of the entity given the term."""
    information_content = F.log(corpus_size / F.col("with_entity"))
    surprisal = F.log(F.col("with_form") / pair_count)
    has_min_support = pair_count >= config.min_documents
    return (
        has_min_support
        & (information_content > 0)
        & (surprisal <= (1 - config.threshold) * information_content)
    )


def _find_recurring_mentions(
    flagged_docs: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Return (`row`, `entity`) pairs whose document frequency `with_entity` reaches `min_documents`.

    Entities that appear in exactly the same documents are disclosed by the same forms, so only the
    lowest is kept as a representative. Duplicates of a long address list therefore produce no more
    pairs than duplicates of a single address.
    """

    def extract_entities(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_id, text in rows:
            yield from {
                (row_id, identifier.entity) for identifier in find_identifiers(text)
            }

    texts = flagged_docs.select("row", "text")
    mentions = written(map_rows(texts, extract_entities, "row long, entity string"))
    rows_hash = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "row")) for seed in range(2))
    )
    entities = (
        mentions.groupBy("entity")
        .agg(F.count("*").alias("with_entity"), rows_hash.alias("rows_hash"))
        .filter(F.col("with_entity") >= config.min_documents)
        .groupBy("with_entity", "rows_hash")
        .agg(F.min("entity").alias("entity"))
    )
    return salted_join(
        mentions, entities.drop("rows_hash"), ["entity"], spread_by=["row"]
    )


def _compute_document_frequencies(
    corpus: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Compute the document frequency (`with_form`) of every term and generalisation in the corpus."""

    def count_forms(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = Counter()
        for (text,) in rows:
            counts.update(_extract_forms(text, config))
            if len(counts) > MAX_TERMS_IN_MEMORY:
                yield from counts.items()
                counts = Counter()
        yield from counts.items()

    partial_counts = map_rows(
        corpus.select("text"),
        count_forms,
        "form string, count long",
        SMALL_ROWS_PER_BATCH,
    )
    return partial_counts.groupBy("form").agg(F.sum("count").alias("with_form"))


def _extract_forms(text: str, config: DisclosureConfig) -> set[str]:
    """Return the distinct lowercased terms of the full text and their generalisations."""
    return config.all_forms(set(map(str.lower, set(TERM_PATTERN.findall(text)))))


def _find_non_identifier_terms(
    text: str, identifiers: list[Identifier]
) -> Iterator[re.Match]:
    """Return the term matches that do not overlap any identifier."""
    identifier_mask = bytearray(len(text))
    for _, start, end, _ in identifiers:
        identifier_mask[start:end] = b"\1" * (end - start)
    return (
        term
        for term in TERM_PATTERN.finditer(text)
        if identifier_mask.find(1, *term.span()) < 0
    )


def _find_sensitive_spans(
    text: str, disclosing_forms: set[str], config: DisclosureConfig
) -> list[Span]:
    identifiers = find_identifiers(text)
    spans = [
        (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in identifiers
    ]
    for term in (
        _find_non_identifier_terms(text, identifiers) if disclosing_forms else ()
    ):
        if term[0].lower() in disclosing_forms:
            safe_forms = (
                form
                for form in config.forms(term[0].lower())
                if form not in disclosing_forms
            )
            spans.append((INFERRED, *term.span(), next(safe_forms, REMOVED)))
    return sorted(spans, key=lambda span: span[1])
