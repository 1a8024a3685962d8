"""Extracts the main text of web pages with a recurrent block labeller.

Following Leonhardt, Anand and Khosla (2020), a bidirectional LSTM processes the tag paths and
words of a page's blocks in order, so each block is classified with the whole page as context. The
model has about 30,000 weights and is serialised in the task closure; no shuffle is needed.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.llm import lstm
from chartmill.llm.batches import map_rows
from chartmill.llm.expressions import text_or_empty
from chartmill.llm.html_blocks import VECTOR_SIZE, vectorize_blocks, extract_blocks
from chartmill.llm.practice_pages import generate_synthetic_pages

MAX_TRAINING_PAGES = 3000
# An inference batch is flushed once it reaches this many pages or characters.
PAGES_AT_ONCE, CHARS_AT_ONCE = 1000, 4_000_000


def train_labeller(
    labelled_pages: DataFrame, max_pages: int = 4000, epochs: int = 6, seed: int = 0
) -> lstm.Labeller:
    """Train a labeller on rows of `html` and the expected main `text`, with one block per line.

    At most `max_pages` full pages are sampled by hash, and only their labelled block vectors are
    collected to the driver. Raises `ValueError` if the sample contains no blocks.
    """

    def iter_training_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for html, text in rows:
            blocks = extract_blocks(html)
            labels = np.zeros(len(blocks), bool)
            matcher = SequenceMatcher(
                None, [b.text for b in blocks], text.split("\n"), False
            )
            for start, _, length in matcher.get_matching_blocks():
                labels[start : start + length] = True
            yield vectorize_blocks(blocks).tobytes(), labels.tobytes()

    pages = labelled_pages.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    num_partitions = labelled_pages.sparkSession.sparkContext.defaultParallelism
    sample = pages.orderBy(F.xxhash64(F.lit(seed), "html", "text")).limit(max_pages)
    examples = map_rows(
        sample.repartition(num_partitions),
        iter_training_examples,
        "vectors binary, labels binary",
    )
    rows = sorted(row for row in examples.collect() if row.labels)
    if not rows:
        raise ValueError("No labelled page has any text to learn from.")
    vectors = [
        np.frombuffer(row.vectors, np.uint8).reshape(-1, VECTOR_SIZE) for row in rows
    ]
    return lstm.fit(
        vectors, [np.frombuffer(row.labels, bool) for row in rows], epochs, seed
    )


def default_labeller(spark: SparkSession) -> lstm.Labeller:
    """Train a labeller on synthetic pages only. This takes several seconds."""
    return train_labeller(generate_synthetic_pages(spark, MAX_TRAINING_PAGES))


def extract_main_text(pages: DataFrame, labeller: lstm.Labeller) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` from its `html`, `n_blocks` and `n_kept`.

    The text is the content blocks in page order, joined by newlines. It is empty if the page is
    null, empty or all boilerplate. Pages are processed independently and never truncated, so
    duplicate rows get the same text, and `page_id` and `url` may be null.
    """

    def label_batch(batch: list[tuple]) -> Iterator[tuple]:
        batch_logits = labeller.logits([vectors for *_, vectors in batch])
        for (page_id, url, texts, _), logits in zip(batch, batch_logits):
            content_texts = list(compress(texts, logits > 0))
            yield page_id, url, "\n".join(content_texts), len(texts), len(content_texts)

    def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
        batch, batch_chars = [], 0
        for page_id, url, html in rows:
            blocks = extract_blocks(html)
            batch.append(
                (
                    page_id,
                    url,
                    [block.text for block in blocks],
                    vectorize_blocks(blocks),
                )
            )
            batch_chars += len(html)
            if len(batch) >= PAGES_AT_ONCE or batch_chars >= CHARS_AT_ONCE:
                yield from label_batch(batch)
                batch, batch_chars = [], 0
        yield from label_batch(batch)

    rows = pages.select(
        "page_id", F.col("url").cast("string"), text_or_empty("html").alias("html")
    )
    schema = "page_id long, url string, text string, n_blocks long, n_kept long"
    return map_rows(rows, extract, schema)
