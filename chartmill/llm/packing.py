"""Packs tokenised documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) is online. It counts the open windows at each fill level and
places each document to minimise the sum of squared counts. This keeps a range of gap sizes
available, so most windows are eventually closed by an exact fit without splitting documents.

Each partition is tokenised and packed as one stream in a single pass. There is no shuffle, no
sequence spans two tasks, and each task holds only a bounded number of open windows.
"""

import os
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chartmill.llm.expressions import text_or_empty
from chartmill.llm.tokenizing import Encoder, shared_encoder

ID_TYPE = np.dtype("<u4")
# Encoding uses roughly ten times as much memory as the input text.
TEXT_BYTES_PER_BATCH = 2 * 2**20
SEQUENCES_PER_BATCH = 256
SEQUENCE_SCHEMA = """
    sequence_id long, phase long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold up to `window` tokens, and documents end with `end_id`.

    When a stream ends or `max_open` windows are open, the fullest are filled by splitting documents
    from the emptiest. Gaps smaller than `least_cut` do not justify a split and are left as padding.
    """

    window: int = 4096
    end_id: int = 2
    least_cut: int = 32
    max_open: int = 2048

    def __post_init__(self):
        if min(self.window, self.least_cut, self.max_open) < 1:
            raise ValueError("window, least_cut and max_open must be at least 1.")


class Piece(NamedTuple):
    """A contiguous slice of token ids from a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


def get_default_tokenizer_file() -> str:
    """Return the path of the word-level BPE tokenizer under `$TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass a tokenizer file, or set TOKENIZER_DIR to the folder that has it."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
    phase: Column | None = None,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per sequence.

    Columns are `sequence_id`, `phase`, `n_tokens`, `ids` and `pieces`. `ids` holds unpadded
    little-endian uint32 token ids. Only consecutive rows with the same `phase` (a number such as a
    curriculum step) can share a sequence.

    Null text is treated as empty and encodes to just the end id. A document longer than a window
    fills whole windows first. Every row is packed, even if its id is null or duplicated.
    """
    tokenizer_json = Path(tokenizer_file or get_default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    row_type = to_arrow_type(StructType.fromDDL(SEQUENCE_SCHEMA))

    def generate_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoded = _encode_documents(
            batches, shared_encoder(tokenizer_bc.value), packing.end_id
        )
        counter = count()
        for (partition, phase_id), rows in groupby(encoded, itemgetter(0)):
            for window in pack_stream(map(itemgetter(1), rows), packing):
                yield _build_sequence_row(
                    partition << 32 | next(counter), phase_id, window
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = generate_sequences(batches)
        while rows := list(islice(sequences, SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return documents.select(
        F.spark_partition_id().alias("partition"),
        (F.lit(0) if phase is None else phase).cast("long").alias("phase"),
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
    ).mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with `ids` sliced to that piece's tokens.

    Each row includes the piece's `doc_id`, `start`, `length`, `doc_tokens` and `offset`.
    """
    id_bytes = ID_TYPE.itemsize
    piece_ids = F.substring(
        "ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    pieces_df = sequences.select("sequence_id", "phase", "ids", F.inline("pieces"))
    return pieces_df.withColumn("ids", piece_ids)


def pad_token_ids(packing: PackingConfig = PackingConfig(), pad_id: int = 0) -> Column:
    """Pad a sequence's `ids` to the window size, unless its token count is a power of two."""
    pad_bytes = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = F.rpad("ids", packing.window * ID_TYPE.itemsize, pad_bytes)
    return F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)


def pack_stream(
    documents: Iterable[Piece], packing: PackingConfig
) -> Iterator[list[Piece]]:
    """Pack a stream of documents, yielding each window as soon as it is closed."""
    window_size = packing.window
    level_counts = np.zeros(window_size + 1, np.int64)
    open_windows: dict[int, list[list[Piece]]] = defaultdict(list)
    for piece in documents:
        while len(piece.ids) > window_size:
            head, piece = piece.cut(window_size)
            yield [head]
        level = find_best_fill_level(level_counts, len(piece.ids))
        window = open_windows[level].pop() if level else []
        level_counts[level] -= level > 0
        # Copy the ids, because a view would keep a long document's entire array in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == window_size:
            yield window
            continue
        open_windows[level].append(window)
        level_counts[level] += 1
        if level_counts.sum() >= packing.max_open:
            yield from _flush_open_windows(open_windows, packing)
            level_counts[:], open_windows = 0, defaultdict(list)
    yield from _flush_open_windows(open_windows, packing)


def find_best_fill_level(level_counts: np.ndarray, length: int) -> int:
    """Return the fill level where adding `length` tokens minimises the sum of squared counts.

    `level_counts[h]` is the number of open windows holding h tokens. Level 0 opens a new window,
    full windows are not counted, and ties go to the higher level.
    """
    cost_delta = 2 * level_counts[length:] + 1
    cost_delta[-1] = 0
    open_counts = level_counts[1 : len(cost_delta)]
    cost_delta[1:] += np.where(
        open_counts > 0, 1 - 2 * open_counts, np.iinfo(np.int32).max
    )
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def _flush_open_windows(
    open_windows: dict[int, list[list[Piece]]], packing: PackingConfig
) -> Iterator[list[Piece]]:
    """Close all open windows, filling gaps in the fullest with tokens from the emptiest."""
    windows = deque(
        window for level in sorted(open_windows) for window in open_windows[level]
    )
    while windows:
        window = windows.pop()
        gap = packing.window - sum(len(piece.ids) for piece in window)
        while windows and gap >= packing.least_cut:
            head, tail = windows[0].pop().cut(gap)
            window.append(head)
            gap -= len(head.ids)
            if len(tail.ids):
                windows[0].append(tail)
            elif not windows[0]:
                windows.popleft()
        yield window


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[tuple, Piece]]:
    """Tokenise each document into one piece, keyed by its stream's (partition, phase)."""
    end_token = np.array([end_id], ID_TYPE)
    for batch in batches:
        chunk_ids = (
            pc.binary_length(batch["text"]).to_numpy().cumsum() // TEXT_BYTES_PER_BATCH
        )
        for start, n_rows in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            chunk = batch.slice(start, n_rows)
            keys = zip(
                *(chunk[name].to_pylist() for name in ("partition", "phase", "doc_id"))
            )
            for (partition, phase, doc_id), tokens in zip(
                keys, encoder.encode(chunk["text"])
            ):
                ids = np.concatenate([tokens.values.to_numpy(), end_token])
                yield (partition, phase), Piece(doc_id, 0, len(ids), ids)


def _build_sequence_row(
    sequence_id: int, phase: int | None, window: list[Piece]
) -> tuple:
    pieces, offset = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    ids = np.concatenate([piece.ids for piece in window], dtype=ID_TYPE)
    return sequence_id, phase, offset, ids.tobytes(), pieces
