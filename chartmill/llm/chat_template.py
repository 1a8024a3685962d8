"""Formats canonical turns as training text with a loss mask, and parses that text back into turns.

Special tokens in the content are escaped to prevent injection: a backslash is inserted after their
first character, and literal backslashes are doubled. Formatting is a column expression and needs
no shuffle.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.llm.batches import map_rows
from chartmill.llm.chat_layouts import Turn
from chartmill.llm.expressions import record, text_or_empty

LAST_BLOCK = 2**63 - 1

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `start`, role, `separator`, text, `end`.

    The loss covers only text from `trained_roles`. `reserved` lists the model's other special
    tokens, which are escaped like the three delimiters.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        delimiters = (self.start, self.separator, self.end)
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two or more characters, and no backslash."
            )
        # Otherwise a text suffix and a delimiter prefix could combine to form another delimiter.
        if len(set(delimiters)) < 3 or any(
            a[0] in b[1:] for a in delimiters for b in delimiters
        ):
            raise ValueError(
                "The marks must differ, and have their first characters only there."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All special tokens that need escaping."""
        return (self.start, self.separator, self.end, *self.reserved)

    def escaped(self, text: Column) -> Column:
        """Escape special tokens and backslashes in the text, treating null as empty."""
        lookahead = "|".join(map(re.escape, ("\\", *self.controls)))
        return F.regexp_replace(text_or_empty(text), f"(?s)(?={lookahead})(.)", r"$1\\")

    def parse(self, formatted_text: str) -> Iterator[Turn]:
        """Parse formatted text back into its original turns."""
        *turns, trailing = formatted_text.split(self.end)
        for turn in turns:
            header, separator, text = turn.partition(self.separator)
            if not (separator and header.startswith(self.start)):
                raise ValueError(f"A turn lacks its marks: {turn[:80]!r}")
            yield unescape(header.removeprefix(self.start)), unescape(text)
        if trailing:
            raise ValueError(f"There is text after the last turn: {trailing[:80]!r}")


def unescape(text: str) -> str:
    """Reverse the escaping applied by `ChatTemplate.escaped`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def format_turns(
    normalized_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row's `turns` as `text` and a `loss_mask`, keeping `conv_id` and `part`.

    The mask lists consecutive spans of the text, each with a `length` in code points and a
    `trained` flag, so the texts and masks of parts can simply be concatenated. A null role or text
    is treated as empty, and a row with null or no turns gets an empty text and mask.
    """

    def build_spans(turn: Column) -> Column:
        role = template.escaped(turn["role"])
        header = F.concat(F.lit(template.start), role, F.lit(template.separator))
        is_trained = text_or_empty(turn["role"]).isin(list(template.trained_roles))
        return F.array(
            record(text=header, trained=F.lit(False)),
            record(text=template.escaped(turn["text"]), trained=is_trained),
            record(text=F.lit(template.end), trained=F.lit(False)),
        )

    def to_mask_entry(span: Column) -> Column:
        return record(length=F.length(span["text"]), trained=span["trained"])

    spans = F.flatten(F.transform(F.coalesce("turns", F.array()), build_spans))
    return normalized_df.select("conv_id", "part", spans.alias("runs")).select(
        "conv_id",
        "part",
        F.array_join("runs.text", "").alias("text"),
        F.transform("runs", to_mask_entry).alias("loss_mask"),
    )


def join_parts(formatted_df: DataFrame, parts_per_row: int = 512) -> DataFrame:
    """Concatenate each conversation's parts into rows of at most `parts_per_row` parts.

    Parts are ordered by number, nulls last, with ties broken by text. The new `part` is a struct
    sort key for a conversation's rows. Each block of part numbers is aggregated separately, so very
    long conversations spread across tasks. A null `conv_id` is treated like any other ID.
    """
    block = F.coalesce(F.floor(F.col("part") / parts_per_row), F.lit(LAST_BLOCK))
    index = (
        F.row_number().over(
            Window.partitionBy("conv_id", "block").orderBy("part", "text")
        )
        - 1
    )
    return (
        formatted_df.select(
            "conv_id", "part", "text", "loss_mask", block.alias("block")
        )
        .withColumn("place", index)
        .groupBy(
            "conv_id",
            "block",
            F.floor(F.col("place") / parts_per_row).alias("overflow"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "text", "loss_mask"))).alias(
                "parts"
            )
        )
        .select(
            "conv_id",
            F.struct("block", "overflow").alias("part"),
            F.array_join("parts.text", "").alias("text"),
            F.flatten("parts.loss_mask").alias("loss_mask"),
        )
    )


def audit_formatted_text(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted text and compute counts and digests of each conversation's content.

    `turns_sha256` covers role, newline, text and newline for every parsed turn. `loss_chars` and
    `loss_sha256` cover the unescaped trained spans. Hashing is sequential, so a single task
    processes each conversation, streaming it one row at a time.
    """

    def audit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = total_chars = 0
            for _, text, mask in parts:
                total_chars += len(text)
                for role, content in template.parse(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for content in _iter_trained_spans(text, mask):
                    loss_hash.update(content.encode())
                    loss_chars += len(content)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars

    sort_keys = ("conv_id", F.col("part").asc_nulls_last(), "text")
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(*sort_keys)
    schema = """
        conv_id long, n_turns long, turns_sha256 string,
        loss_chars long, loss_sha256 string, formatted_chars long
    """
    return map_rows(
        sorted_df.select("conv_id", "text", "loss_mask"), audit_partition, schema
    )


def _iter_trained_spans(text: str, mask: Iterable[dict]) -> Iterator[str]:
    start = 0
    for span in mask:
        if span["trained"]:
            yield unescape(text[start : start + span["length"]])
        start += span["length"]
