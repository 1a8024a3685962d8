"""Document fingerprints as invertible Bloom lookup tables (IBLTs) over paragraph digests.

Each digest is added to three cells, one per row of the table. Subtracting the tables of two
versions cancels their shared paragraphs, and peeling the pure cells (those with a single digest)
recovers the paragraphs that differ (Eppstein, Goodrich, Uyeda and Varghese, 2011). A table only
needs to be sized for the difference, so fingerprint size is bounded regardless of document length.

Everything here is a column expression, with no shuffles or Python UDFs. A table is stored as a
sorted array of its non-empty cells, and each operation on it costs one sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.expressions import bind, record, stretch, text_or_empty

SKETCH_DEPTH = 3
WIDTH_GROWTH_FACTOR = 4
# Widths grow to over 10^13 cells, far beyond the number of paragraphs that a text can have.
MAX_ATTEMPTS = 22
# A large enough table peels in O(log log n) passes. Past this limit, retry with a wider table.
MAX_PEEL_PASSES = 24

_DIGESTS_TYPE = "array<struct<digest: bigint, sign: int>>"
_DIFFERENCE_TYPE = "struct<removed: array<bigint>, added: array<bigint>, width: bigint>"


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares fingerprints with `SKETCH_DEPTH` rows of `width` cells.

    Text is split on the `separator` pattern and treated as a set of non-empty paragraphs, so order
    and duplicates are ignored. Null text is treated as empty and has no paragraphs.
    """

    width: int = 16
    separator: str = "\n"

    def __post_init__(self):
        if not 1 <= self.width <= 2**16:
            raise ValueError("The width of a fingerprint must be between 1 and 65,536.")

    def digests(self, text: Column) -> Column:
        """Return the distinct XXH64 digests of the text's paragraphs."""
        paragraphs = F.array_remove(F.split(text_or_empty(text), self.separator), "")
        return F.array_distinct(
            F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
        )

    def fingerprint(self, digests: Column) -> Column:
        """Serialize the digests' table as its width, then `cell:count:digests:checks` in hex."""

        def serialize_cell(cell: Column) -> Column:
            fields = (
                F.hex(cell[name]) for name in ("cell", "count", "digests", "checks")
            )
            return F.concat_ws(":", *fields)

        table = _sum_cell_entries(
            _build_cell_entries(_attach_sign(digests, 1), F.lit(self.width))
        )
        return F.concat_ws(
            ",", F.lit(str(self.width)), F.transform(table, serialize_cell)
        )

    def subtract(self, old_fingerprint: Column, new_fingerprint: Column) -> Column:
        """Compare two stored fingerprints without the original texts.

        Returns a struct of the `removed` and `added` digests and the `width` used, or null if the
        difference is too large to decode from these tables.
        """
        entries = F.concat(
            self._parsed(old_fingerprint, -1), self._parsed(new_fingerprint, 1)
        )
        return _peel_digests(_sum_cell_entries(entries), F.lit(self.width))

    def retry_larger(self, old_digests: Column, new_digests: Column) -> Column:
        """Like `subtract`, but build wider tables from the digests until one fully decodes."""
        signed_digests = F.concat(
            _attach_sign(old_digests, -1), _attach_sign(new_digests, 1)
        )
        widths = F.lit(
            [
                self.width * WIDTH_GROWTH_FACTOR**attempt
                for attempt in range(1, MAX_ATTEMPTS + 1)
            ]
        )
        # A table cannot decode more digests than it has cells, and at least this many differ.
        min_diff_size = F.abs(F.size(old_digests) - F.size(new_digests))
        return F.aggregate(
            F.filter(widths, lambda width: SKETCH_DEPTH * width >= min_diff_size),
            F.lit(None).cast(_DIFFERENCE_TYPE),
            lambda acc, width: F.coalesce(
                acc,
                _peel_digests(
                    _sum_cell_entries(_build_cell_entries(signed_digests, width)), width
                ),
            ),
        )

    def _parsed(self, fingerprint: Column, sign: int) -> Column:
        def parse_cell(fields: Column) -> Column:
            values = [F.conv(fields[index], 16, -10).cast("long") for index in range(4)]
            return _build_cell(
                values[0], sign * values[1].cast("int"), values[2], values[3]
            )

        def parse_table(parts: Column) -> Column:
            serialized_cells = F.slice(parts, 2, F.size(parts))
            table = F.transform(
                serialized_cells, lambda part: bind(F.split(part, ":"), parse_cell)
            )
            width_error = F.raise_error(
                f"The fingerprint was not made with width {self.width}."
            )
            return F.when(parts[0] != str(self.width), width_error).otherwise(table)

        return bind(F.split(fingerprint, ","), parse_table)


def likeness(old_paragraph_count: Column, diff: Column) -> Column:
    """Return the Jaccard similarity of two versions' paragraph sets, or 1 if both are empty."""
    intersection_size = old_paragraph_count - F.size(diff["removed"])
    union_size = old_paragraph_count + F.size(diff["added"])
    return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def fingerprint_documents(
    documents: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, to be stored and later passed to `subtract`."""
    fingerprint = sketcher.fingerprint(sketcher.digests(F.col("text")))
    return documents.select("doc_id", fingerprint.alias("fingerprint"))


def compare_versions(
    df: DataFrame,
    base_col: str,
    other_cols: Sequence[str],
    sketcher: Sketcher = Sketcher(),
) -> DataFrame:
    """Compare the text in `base_col` with its other versions in `other_cols`.

    The result has each input `row` as a struct, the base `fingerprint`, and a `changes` array. For
    each other version, the array holds its `fingerprint`, the `removed` and `added` digests, the
    `width` that decoded them, and its Jaccard similarity to the base (`likeness`). Rows are
    compared independently, so duplicates are preserved and empty input gives an empty result.
    """
    digests = F.col("digests")
    fingerprints = F.col("fingerprints")

    def diff_against_base(version_index: Column) -> Column:
        return sketcher.subtract(fingerprints[0], fingerprints[version_index])

    def retry_if_failed(diff: Column, index: Column) -> Column:
        return F.coalesce(diff, sketcher.retry_larger(digests[0], digests[index + 1]))

    def build_change(diff: Column, index: Column) -> Column:
        return record(
            fingerprint=fingerprints[index + 1],
            **{name: diff[name] for name in ("removed", "added", "width")},
            likeness=likeness(F.size(digests[0]), diff),
        )

    return (
        df.select(
            F.struct("*").alias("row"), F.array(base_col, *other_cols).alias("texts")
        )
        .withColumn("digests", F.transform("texts", sketcher.digests))
        .withColumn("fingerprints", F.transform(digests, sketcher.fingerprint))
        .withColumn(
            "found",
            F.transform(
                F.sequence(F.lit(1), F.lit(len(other_cols))), diff_against_base
            ),
        )
        .withColumn("found", F.transform("found", retry_if_failed))
        .select(
            "row",
            fingerprints[0].alias("fingerprint"),
            F.transform("found", build_change).alias("changes"),
        )
    )


def _build_cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    """Build a cell from its index, signed count, and the XORs of its digests and checksums."""
    return record(cell=index, count=count, digests=digest_xor, checks=checksum_xor)


def _attach_sign(digests: Column, sign: int) -> Column:
    return F.transform(digests, lambda digest: record(digest=digest, sign=F.lit(sign)))


def _build_cell_entries(signed_digests: Column, width: Column) -> Column:
    """Build one unaggregated cell entry per digest and table row."""

    def hash_to_cells(item: Column) -> Column:
        digest = item["digest"]
        indices = (
            r * width + F.pmod(F.xxhash64(digest, F.lit(r)), width)
            for r in range(SKETCH_DEPTH)
        )
        return F.array(
            *(_build_cell(i, item["sign"], digest, F.xxhash64(digest)) for i in indices)
        )

    return F.flatten(F.transform(signed_digests, hash_to_cells))


def _sum_cell_entries(entries: Column) -> Column:
    """Build a table by merging entries with the same cell index and dropping empty cells."""

    def merge_cells(acc: Column, entry: Column) -> Column:
        xor_sums = (acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks"))
        return _build_cell(acc["cell"], acc["count"] + entry["count"], *xor_sums)

    def aggregate_by_cell(sorted_entries: Column) -> Column:
        def mark_group_start(entry: Column, index: Column) -> Column:
            return F.when(
                ~F.get(sorted_entries, index - 1)["cell"].eqNullSafe(entry["cell"]),
                index,
            )

        def sum_groups(starts: Column) -> Column:
            def sum_group(start: Column, group_index: Column) -> Column:
                tail_size = (
                    F.coalesce(F.get(starts, group_index + 1), F.size(sorted_entries))
                    - start
                    - 1
                )
                head = F.get(sorted_entries, start)
                tail = stretch(sorted_entries, start + 1, tail_size)
                return F.when(
                    tail_size > 0, F.aggregate(tail, head, merge_cells)
                ).otherwise(head)

            return F.transform(starts, sum_group)

        return bind(
            F.array_compact(F.transform(sorted_entries, mark_group_start)), sum_groups
        )

    cells = bind(F.sort_array(entries), aggregate_by_cell)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["checks"] != 0))


def _peel_digests(table: Column, width: Column) -> Column:
    """Decode the digests in a difference table, or return null if any cannot be recovered."""

    def peel_once(state: Column) -> Column:
        def is_pure(cell: Column) -> Column:
            return (F.abs(cell["count"]) == 1) & (
                cell["checks"] == F.xxhash64(cell["digests"])
            )

        def remove_digests(negated_digests: Column) -> Column:
            remaining = _sum_cell_entries(
                F.concat(state["table"], _build_cell_entries(negated_digests, width))
            )
            next_state = record(
                table=remaining, undone=F.concat(state["undone"], negated_digests)
            )
            return F.when(F.size(negated_digests) > 0, next_state)

        pure_cells = F.filter(state["table"], is_pure)
        return bind(bind(pure_cells, _cancelling_digests), remove_digests)

    def build_diff(state: Column) -> Column:
        def get_digests_by_sign(sign: int) -> Column:
            matches = F.filter(state["undone"], lambda item: item["sign"] == sign)
            return F.sort_array(matches["digest"])

        diff = record(
            removed=get_digests_by_sign(1),
            added=get_digests_by_sign(-1),
            width=width.cast("long"),
        )
        return F.when(F.array_size(state["table"]) == 0, diff)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_PEEL_PASSES)),
        record(table=table, undone=F.array().cast(_DIGESTS_TYPE)),
        lambda state, _: F.when(
            F.array_size(state["table"]) > 0, peel_once(state)
        ).otherwise(state),
        build_diff,
    )


def _cancelling_digests(pure_cells: Column) -> Column:
    """Return the distinct digests in pure cells, with signs negated to cancel them out."""

    def negate_digests(count: int) -> Column:
        cells = F.filter(pure_cells, lambda cell: cell["count"] == count)
        return _attach_sign(F.array_distinct(cells["digests"]), -count)

    return F.concat(negate_digests(1), negate_digests(-1))
