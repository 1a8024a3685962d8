"""Normalizes chat, instruction and prompt datasets of any known layout to canonical turns.

A JSON record's schema fingerprint is a hash of its nested field paths. The first time a task sees
a fingerprint, it selects the declared layout that matches the most paths and caches it for later
records with that fingerprint. To support a new dataset, declare a `Layout`.
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from chartmill.llm.batches import map_rows

PARAGRAPH_BREAK = "\n\n"
SCHEMA_CACHE_SIZE = 10_000

Turn = tuple[str, str]


@dataclass(frozen=True)
class TurnRule:
    """A rule for extracting turns. Paths look like `message.parts[]`, where `[]` expands a list.

    The rule yields one turn per object at `each` (by default the record itself), and the other
    paths are relative to it. The role comes from `role_at` if set, otherwise `role`. The text joins
    the non-empty values at the `text` paths. An `optional` turn is skipped if its text is empty.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str = ""
    each: str = ""
    optional: bool = False

    def paths_read(self, paths: Collection[str]) -> int:
        """Count the schema paths this rule matches, returning 0 if it does not apply."""
        prefix = f"{self.each}." if self.each else ""
        matches = sum(prefix + path in paths for path in self.text)
        return (
            (matches + 1) * (prefix + self.role_at in paths)
            if self.role_at and matches
            else matches
        )

    def turns(self, record: object) -> Iterator[Turn]:
        """Extract this rule's turns from a record. A null or missing role or text becomes empty."""
        for item in _get_values_at_path(record, self.each):
            role = (
                "".join(_iter_texts_at_path(item, self.role_at))
                if self.role_at
                else self.role
            )
            text = PARAGRAPH_BREAK.join(
                part for path in self.text for part in _iter_texts_at_path(item, path)
            )
            if text or not self.optional:
                yield role, text


@dataclass(frozen=True)
class Layout:
    """The extraction rules, in turn order, and role aliases for one family of datasets."""

    name: str
    rules: tuple[TurnRule, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def narrowed_to(self, paths: Collection[str]) -> "Layout":
        """Return a copy of the layout with only the rules that apply to a schema."""
        return Layout(
            self.name, tuple(r for r in self.rules if r.paths_read(paths)), self.roles
        )

    def turns(self, record: object) -> list[Turn]:
        """Extract the record's turns and map their roles to canonical names."""
        raw_turns = (turn for rule in self.rules for turn in rule.turns(record))
        return [(self.roles.get(role, role), text) for role, text in raw_turns]


_SYSTEM_RULE = TurnRule(("system", "system_prompt"), "system", optional=True)
_CONTENT_PATHS = ("content", "content[].text", "text")
_SPEAKER_ROLES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_RULE, TurnRule(_CONTENT_PATHS, role_at="role", each="messages[]")),
    ),
    Layout(
        "speakers",
        (_SYSTEM_RULE, TurnRule(("value",), role_at="from", each="conversations[]")),
        _SPEAKER_ROLES,
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_RULE,
            TurnRule(("instruction", "input", "context"), "user"),
            TurnRule(("output", "response"), "assistant"),
        ),
    ),
    Layout(
        "prompt",
        (
            _SYSTEM_RULE,
            TurnRule(("prompt", "question"), "user"),
            TurnRule(("completion", "response", "answer"), "assistant"),
        ),
    ),
    Layout("one_message", (TurnRule(_CONTENT_PATHS, role_at="role"),)),
    Layout(
        "authored_message", (TurnRule(("content.parts[]",), role_at="author.role"),)
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON `record` into `fingerprint`, `layout` and `turns`, by `conv_id` and `part`.

    A conversation may be one record, or several numbered by `part`. A record that matches no layout
    is kept with null layout and turns; null or invalid JSON also gets a null fingerprint.
    Duplicate rows are preserved, and no shuffle is needed.
    """

    def normalize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        layout_cache: dict[str, Layout | None] = {}
        for conv_id, part, raw_json in rows:
            try:
                record = json.loads(raw_json or "")
            except (ValueError, RecursionError):
                yield conv_id, part, None, None, None
                continue
            paths = extract_field_paths(record)
            fingerprint = schema_fingerprint(paths)
            if fingerprint not in layout_cache:
                layout_cache = (
                    layout_cache if len(layout_cache) < SCHEMA_CACHE_SIZE else {}
                )
                layout_cache[fingerprint] = choose_layout(paths, layouts)
            layout = layout_cache[fingerprint]
            parsed = (layout.name, layout.turns(record)) if layout else (None, None)
            yield conv_id, part, fingerprint, *parsed

    keys = (F.col(name).cast("long") for name in ("conv_id", "part"))
    turns_ddl = "turns array<struct<role: string, text: string>>"
    schema = f"conv_id long, part long, fingerprint string, layout string, {turns_ddl}"
    return map_rows(records.select(*keys, "record"), normalize_partition, schema)


def build_schema_report(normalized_df: DataFrame) -> DataFrame:
    """Report each fingerprint's layout, if any, count of `records` and `example` conversation."""
    return normalized_df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records"), F.min("conv_id").alias("example")
    )


def extract_field_paths(record: object) -> set[str]:
    """Return the paths of all scalar values in a parsed record, including nulls."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += (
                (f"{path}.{name}" if path else name, item)
                for name, item in value.items()
            )
        elif isinstance(value, list):
            stack += ((f"{path}[]", item) for item in value)
        else:
            paths.add(path)
    return paths


def schema_fingerprint(paths: Collection[str]) -> str:
    """Hash the field paths, ignoring field order, values and list lengths."""
    return xxh64_hexdigest(json.dumps(sorted(paths)).encode())


def choose_layout(
    paths: Collection[str], layouts: Sequence[Layout] = LAYOUTS
) -> Layout | None:
    """Return the layout matching the most paths (the first on a tie), or None if none match."""

    def count_matched_paths(layout: Layout) -> int:
        return sum(rule.paths_read(paths) for rule in layout.rules)

    best = max(
        filter(count_matched_paths, layouts), key=count_matched_paths, default=None
    )
    return best and best.narrowed_to(paths)


def _get_values_at_path(root: object, path: str) -> list:
    values = [root]
    for segment in filter(None, path.split(".")):
        name = segment.removesuffix("[]")
        values = [
            value[name] for value in values if isinstance(value, dict) and name in value
        ]
        if name != segment:
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _iter_texts_at_path(root: object, path: str) -> Iterator[str]:
    """Yield non-empty scalars at a path as text. Lone surrogates, invalid in UTF-8, become `?`."""
    for value in _get_values_at_path(root, path):
        if isinstance(value, (bool, int, float)):
            yield json.dumps(value)
        elif value and isinstance(value, str):
            yield value.encode(errors="replace").decode()
