"""Heuristic quality filtering using threshold rules compiled into a single column expression.

The rules are similar to those in Rae et al. (2021, appendix A). They run in the scan stage, with no
shuffle or Python UDFs, and take O(n log n) time for a text of n words.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.expressions import (
    WHITESPACE_CHARS,
    bind,
    lines,
    ratio,
    record,
    text_or_empty,
    words,
)

WINDOW_DOUBLINGS = 3
REPEAT_WINDOW = 2**WINDOW_DOUBLINGS
SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*[-*•·‣◦]"
# Most text is lowercase letters and whitespace, so strip those before counting other characters.
LOWERCASE_OR_SPACE_PATTERN = r"[a-z\x20\t\n\x0B\f\r]+"

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for with as was be by this are from have",
    "de": "der die das und den dem des ein eine ist nicht mit von zu auf für im als sich",
    "fr": "le la les de des du un une et est que qui pour dans sur par avec",
    "es": "el la los las de del que y en un una por para con se no al",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())


@dataclass(frozen=True)
class Rule:
    """A rule requiring `measure`, a field of `measures`, to be between `least` and `most`.

    Ratios are unreliable for short texts, so those with fewer than `from_words` words are exempt.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def broken_by(self, metrics: Column) -> Column:
        """Return whether a text with these metrics fails the rule."""
        value = metrics[self.measure]
        too_low = F.lit(False) if self.least is None else value < self.least
        too_high = F.lit(False) if self.most is None else value > self.most
        return (metrics["n_words"] >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_words", "repeat_word_ratio", most=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "mean_word_length", least=2, most=15),
    Rule("symbols", "symbols_per_word", most=0.25),
    Rule("few_letters", "letter_ratio", least=0.5),
    Rule("capitals", "capital_ratio", most=0.5),
    Rule("few_stop_words", "stop_word_ratio", least=0.04, from_words=50),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
    Rule("bullet_lines", "bullet_line_ratio", most=0.9),
    Rule("cut_off_lines", "ellipsis_line_ratio", most=0.5),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, all `measures` fields, `failed_rules` names and `kept` flag.

    Null text has no words, and all its ratios are 0. Rows are evaluated independently, so
    duplicates get the same result, and empty input produces empty output.
    """
    assessed_df = documents.select(
        "doc_id", verdict(F.col("text"), rules, stop_words).alias("verdict")
    )
    return assessed_df.select(
        "doc_id", "verdict.measures.*", "verdict.failed_rules", "verdict.kept"
    )


def filter_passing_documents(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns regardless of name."""
    return documents.filter(verdict(F.col("text"), rules, stop_words)["kept"])


def verdict(text: Column, rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    """Compile the rules into a struct of `measures`, `failed_rules` and `kept`."""

    def evaluate_rules(metrics: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.broken_by(metrics), rule.name) for rule in rules)
        )
        failed_rules = F.array_compact(rule_names.cast("array<string>"))
        return record(
            measures=metrics, failed_rules=failed_rules, kept=F.size(failed_rules) == 0
        )

    return bind(measures(text, stop_words), evaluate_rules)


def measures(text: Column, stop_words: Collection[str] = ALL_STOP_WORDS) -> Column:
    """Return a struct of the counts and ratios that rules can test. Blank lines are ignored."""
    text = text_or_empty(text)
    max_bytes = max((len(word.encode()) for word in stop_words), default=0)

    def is_stop_word(word: Column) -> Column:
        return (F.octet_length(word) <= max_bytes) & F.lower(word).isin(
            sorted(stop_words)
        )

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    def compute_counts(parsed: Column) -> Column:
        tokens = parsed["words"]
        text_lines = parsed["lines"]
        other_chars = parsed["unusual"]
        return record(
            n_words=F.size(tokens),
            word_chars=F.length(F.array_join(tokens, "")),
            n_symbols=F.regexp_count(other_chars, F.lit(SYMBOL_PATTERN)),
            n_dup_lines=F.size(text_lines) - F.size(F.array_distinct(text_lines)),
            n_repeat_words=_count_words_in_repeated_windows(tokens),
            n_lines=F.size(text_lines),
            non_letters=F.regexp_count(other_chars, F.lit(r"[^\p{L}\p{M}]")),
            capitals=F.regexp_count(other_chars, F.lit(r"\p{Lu}")),
            stop_words=F.size(F.filter(tokens, is_stop_word)),
            bullet_lines=F.size(
                F.filter(text_lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            ellipsis_lines=F.size(F.filter(text_lines, ends_with_ellipsis)),
        )

    def compute_metrics(counts: Column) -> Column:
        fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "n_lines",
        )
        n_letters = counts["word_chars"] - counts["non_letters"]
        return record(
            **{name: counts[name].cast("long") for name in fields},
            mean_word_length=ratio(counts["word_chars"], counts["n_words"]),
            repeat_word_ratio=ratio(counts["n_repeat_words"], counts["n_words"]),
            symbols_per_word=ratio(counts["n_symbols"], counts["n_words"]),
            stop_word_ratio=ratio(counts["stop_words"], counts["n_words"]),
            letter_ratio=ratio(n_letters, counts["word_chars"]),
            capital_ratio=ratio(counts["capitals"], n_letters),
            dup_line_ratio=ratio(counts["n_dup_lines"], counts["n_lines"]),
            bullet_line_ratio=ratio(counts["bullet_lines"], counts["n_lines"]),
            ellipsis_line_ratio=ratio(counts["ellipsis_lines"], counts["n_lines"]),
        )

    parsed = record(
        words=words(text),
        lines=F.filter(
            lines(text), lambda line: F.ltrim(line, F.lit(WHITESPACE_CHARS)) != ""
        ),
        unusual=F.regexp_replace(text, LOWERCASE_OR_SPACE_PATTERN, ""),
    )
    return bind(bind(parsed, compute_counts), compute_metrics)


def _count_words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams of length `REPEAT_WINDOW`.

    Most texts have no duplicate n-gram hashes and skip the sort. For the rest, sorting by hash
    makes duplicates adjacent, and their words are then compared to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in range(REPEAT_WINDOW)]

    def is_same_ngram(left: Column, right: Column) -> Column:
        same_words = F.array(*get_ngram(left["start"])) == F.array(
            *get_ngram(right["start"])
        )
        return left["hash"].eqNullSafe(right["hash"]) & same_words

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            before = F.get(sorted_entries, index - 1)
            after = F.get(sorted_entries, index + 1)
            return is_same_ngram(entry, before) | is_same_ngram(entry, after)

        return F.sort_array(F.filter(sorted_entries, has_duplicate)["start"])

    def count_covered_words(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda value, start: record(hash=value, start=start)
        )
        return F.aggregate(
            bind(F.sort_array(entries), find_duplicate_starts),
            record(words=F.lit(0), last=F.lit(-REPEAT_WINDOW)),
            lambda acc, start: record(
                words=acc["words"] + F.least(start - acc["last"], F.lit(REPEAT_WINDOW)),
                last=start,
            ),
            lambda acc: acc["words"],
        )

    def count_if_duplicates(hashes: Column) -> Column:
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            count_covered_words(hashes),
        )

    n_repeated = F.when(
        F.size(tokens) > REPEAT_WINDOW, bind(_hash_windows(tokens), count_if_duplicates)
    )
    return F.coalesce(n_repeated, F.lit(0))


def _hash_windows(tokens: Column) -> Column:
    """Hash every n-gram of length `REPEAT_WINDOW`, hashing each word only once.

    Each pass combines the hashes of two adjacent n-grams, doubling the n-gram length.
    """

    def combine_hashes(hashes: Column, length: int) -> Column:
        n_windows = F.size(hashes) - length
        halves = F.slice(hashes, 1, n_windows), F.slice(hashes, length + 1, n_windows)
        return F.zip_with(
            *halves, lambda left, right: left.bitwiseXOR(F.shiftleft(right, length))
        )

    hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    for step in range(WINDOW_DOUBLINGS):
        hashes = bind(hashes, partial(combine_hashes, length=2**step))
    return hashes
