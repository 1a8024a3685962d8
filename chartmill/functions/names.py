"""Keys for fuzzy matching of artist names across scripts, accents, punctuation and typos."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartmill.functions.text import (
    null_if_empty,
    normalize_whitespace,
    normalize_unicode,
)

# Lowercase Latin letters with no Unicode decomposition, plus passport-style romanization of
# Cyrillic. Letters such as й and ё are omitted because they decompose to others.
TRANSLITERATIONS = """
    æ=ae ð=d đ=d ı=i ł=l ø=o œ=oe ß=ss þ=th
    а=a б=b в=v г=g ґ=g д=d е=e є=ie ж=zh з=z и=i і=i к=k л=l м=m н=n о=o п=p р=r с=s т=t у=u ф=f
    х=kh ц=ts ч=ch ш=sh щ=shch ъ= ы=y ь= э=e ю=iu я=ia
"""

# Maps romanization variants of the same sound to a canonical spelling.
PHONETIC_REPLACEMENTS = {
    "kh": "h",
    "ph": "f",
    "x": "ks",
    "[cq]": "k",
    "w": "v",
    "[jy]": "i",
}


def normalize_name(name: Column) -> Column:
    """Lowercase and transliterate a name, stripping accents, punctuation and a leading "the".

    Scripts not in `TRANSLITERATIONS` are not transliterated. Runs a Python UDF on every value.
    """
    text = F.regexp_replace(
        F.lower(normalize_unicode(name, "NFKD")), r"[\u0300-\u036f]", ""
    )
    char_map = dict(pair.split("=") for pair in TRANSLITERATIONS.split())
    single_char_map = {
        char: replacement
        for char, replacement in char_map.items()
        if len(replacement) == 1
    }
    text = F.translate(
        text, "".join(single_char_map), "".join(single_char_map.values())
    )
    for char, replacement in char_map.items():
        if char not in single_char_map:
            text = F.replace(text, F.lit(char), F.lit(replacement))
    cleaned = normalize_whitespace(
        F.regexp_replace(F.regexp_replace(text, "['’.]", ""), r"\p{P}", " ")
    )
    # Fall back to the original name if it is all punctuation, such as "!!!".
    return F.coalesce(null_if_empty(F.regexp_replace(cleaned, "^the ", "")), name)


def phonetic_key(name: Column) -> Column:
    """Apply phonetic replacements to a normalized name, then drop spaces and repeated letters."""
    for pattern, replacement in PHONETIC_REPLACEMENTS.items():
        name = F.regexp_replace(name, pattern, replacement)
    return F.regexp_replace(F.replace(name, F.lit(" ")), r"(\p{L})\1+", "$1")


def single_deletion_hashes(text: Column) -> Column:
    """Hash the text and each single-character deletion. Strings one edit apart share a hash."""

    def hash_without_char(index: Column) -> Column:
        return F.xxhash64(F.concat(F.left(text, index), F.substr(text, index + 2)))

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.length(text)), hash_without_char)
    )
