"""Splits an HTML page into text blocks and encodes each block as a feature vector.

A block is the text between two block-level tags or line breaks. Its vector has three parts: flags
for the tags and class-name cues on its DOM path, hashed word frequencies, and ratio features.
Unclosed and unmatched tags are tolerated, and runtime is linear regardless of nesting depth.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache, lru_cache
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np

BLOCK_TAGS = """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul
""".split()
INLINE_TAGS = "a button label small time".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = """
    audio canvas iframe noscript object script select style svg template textarea title video
""".split()
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tag names, classes, ids and roles that indicate the purpose of a page section.
CUES = {
    "content": "article main content post entry story text body prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar links",
    "header": "header masthead topbar top logo branding",
    "footer": "footer foot bottom contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side complementary widget rail",
    "related": "related recommended popular trending teaser more",
    "advert": "ad ads advert advertisement advertising sponsor sponsored promo banner",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog overlay disclaimer",
    "comments": "comments comment reply replies discussion respond responses feedback thread",
    "social": "share sharing social follow tags",
    "form": "form newsletter subscribe signup login search",
    "byline": "byline meta author date",
    "hidden": "hidden",
}

WORD_BUCKETS = 96
NUM_RATIO_FEATURES = 27

_TAG_BIT = {tag: 1 << (len(CUES) + i) for i, tag in enumerate(BLOCK_TAGS + INLINE_TAGS)}
_CUE_BIT = {
    word: 1 << i for i, words in enumerate(CUES.values()) for word in words.split()
}
_PATH_BITS = len(CUES) + len(_TAG_BIT)
_FLAG_BYTES = math.ceil((2 * _PATH_BITS + len(CUES)) / 8)
_BLOCK_TAGS = frozenset(BLOCK_TAGS)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

VECTOR_SIZE = 8 * _FLAG_BYTES + WORD_BUCKETS + NUM_RATIO_FEATURES


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element with character counts and tag/cue bitmasks for itself (`own`) and its `path`."""

    tag: str
    own: int = 0
    path: int = 0
    shown: bool = True
    parent: "Element | None" = None
    # The nearest block-level ancestor, the nearest with any cue, and the nearest with a
    # boilerplate cue, respectively. Each may be the element itself.
    box: "Element | None" = None
    marked: "Element | None" = None
    doubted: "Element | None" = None
    plain_chars: int = 0
    link_chars: int = 0
    child_chars: int = 0
    has_title: bool = False


class Block(NamedTuple):
    """A text block, its element, and the DOM levels `up` and `down` from the previous block."""

    text: str
    element: Element
    path: int
    link_chars: int
    up: int
    down: int


def extract_blocks(html: str) -> list[Block]:
    """Return the visible, non-empty blocks, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections and character references with thousands of digits.
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.replace("<![", "<! [")).lstrip(
            "\ufeff"
        )
    )
    parser.close()
    return parser.blocks


def vectorize_blocks(blocks: list[Block]) -> np.ndarray:
    """Return one row of `VECTOR_SIZE` bytes per block, with features scaled from 0-1 to 0-255."""
    if not blocks:
        return np.zeros((0, VECTOR_SIZE), np.uint8)
    features = (_path_flags(blocks), _word_frequencies(blocks), _ratio_features(blocks))
    return (255 * np.hstack(features, dtype=np.float32).clip(0, 1)).astype(np.uint8)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("")
        root.parent = root.box = root.marked = root.doubted = root
        self.blocks: list[Block] = []
        self._open, self._open_tags = [root], Counter()
        self._pieces = []
        self._path = -1
        self._link_chars = 0
        self._last_depth = self._least_depth = 1

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in VOID_TAGS:
            return
        if tag in _BLOCK_TAGS and self._open[-1].shown:
            while (
                open_tag := self._open[-1].box.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        parent = self._open[-1]
        cue_bits = _element_cue_bits(
            tag, () if tag in ("html", "body") else tuple(attrs)
        )
        bits = cue_bits | _TAG_BIT.get(tag, 0)
        element = Element(
            tag, bits, parent.path | bits, parent.shown and tag not in HIDDEN_TAGS
        )
        is_block = tag in _BLOCK_TAGS
        element.parent = parent.box
        element.box = element if is_block else parent.box
        element.marked = element if is_block and cue_bits else parent.marked
        element.doubted = (
            element if is_block and cue_bits & ~_CUE_BIT["content"] else parent.doubted
        )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        while self._open_tags[tag] and self._close_innermost() != tag:
            pass

    def handle_data(self, data):
        element = self._open[-1]
        if element.shown:
            self._pieces.append(data)
            if not data.isspace():
                self._path &= element.path
                self._link_chars += len(data) if element.path & _TAG_BIT["a"] else 0

    def close(self):
        # If the page was truncated inside a tag, the remaining input is markup, not text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self._open[-1]
        if element.box is element:
            self._end_block()
            element.parent.plain_chars += element.plain_chars
            element.parent.link_chars += element.link_chars
            element.parent.has_title |= element.has_title or element.tag == "h1"
        self._open.pop()
        self._open_tags[element.tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            container = self._open[-1].box
            depth = len(self._open)
            link_chars = min(self._link_chars, len(text))
            depth_deltas = (
                self._last_depth - self._least_depth,
                depth - self._least_depth,
            )
            self.blocks.append(
                Block(text, container, self._path, link_chars, *depth_deltas)
            )
            container.link_chars += link_chars
            container.plain_chars += len(text) - link_chars
            container.parent.child_chars += len(text) - link_chars
            self._last_depth = self._least_depth = depth
        self._pieces, self._path, self._link_chars = [], -1, 0


def _element_cue_bits(tag: str, attrs: tuple[tuple[str, str | None], ...]) -> int:
    bits = _CUE_BIT.get(tag, 0) if tag != "body" else 0
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop"):
            bits |= _name_cue_bits(value or "")
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            bits |= _CUE_BIT["hidden"]
    return bits


@lru_cache(maxsize=4096)
def _name_cue_bits(name: str) -> int:
    return sum(
        {_CUE_BIT.get(part.lower(), 0) for part in _NAME_PART_PATTERN.findall(name)}
    )


def _path_flags(blocks: list[Block]) -> np.ndarray:
    """Return tag and cue flags for each block's DOM path and element, plus its nearest cues."""

    def pack_flags(block: Block) -> bytes:
        nearest_cues = block.element.marked.own % (1 << len(CUES))
        bits = (
            nearest_cues << _PATH_BITS | block.element.own
        ) << _PATH_BITS | block.path
        return bits.to_bytes(_FLAG_BYTES, "little")

    flags = np.unpackbits(np.frombuffer(b"".join(map(pack_flags, blocks)), np.uint8))
    return flags.reshape(len(blocks), -1)


def _word_frequencies(blocks: list[Block]) -> np.ndarray:
    block_words = [block.text.encode().lower().split() for block in blocks]
    word_counts = np.array([len(words) for words in block_words])
    buckets = (
        np.array([crc32(word) for words in block_words for word in words])
        % WORD_BUCKETS
    )
    flat_indices = (
        np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, word_counts) + buckets
    )
    bucket_counts = np.bincount(flat_indices, minlength=len(blocks) * WORD_BUCKETS)
    return bucket_counts.reshape(len(blocks), -1) / word_counts[:, None]


def _ratio_features(blocks: list[Block]) -> np.ndarray:
    total_plain_chars = max(
        1, sum(len(block.text) - block.link_chars for block in blocks)
    )
    max_child_chars = max(1, *(block.element.parent.child_chars for block in blocks))

    @cache
    def element_features(element: Element) -> tuple:
        link_density = element.link_chars / max(
            1, element.link_chars + element.plain_chars
        )
        return (
            element.plain_chars / total_plain_chars,
            element.child_chars / max_child_chars,
            link_density,
            element.has_title,
        )

    def block_features(position: int, block: Block) -> tuple:
        text, element = block.text, block.element
        return (
            *(
                math.log(len(text)) / 7,
                block.link_chars / len(text),
                text[-1] in ".!?…。",
            ),
            *(
                position / len(blocks),
                block.up / 4,
                block.down / 4,
                block.up <= 1 >= block.down,
            ),
            *element_features(element),
            *element_features(element.parent),
            *element_features(element.parent.parent),
            *element_features(element.marked),
            *(
                element_features(element.doubted)
                if element.doubted.tag
                else (1, 1, 0, 1)
            ),
        )

    return np.array(
        [block_features(position, block) for position, block in enumerate(blocks)]
    )
