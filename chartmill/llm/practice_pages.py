"""Generates synthetic web pages with known main text, for training without labelled pages.

Articles and boilerplate share the same random vocabulary, so a model must learn from markup,
proportions and order. Pages range from fully semantic markup to plain `div`s with no class names.
"""

import random
import string
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from chartmill.llm.batches import map_rows
from chartmill.llm.html_blocks import CUES
from chartmill.llm.quality_rules import STOP_WORDS

# The semantic HTML tag for each kind of page section that has one.
SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "related": "aside",
    "form": "form",
}
# Probabilities that a section gets a semantic tag and, failing that, a descriptive class name.
MARKUP_STYLES = ((1, 1), (1, 1), (1, 0), (0.5, 0.8), (0, 1), (0, 0), (0, 0))
# Boilerplate phrases commonly found on real pages.
BOILERPLATE_PHRASES = {
    "notice": (
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
    ),
    "footer": (
        "© 2020 All rights reserved.",
        "Copyright · Privacy policy · Terms of use",
    ),
    "advert": ("Advertisement", "Sponsored content", "Buy now and save"),
    "comments": ("Comments", "3 comments", "Leave a reply"),
    "related": ("Related articles", "You may also like", "Most read"),
    "form": ("Subscribe to our newsletter", "Sign in", "Search this site"),
}


def generate_synthetic_pages(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `html` and its main `text`, deterministically for a given seed."""

    def build_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (_PageBuilder(f"{seed}/{page_id}").page() for (page_id,) in rows)

    return map_rows(spark.range(count), build_pages, "html string, text string")


class _PageBuilder:
    """Builds one page in document order, recording each block of main text."""

    def __init__(self, seed: str):
        self.draw = rng = random.Random(seed)
        self.main_text: list[str] = []
        self.landmarks, self.names = rng.choice(MARKUP_STYLES)
        self.paragraph_tag = rng.choices(["p", "div", "br"], [8, 1, 1])[0]
        self.paragraph_words = rng.choice([6, 25, 50, 50, 120])
        self.variety = rng.choice([0, 0.15, 0.4])
        # Boilerplate with descriptive class names may be much longer than the article.
        self.wordiness = 6 if self.chance(0.3 * self.names) else 1
        fake_words = (
            "".join(rng.choices(string.ascii_lowercase, k=n % 9 + 2)) for n in range(60)
        )
        self.vocabulary = [*fake_words, *rng.choice(list(STOP_WORDS.values())).split()]
        if self.chance(0.05):
            self.vocabulary = rng.sample(self.vocabulary, 2)

    def page(self) -> tuple[str, str]:
        (template,) = self.draw.choices(
            ["<html><body>{}</body></html>", "<body>{}", "{}"], [6, 1, 2]
        )
        (render_body,) = self.draw.choices(
            [self.site, self.article, self.paragraph], [18, 1, 1]
        )
        return template.format(self.nested(render_body())), "\n".join(self.main_text)

    def site(self) -> str:
        top = self.some(self.header, self.menu, self.notice, self.advert)
        left = self.sidebar() if self.chance(0.25) else ""
        middle = self.some(self.menu, self.advert, odds=0.15) + self.article()
        odds = self.draw.choice([0, 0.3, 0.6])
        middle += self.some(
            self.social, self.related, self.comments, self.form, odds=odds
        )
        right = self.some(self.sidebar, self.advert, self.comments, odds=odds / 2)
        if self.chance(0.08):
            columns = f"<table><tr><td>{left}</td><td>{middle}</td><td>{right}</td></tr></table>"
        elif self.chance(0.4 * self.landmarks):
            columns = self.nested(f"{left}<main>{middle}</main>{right}")
        else:
            columns = self.nested(left + self.nested(middle) + right)
        body = (
            top
            + columns
            + self.some(self.footer, odds=0.85)
            + self.some(self.notice, odds=0.2)
        )
        if self.chance(0.06):
            decoy_tag = self.draw.choice(
                ["form", f'div class="has-{self.draw.choice([*CUES])}"']
            )
            body = _render_element(decoy_tag, body)
        return body

    def article(self) -> str:
        title = ""
        if self.chance(0.85):
            title = self.main("h1" if self.chance(0.85) else "h2", self.words(1, 14))
            title += self.some(self.byline, odds=0.25)
            title = (
                _render_element("header", title)
                if self.chance(0.25 * self.landmarks)
                else title
            )
        if self.chance(0.15):
            tag = self.draw.choice(["section", "div"])
            body = self.several(
                lambda: _render_element(tag, self.passage()) + self.inset(0.3), 2, 4
            )
        else:
            body = self.passage()
        if self.chance(0.1):
            return title + body
        if self.chance(0.12):
            return title + self.part("content", body)
        boilerplate = self.some(self.comments, self.footer, odds=0.1 * self.names)
        return self.part("content", title + self.nested(body) + boilerplate)

    def passage(self) -> str:
        def render_block() -> str:
            is_special = self.chance(self.variety)
            return (self.special() if is_special else self.paragraph()) + self.inset(
                self.variety / 4
            )

        return self.paragraph() + self.several(
            render_block, 0, self.draw.choice([0, 2, 6, 12, 30])
        )

    def paragraph(self) -> str:
        words = self.sentence(self.paragraph_words).split()
        self.main_text.append(" ".join(words))
        if len(words) > 5 and self.chance(self.variety):
            start = self.draw.randrange(len(words) - 2)
            words[start : start + 3] = [
                _render_element("a", " ".join(words[start : start + 3]))
            ]
        text = " ".join(words)
        if self.paragraph_tag == "br":
            return f"{text}<br><br>"
        return _render_element(
            self.paragraph_tag, f"<b>{text}<br>" if self.chance(0.1) else text
        )

    def special(self) -> str:
        def render_row(tag: str = "td") -> str:
            return _render_element(
                "tr", self.several(lambda: self.main(tag, self.words(1, 4)), 1, 3)
            )

        def render_table() -> str:
            header = self.some(lambda: render_row("th"))
            rows = self.several(render_row, 1, 3)
            grouped = _render_element("thead", header) + _render_element("tbody", rows)
            return _render_element(
                "table", grouped if self.chance(0.5) else header + rows
            )

        def render_list_items() -> str:
            return self.several(lambda: self.main("li", self.sentence(8)), 2, 5)

        renderers = (
            lambda: self.main(self.draw.choice(["h2", "h3", "h4"]), self.words(1, 8)),
            lambda: self.main(
                self.draw.choice(["h2", "pre", "blockquote"]), self.sentence(12)
            ),
            lambda: _render_element(
                self.draw.choice(["ul", "ol"]), render_list_items()
            ),
            lambda: _render_element("blockquote", self.main("p", self.sentence(30))),
            lambda: _render_element(
                "figure", self.main("figcaption", self.sentence(8))
            ),
            lambda: _render_element("div", self.paragraph()),
            lambda: self.main("div", self.sentence(self.paragraph_words)),
            render_table,
            lambda: _render_element(
                "dl", self.main("dt", self.words()) + self.main("dd", self.words())
            ),
        )
        return self.draw.choice(renderers)()

    def inset(self, odds: float) -> str:
        """Render in-article boilerplate with probability `odds`.

        Plain prose always gets a class name, as nothing else distinguishes it from main text.
        """
        if not self.chance(odds):
            return ""
        if self.chance(0.6 * self.names):
            kind = self.draw.choice(
                ["advert", "advert", "sidebar", "notice", "hidden", "footer"]
            )
            return self.part(kind, self.prose(kind, 20), always_named=True)
        return self.draw.choice([self.social, self.related, self.form])()

    def byline(self) -> str:
        return _render_element(
            f'{self.draw.choice(["p", "div"])} {self.name("byline")}', self.words()
        )

    def header(self) -> str:
        site_name = self.link() if self.chance(0.5) else self.words()
        inner = _render_element(self.draw.choice(["h1", "div", "div"]), site_name)
        return self.part(
            "header", inner + self.some(lambda: self.prose("header", 8), self.menu)
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def social(self) -> str:
        return self.part("social", self.links(2))

    def notice(self) -> str:
        actions = self.some(self.link, lambda: _render_element("button", self.words()))
        return self.part("notice", self.prose("notice", 25) + actions)

    def advert(self) -> str:
        return self.part(
            "advert", self.prose("advert", 15) + self.some(self.link, odds=0.3)
        )

    def footer(self) -> str:
        links = self.some(lambda: self.links(3), odds=0.4)
        return self.part(
            "footer", links + self.several(lambda: self.prose("footer", 18), 1, 2)
        )

    def sidebar(self) -> str:
        def render_widget() -> str:
            inner = self.links(6) if self.chance(0.6) else self.prose("sidebar", 35)
            return self.nested(self.heading("related") + inner)

        return self.part("sidebar", self.several(render_widget, 1, 3))

    def related(self) -> str:
        def render_teaser() -> str:
            return _render_element(
                tag, _render_element("h3", self.link(8)) + self.prose("teaser", 22)
            )

        tag = "article" if self.chance(0.4 * self.landmarks) else "div"
        inner = self.links(9) if self.chance(0.5) else self.several(render_teaser, 2, 4)
        return self.part("related", self.heading("related") + inner)

    def form(self) -> str:
        fields = (
            _render_element("label", self.words())
            + "<input> "
            + _render_element("button", self.words())
        )
        return self.part(
            "form",
            _render_element("form", self.prose("form", 12) + self.nested(fields)),
        )

    def comments(self) -> str:
        def render_comment() -> str:
            author = (
                _render_element("div", self.link() if link_author else self.words())
                if show_author
                else ""
            )
            body = self.several(
                lambda: _render_element("p", self.sentence(length * self.wordiness)),
                1,
                2,
            )
            return _render_element(
                tag, author + body + (self.link(1) if show_reply else "")
            )

        show_author = self.chance(0.5)
        link_author = self.chance(0.5)
        show_reply = self.chance(0.3)
        length, tag = self.draw.choice([12, 40, 90]), self.draw.choice(
            ["div", "li", "article"]
        )
        tag += f" {self.name('comments')}" if self.chance(0.7 * self.names) else ""
        thread = self.several(render_comment, 1, self.draw.choice([1, 3, 9]))
        return self.part("comments", self.heading("comments") + thread)

    def part(self, kind: str, inner: str, always_named: bool = False) -> str:
        """Wrap a page section in its semantic tag, or a generic tag with an optional class name."""
        if kind in SEMANTIC_TAGS and self.chance(self.landmarks):
            return _render_element(SEMANTIC_TAGS[kind], inner)
        tag = "section" if self.chance(0.2 * self.landmarks) else "div"
        has_class = always_named or self.chance(self.names)
        return _render_element(f"{tag} {self.name(kind)}" if has_class else tag, inner)

    def name(self, kind: str) -> str:
        """Return a class attribute for `kind`, sometimes with a second cue ("post-comments")."""
        extra_cue = self.draw.choice([*CUES][:-1]) if self.chance(0.3) else "content"
        has_extra_cue = self.chance(0.04 if kind == "content" else 0.2)
        return f'class="{kind} {extra_cue}"' if has_extra_cue else f'class="{kind}"'

    def nested(self, inner: str) -> str:
        while inner and self.chance(0.3):
            inner = _render_element(
                'div class="content"' if self.chance(self.names / 3) else "div", inner
            )
        return inner

    def main(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        return _render_element(tag, text)

    def heading(self, kind: str) -> str:
        text = (
            self.draw.choice(BOILERPLATE_PHRASES[kind])
            if self.chance(0.4)
            else self.words()
        )
        return (
            _render_element(self.draw.choice(["h2", "h3", "h4"]), text)
            if self.chance(0.6)
            else ""
        )

    def prose(self, kind: str, mean_words: int) -> str:
        use_phrase = kind in BOILERPLATE_PHRASES and self.chance(0.3)
        length = mean_words * self.wordiness
        text = (
            self.draw.choice(BOILERPLATE_PHRASES[kind])
            if use_phrase
            else self.sentence(length)
        )
        return _render_element("p", text) if self.chance(0.5) else f" {text} "

    def links(self, max_words: int) -> str:
        if self.chance(0.35):
            return self.several(lambda: self.link(max_words) + " | ", 2, 6)
        return _render_element(
            "ul",
            self.several(lambda: _render_element("li", self.link(max_words)), 1, 7),
        )

    def link(self, max_words: int = 3) -> str:
        return _render_element("a", self.words(1, max_words))

    def sentence(self, mean_words: int) -> str:
        length = 1 + int(self.draw.expovariate(1 / mean_words))
        return self.words(length, length) + ("." if self.chance(0.85) else "")

    def words(self, min_words: int = 1, max_words: int = 4) -> str:
        return " ".join(
            self.draw.choices(
                self.vocabulary, k=self.draw.randint(min_words, max_words)
            )
        )

    def some(self, *renderers: Callable[[], str], odds: float = 0.55) -> str:
        return "".join(
            render()
            for render in self.draw.sample(renderers, len(renderers))
            if self.chance(odds)
        )

    def several(self, render: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(render() for _ in range(self.draw.randint(min_count, max_count)))

    def chance(self, odds: float) -> bool:
        return self.draw.random() < odds


def _render_element(start_tag: str, inner: str) -> str:
    return f"<{start_tag}>{inner}</{start_tag.split()[0]}>"
