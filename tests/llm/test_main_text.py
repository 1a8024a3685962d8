"""Tests for HTML block segmentation, LSTM gradients and main-text extraction on unseen pages."""

import html
import re

import numpy as np
import pytest

from chartmill.llm import lstm, queries
from chartmill.llm.html_blocks import extract_blocks
from chartmill.llm.main_text import default_labeller, extract_main_text, train_labeller
from chartmill.llm.practice_pages import generate_synthetic_pages
from tests.builders import make_df
from tests.llm import corpus
from tests.llm.corpus import prose

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

# Hand-written layouts with synthetic text. The boilerplate and article use the same style of prose.
ARTICLE = [
    "A title",
    prose(1, 50),
    "Short one.",
    "A heading",
    prose(2, 80),
    prose(3, 30),
]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
FIRST_HALF = f"<p>{ARTICLE[1]}</p><p>{ARTICLE[2]}</p>"
SECOND_HALF = f"<h2>{ARTICLE[3]}</h2><p>{ARTICLE[4]}<p>{ARTICLE[5]}</p>"
BODY = FIRST_HALF + SECOND_HALF
LINKS = "<ul>" + "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(5)) + "</ul>"
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{TITLE}{BODY}
        </article><section id="comments"><h2>Responses</h2><article><p>{prose(4, 200)}</p></article>
        </section></main><aside><p>{prose(5)}</p></aside><footer><p>{prose(6)}</p></footer>""",
    "class names": f"""<div id="cookieBanner"><p>{prose(4, 25)}</p><button>OK</button></div>
        <div class="top-menu">{LINKS}</div><div class="post-body">{TITLE}{BODY}</div>
        <div class="comment-list"><div class="comment"><p>{prose(5)}</p></div></div>
        <div class="site_footer">{prose(6, 15)}</div>""",
    "nameless": f"""<div class="x1">{LINKS}</div><div class="x2"><div class="x3">{TITLE}{BODY}</div>
        <div class="x4"><h3>More</h3>{LINKS}</div></div>
        <div class="x5">© 2031 {prose(4, 8)}</div>""",
    "table": f"""<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td colspan=2><a href="/">Home</a> |
        <a href="/c">Contact</a></table>""",
    "clutter within": f"""<article>{TITLE}{FIRST_HALF}
        <div class="ad-slot"><p>{prose(4, 20)}</p></div>
        <aside>{prose(5, 20)}</aside>{SECOND_HALF}<div class="share">{LINKS}</div><form><label>Mail
        </label><button>Send</button></form><p hidden>{prose(6, 20)}</p></article>""",
    "all in a form": f"""<body class="has-sidebar"><form id="page"><div id="nav">{LINKS}</div>
        <div id="content">{TITLE}{BODY}</div><div id="sidebar">{prose(4, 40)}</div></form>""",
    "bare": TITLE + BODY,
}


@pytest.fixture(scope="module")
def labeller(spark):
    return default_labeller(spark)


def extracted(spark, labeller, pages):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, None, page) for page_id, page in enumerate(pages)],
    )
    result_df = extract_main_text(corpus.with_conflicting_columns(pages_df), labeller)
    return [row.text for row in sorted(result_df.collect())]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;amp; &#233;&#x1F600;</p>", ["a bc &amp; é😀"]),
        ("<p><b>a<br><p>b</i></div><li>c<li>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ("<div>a<p>b</p>c<noscript><p>d</p></noscript></div>", ["a", "b", "c"]),
        ('<p title="a>b">1 < 2 & AT&T', ["1 < 2 & AT&T"]),
        ('<![odd[ x ]]><p>a</p><a href="cut off', ["a"]),
        (f"<p>&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_extracts_blocks_from_messy_html(page, blocks):
    assert [block.text for block in extract_blocks(page)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sequences = [rng.integers(0, 256, (length, 6), np.uint8) for length in (5, 2)]
    labels = [rng.random(len(sequence)) < 0.5 for sequence in sequences]
    model = lstm.Labeller(
        *(weights.astype(float) for weights in lstm.Labeller.untrained(6, rng))
    )

    def compute_loss(perturbed_model):
        signs = 1 - 2 * np.concatenate(labels)
        return np.logaddexp(
            0, signs * np.concatenate(perturbed_model.logits(sequences))
        ).mean()

    for name, gradient in (
        lstm.compute_gradients(model, sequences, labels)._asdict().items()
    ):
        delta, weights = rng.normal(0, 1e-6, gradient.shape), getattr(model, name)
        loss_plus, loss_minus = (
            compute_loss(model._replace(**{name: weights + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_lstm_learns_bidirectional_context_and_ignores_padding():
    rng = np.random.default_rng(0)
    sequences = [
        255 * rng.integers(0, 2, (n % 6 + 3, 1), np.uint8) for n in range(3000)
    ]
    labels = [np.full(len(seq), seq[0, 0] and seq[-1, 0], bool) for seq in sequences]
    model = lstm.fit(sequences[200:], labels[200:], epochs=25)
    batch_logits = model.logits(sequences[:200])
    assert (np.concatenate(batch_logits) > 0).tolist() == np.concatenate(
        labels[:200]
    ).tolist()
    assert model.logits(sequences[:1])[0] == pytest.approx(batch_logits[0], abs=1e-4)


def test_extracts_article_from_hand_written_layouts(spark, labeller):
    actual = dict(zip(LAYOUTS, extracted(spark, labeller, LAYOUTS.values())))
    assert {name: text.split("\n") for name, text in actual.items()} == dict.fromkeys(
        actual, ARTICLE
    )


def test_precision_and_recall_on_held_out_synthetic_pages(spark, labeller):
    pages, expected_texts = zip(*generate_synthetic_pages(spark, 400, seed=1).collect())
    actual, expected = (
        {
            (page_id, line)
            for page_id, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (extracted(spark, labeller, pages), expected_texts)
    )
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_handles_null_empty_long_and_deeply_nested_pages(spark, labeller):
    lines = [prose(seed, 20) for seed in range(5000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(lines)}</article><footer>End</footer>"
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        long_page,
        "<div>" * 20_000 + BODY,
        lines[0],
    ]
    expected = ["", "", "", "\n".join(lines), "\n".join(ARTICLE[1:]), lines[0]]
    assert extracted(spark, labeller, pages) == expected
    assert extracted(spark, labeller, []) == []
    duplicates_df = make_df(spark, PAGES_SCHEMA, [(None, None, BODY)] * 2)
    assert [
        row.n_kept for row in extract_main_text(duplicates_df, labeller).collect()
    ] == [5, 5]


def test_training_raises_without_labelled_text(spark):
    with pytest.raises(ValueError, match="No labelled page"):
        train_labeller(
            make_df(spark, {"html": "string", "text": "string"}, [(None, None)])
        )


def test_extracts_articles_from_sample_pages(spark, sample_dir, labeller, monkeypatch):
    monkeypatch.setattr(queries, "default_labeller", lambda _: labeller)
    results_by_id = {
        row.page_id: row
        for row in queries.extract_page_texts(spark, sample_dir).collect()
    }
    for page in corpus.read_sample_rows(sample_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert results_by_id[page["page_id"]][1:4] == (page["url"], text, len(text))
