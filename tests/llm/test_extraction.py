"""Tests for main text extraction. All pages are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitwright.llm import crf, queries
from kitwright.llm.blocks import extract_leaf_blocks
from kitwright.llm.extraction import (
    extract_main_text,
    predict_main_texts,
    starter_extractor,
    train_extractor,
)
from kitwright.llm.layouts import labelled_page
from tests.llm.corpus import preserves_input_columns, with_conflicting_columns
from tests.llm.unseen_pages import TEMPLATES, generate_unseen_page
from tests.support import to_multiset, make_df

TITLE = "The harbour reopens"
FIRST_PARAGRAPH = "After two winters of repairs the old harbour opened again on Monday, and the first boats came in at dawn."
SECOND_PARAGRAPH = "The quay is now half a metre higher than before, which should keep the market dry in most storms."
READER_COMMENT = (
    "I have lived beside this harbour for forty years and can tell you they have said all this before. "
    * 2
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>It was time.</p>"
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'

LAYOUTS = {
    "html5": f"""<header><h1>Coast Post</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under boats</footer></article><section id=comments><h2>2 comments</h2>
        <article><p>{READER_COMMENT}</p></article></section></main><aside><p>{READER_COMMENT}</p></aside><footer>&copy; 2024""",
    "classes": f"""<body class="has-sidebar"><div class="cookie-bar">This site stores small files on your device.</div>
        <div id="topNav">{LINKS}</div><div class="post-content"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Boats at half price, only this week and only here.</div><p>{SECOND_PARAGRAPH}<p>It was time.</div>
        <div class="comment-list"><div class="comment"><p>{READER_COMMENT}</p></div></div>""",
    "bare divs": f"""<div class="k1">{LINKS}</div><div class="k2">{ARTICLE_HTML}</div><div class="k3"><h3>Your views</h3>
        <div><b>Sam</b><p>{READER_COMMENT}</p></div><div><b>Kim</b><p>{READER_COMMENT}</p></div></div><div>Coast Post Ltd</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td colspan=2>Copyright Coast Post</table>",
    "inserts": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p><aside><p>{READER_COMMENT}</p></aside>
        <p>{SECOND_PARAGRAPH}</p><form><p>Get our letter every week.</p><input><button>Go</button></form><p>It was time.</p>
        <div class="share">{LINKS}</div><div class="comments"><p>{READER_COMMENT}</p></div></article>""",
    "misleading names": f"""<div class="content">{LINKS}</div><div class="sidebar-layout"><div>{ARTICLE_HTML}</div></div>
        <div class="main-footer">Coast Post</div>""",
    "misleading wrapper": f"""<div class="sidebar-layout"><nav>{LINKS}</nav><div><h1>{TITLE}</h1>
        <div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>It was time.</div></div></div><footer>Coast Post</footer>""",
    "state classes": f"""<div class="has-sidebar no-ads"><article class="post comments-open tag-social"><h2>{TITLE}</h2>
        <p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>It was time.</article><section class="comments"><p>{READER_COMMENT}<p>{READER_COMMENT}</section>""",
    "state modifiers": f"""<nav>{LINKS}</nav><div class="article article--has-ads"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>
        <div class="article__ad">{READER_COMMENT}</div><p>{SECOND_PARAGRAPH}<p>It was time.</div>""",
    "style classes": f"<nav>{LINKS}</nav><article>{ARTICLE_HTML}</article>".replace(
        "<p>", '<p class="margin-bottom top-0">'
    ),
    "joined names": f"""<div id="mainmenu">{LINKS}</div><div id="cookiebar"><p>{READER_COMMENT}</div><div id="maincontent">
        {ARTICLE_HTML}<div class="adbox">{READER_COMMENT}</div><div id="usercomments"><p>{READER_COMMENT}</div></div>""",
    "custom elements": f"""<cookie-notice>{READER_COMMENT}</cookie-notice><article>{ARTICLE_HTML} <amp-ad>Boats for sale.</amp-ad>
        <comment-list><p>{READER_COMMENT}</comment-list></article><site-footer>{READER_COMMENT}</site-footer>""",
    "inline adverts": f"""<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p> <ins class="adsbygoogle">Boats for sale.</ins>
        <p>{SECOND_PARAGRAPH}</p><span class="sponsored">Nets at half price.</span><p>It was time.</p></article>""",
    "unnamed links": f"<nav>{LINKS}</nav><article>{ARTICLE_HTML}<h3>Also on the coast</h3>{LINKS}</article>",
    "translated names": f"""<div class="kopf">{LINKS}</div><div class="inhalt">{ARTICLE_HTML}
        <div class="publicidad"><p>{READER_COMMENT}</div><div class="commentaires"><p>{READER_COMMENT}<p>{READER_COMMENT}</div></div>""",
    "unnamed thread": f"""<div class="k1">{LINKS}</div><div class="k2">{ARTICLE_HTML}<div class="k3">
        <div><div>Sam</div><p>{READER_COMMENT}</div><div><div>Kim</div><p>{READER_COMMENT}</div></div></div>""",
    "only divs": re.sub(
        r"\b(h1|p)>",
        "div>",
        f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>&copy; Coast Post</div>",
    ),
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model():
    return starter_extractor()


def block_accuracy(model, pages):
    predictions = predict_main_texts([page for page, _ in pages], model)
    pairs = [
        (set(text.split("\n")), set(expected.split("\n")))
        for text, (_, expected) in zip(predictions, pages)
    ]
    return sum(2 * len(a & b) for a, b in pairs) / sum(
        len(a) + len(b) for a, b in pairs
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e</p>f", ["a bc d e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9;&nbsp;&bogus;",
            ["<p> &amp; ééé &bogus;"],
        ),
        ("<p><b>a<br><p>b</p></b></i></div><P>c", ["a", "b", "c"]),
        (
            '<title>t</title><script>var t="</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<p title="a>b">1 < 2</p><ul><li>a<li>b<ul><li>c</ul>d</ul>',
            ["1 < 2", "a", "b", "c", "d"],
        ),
        (
            '<div hidden><p>a</div><p style="display: none">b<p>c<svg><text>d</text></svg><svg/>e',
            ["ce"],
        ),
        (
            "<p>a<noscript><div>b</div></noscript>c<select><option>d</select><script>e",
            ["ac"],
        ),
        (
            '<div> <b class="ad">a</b>b <b class="ad">c</b></div><p><site-menu>d</site-menu>e',
            ["a", "b c", "de"],
        ),
        (
            '<div><i class="date">a</i> b <my-icon>c</my-icon></div><site-nav><p>d</site-nav>e',
            ["a b c", "d", "e"],
        ),
        ("a&#" + "9" * 5000 + ";<![odd]><p", ["a�"]),
    ],
)
def test_splits_html_into_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
                FIRST_PARAGRAPH,
                "a",
                "<",
                "<i hidden>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_subset_of_its_blocks(model, fragments):
    page = "".join(fragments)

    assert set(predict_main_texts([page], model)[0].splitlines()) <= {
        block.text for block in extract_leaf_blocks(page)
    }


def path_score(model, chain, labels):
    emission_score = sum(
        model.weights[model.numbers[name], label]
        for features, label in zip(chain, labels)
        for name in features
    )
    return emission_score + sum(
        model.transitions[transition] for transition in pairwise([-1, *labels])
    )


def test_viterbi_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(7, 3))
    model = crf.ChainModel({"a": 1, "b": 2}, parameters[:3], parameters[3:])
    chains = [[["a"], ["a", "b"], ["b"], ["a"]], [], [["b"]], [["b"], ["a"]]]
    true_labels = [[0, 2, 1, 1], [], [2], [1, 0]]

    def score_all_paths(chain):
        return {
            path: path_score(model, chain, path)
            for path in product(range(3), repeat=len(chain))
        }

    def compute_loss():
        log_normalizers = [
            np.logaddexp.reduce(list(score_all_paths(chain).values()))
            for chain in chains
        ]
        return sum(log_normalizers) - sum(
            path_score(model, chain, labels)
            for chain, labels in zip(chains, true_labels)
        )

    assert list(map(tuple, model.decode(chains))) == [
        max(scores, key=scores.get) for scores in map(score_all_paths, chains)
    ]
    batch = crf._ChainBatch(chains, model.numbers)
    gradient = crf._compute_gradient(
        batch, np.eye(3)[sum(true_labels, [])], model.weights, model.transitions
    )
    for index in np.ndindex(parameters.shape):
        previous_loss = compute_loss()
        parameters[index] += 1e-7
        assert (compute_loss() - previous_loss) / 1e-7 == pytest.approx(
            gradient[index], abs=1e-4
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_from_handwritten_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model) == [
        f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nIt was time."
    ]


SUBJECTS = "side-effects social-impact legal-status binary-search related-work popular-culture rail-transport".split()
WRAPPERS = ['class="elementor-widget-container"', 'id="more-123"', 'class="paywall"']
BOILERPLATE_HTML = f"""<div class="ad-slot"><p>Boats at half price, only this week and only here.</p></div>
    <section id="comments"><h2>Comments</h2><p>{READER_COMMENT}</p></section>"""


@pytest.mark.parametrize(
    "surroundings", ["", BOILERPLATE_HTML], ids=["alone", "amid others"]
)
@pytest.mark.parametrize(
    "body",
    [
        *[
            f'<p>{FIRST_PARAGRAPH}</p><section id="{subject}"><h2>{heading}</h2><p>{SECOND_PARAGRAPH}</p></section>{suffix}'
            for subject in [*SUBJECTS, "release-date", "history"]
            for heading, suffix in [
                (subject.replace("-", " ").title(), ""),
                ("What comes next", "<p>It was time.</p>"),
            ]
        ],
        *[
            f"<div {attribute}><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>"
            for attribute in WRAPPERS
        ],
        *[
            f"<p>{FIRST_PARAGRAPH}</p><div {attribute}><p>{SECOND_PARAGRAPH}</p><p>It was time.</p></div>"
            for attribute in WRAPPERS[1:]
        ],
        *[
            f"<p>{FIRST_PARAGRAPH}</p><p {attribute}>{SECOND_PARAGRAPH}</p>"
            for attribute in WRAPPERS[1:]
        ],
        f'<p>{FIRST_PARAGRAPH}</p><h2><a href="#cost">What it cost</a></h2><p>{SECOND_PARAGRAPH}</p>',
    ],
    ids=lambda body: re.search('"(.*?)"', body)[1],
)
def test_keeps_content_with_misleading_attributes_and_drops_boilerplate(
    model, body, surroundings
):
    page = f"<nav>{LINKS}</nav><article><h1>{TITLE}</h1>{body}{surroundings}</article><footer>Coast Post</footer>"

    assert predict_main_texts([page], model) == [
        "\n".join([TITLE, *[block.text for block in extract_leaf_blocks(body)]])
    ]


def test_accuracy_on_unseen_templates(model):
    pages = [
        generate_unseen_page(name, seed) for name in TEMPLATES for seed in range(25)
    ]

    assert (
        block_accuracy(model, [(page, "\n".join(blocks)) for page, blocks in pages])
        >= 0.95
    )


def test_accuracy_on_held_out_starter_pages(model):
    assert (
        block_accuracy(model, [labelled_page(seed) for seed in range(10_000, 10_300)])
        >= 0.97
    )


def test_trains_extractor_from_labelled_pages(spark):
    rows = [*map(labelled_page, range(200)), (None, ""), (ARTICLE_HTML, None)]

    trained_model = train_extractor(
        make_df(spark, "html string, main_text string", rows), max_pages=150
    )

    assert (
        block_accuracy(
            trained_model, [labelled_page(seed) for seed in range(10_000, 10_100)]
        )
        >= 0.94
    )
    with pytest.raises(ValueError):
        train_extractor(make_df(spark, "html string, main_text string", []))


def test_sample_page_text_matches_article_element(spark, data_root):
    def parse_article_text(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        return "\n".join(filter(None, blocks))

    folder = str(data_root / "sf0.1")
    expected = [
        (page_id, url, parse_article_text(page))
        for page_id, url, page in queries.read_table(spark, folder, "pages").collect()
    ]

    assert to_multiset(queries.extract_article_texts(spark, folder)) == to_multiset(
        [(*row, len(row[2])) for row in expected]
    )


def test_handles_edge_case_pages_and_tables(spark, model):
    long_page = f"<article><h1>{TITLE}</h1>" + f"<p>{FIRST_PARAGRAPH}" * 12_000
    cases = {
        None: "",
        "": "",
        "<p> </p>": "",
        long_page: "\n".join([TITLE, *[FIRST_PARAGRAPH] * 12_000]),
    }
    cases |= {
        f"<p>{FIRST_PARAGRAPH}": FIRST_PARAGRAPH,
        f"<nav>{LINKS}</nav><article></article><footer>{FIRST_PARAGRAPH}</footer>": "",
    }
    cases["<div>" * 50_000 + ARTICLE_HTML] = (
        f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nIt was time."
    )
    pages = with_conflicting_columns(
        make_df(spark, "html string", [(page,) for page in [*cases, *cases]]), "text"
    )

    rows = extract_main_text(pages, model).collect()

    assert [row.text for row in rows] == [
        *cases.values()
    ] * 2 and preserves_input_columns(rows)
    assert extract_main_text(make_df(spark, "html string", []), model).collect() == []
