"""Tests for HTML main text extraction. The pages defined here are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import LONG_TEXT, prose
from tests.support import assert_rows_equal, frame, physical_plan
from tripflow.llm.html_text import composite_density, extract_main_text, main_text
from tripflow.llm.queries import load_corpus_table, page_texts

ONE, TWO, THREE, OTHER = (" ".join(prose(60, seed)) for seed in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>{THREE}</p>"
EXPECTED = f"Title\n\n{ONE}\n\nShort.\n\n{TWO}\n\n{THREE}"
LINKS = "".join(f'<a href="/{n}">Section {n}</a> | ' for n in range(8))
TEASERS = "".join(
    f'<div><a href="/{n}">Another story</a> <span>five minutes ago</span></div>'
    for n in range(6)
)
COMMENTS = "".join(
    f'<div><a href="/u">reader{n}</a> <i>today</i><p>I liked this one.</p></div>'
    for n in range(5)
)
LONG_COMMENT = f"<article><p>{OTHER}</article>"
COMMENTS_WITH_AUTHORS = "".join(
    f"<div><b>reader{n}</b><p>{OTHER}</p></div>" for n in range(9)
)
PARAGRAPHS = ARTICLE_HTML.removeprefix("<h1>Title</h1>")

LAYOUTS = {
    "unnamed divs": f"<div>{LINKS}</div><div>Buy now!</div><div><div>{ARTICLE_HTML}</div><div>{TEASERS}</div></div>"
    f"<div>{COMMENTS}</div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>{TEASERS}<tr><td>All rights reserved.</table>",
    "long comments": f'<article>{ARTICLE_HTML}</article><section id="comments">{LONG_COMMENT * 9}</section>',
    "furniture inside": f'<article>{ARTICLE_HTML}<div class="adSlot">{OTHER}</div><form>Mail <input></form>'
    f'<ul><li><a>More</a><li><a>Less</a></ul><p hidden>x</p><p style="display: none">y</p><footer>z</footer></article>',
    "sections": f"<article><header><h1>Title</h1></header><section><p>{ONE}</p></section><section>Short.</section>"
    f"<section><p>{TWO}</p><p>{THREE}</p></section></article><aside>{OTHER}</aside>",
    "two parts": f"<div>{TEASERS}</div><div><h1>Title</h1><p>{ONE}</p><p>Short.</p></div><div>Buy now!</div>"
    f"<div><p>{TWO}</p><p>{THREE}</p></div>",
    "headline apart": f"<header><h1>Site</h1></header><div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div>",
    "wrapped in a form": f'<form><nav>{LINKS}</nav><div class="page sidebar-left"><div>{ARTICLE_HTML}</div></div></form>',
    "bare body": f'<title>Site</title><style>p {{}}</style><script>a = "</p>"</script><!-- x -->{ARTICLE_HTML}',
    "described": f'<div class="post has-comments tag-cookies">{ARTICLE_HTML}</div>'
    f'<div class="cookie-notice">{OTHER * 9}</div>',
    "unnamed notice": f"<div>{OTHER} <button>OK</button></div><div>{LINKS}</div><article>{ARTICLE_HTML}</article>",
    "unnamed footer": f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>{OTHER}</div>",
    "prose beside main": f"<main>{ARTICLE_HTML}</main><div><h3>About</h3><p>{OTHER}</p><p>{OTHER}</p></div>",
    "prose beside a role": f'<div role="main">{ARTICLE_HTML}</div><div><p>{OTHER}</p><p>{OTHER}</p></div>',
    "unnamed comments": f"<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div>{COMMENTS_WITH_AUTHORS}</div></div>",
    "header in main": f"<main><header><h1>Title</h1></header><div>{PARAGRAPHS}</div></main>",
    "entry header": f'<div><div class="entry-header"><h1>Title</h1></div><div>{PARAGRAPHS}</div></div>',
    "misleading wrapper": f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article>'
    f'<div id="comments">{COMMENTS_WITH_AUTHORS}</div></div>',
    "site headline": f"<div><h1>Site</h1><p>Daily news</p></div><nav>{LINKS}</nav>"
    f"<main><h2>Title</h2>{PARAGRAPHS}</main>",
    "wrapped paragraphs": f"<div>{LINKS}</div><div>{ARTICLE_HTML.replace('<p>', '<div><p>').replace('</p>', '</p></div>')}"
    f"</div><div>{OTHER}</div>",
    "sections after the lead": f"<main><div><h1>Title</h1><p>{ONE}</p><p>Short.</p></div>"
    f"<section><p>{TWO}</p></section><section><p>{THREE}</p></section></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED
    )


@pytest.mark.parametrize(
    ("article", "text"),
    [
        ("<article><h1>Hi</h1><p>One word.</p></article>", "Hi\n\nOne word."),
        ("<div><h1>Hi</h1><p>One word.</p></div>", "Hi\n\nOne word."),
        ("<div><h2>Hi</h2><p>One word.</p></div>", "Hi\n\nOne word."),
        (f"<div><h1>Hi</h1><div>{ONE}<br>{TWO}</div></div>", f"Hi\n\n{ONE} {TWO}"),
        ("<article><p>One word.</p></article>", "One word."),
        ("<article><h1></h1><p></p></article>", ""),
        (
            '<article><h1>Hi</h1><pre>x = 1 <span class="comment"># why</span></pre></article>',
            "Hi\n\nx = 1 # why",
        ),
    ],
    ids=[
        "article",
        "div",
        "lesser heading",
        "line breaks",
        "no heading",
        "empty",
        "code",
    ],
)
@pytest.mark.parametrize("frame_tag", ["body", "div", "form"])
def test_prefers_short_article_over_surrounding_boilerplate(frame_tag, article, text):
    page = f"<div>{LINKS}</div><div>{OTHER}</div>{article}<div>All rights reserved, as they always were.</div>"
    assert main_text(f"<{frame_tag}>{page}</{frame_tag}>") == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t&amp;&nbsp;b &lt;i&gt; &#233;&#x1F600; &amp;lt; &am </p>",
            "a & b <i> é😀 &lt; &am",
        ),
        (
            "<p><b>un<i>closed<br>line<p>next<ul><li>one<li>two</ul>tail",
            "unclosed line\n\nnext\n\none\n\ntwo\n\ntail",
        ),
        (
            "<p>see <a href='x>y'>this</a>, 1 < 2</div></span></p><p>cut <a hre",
            "see this, 1 < 2\n\ncut",
        ),
        ("<![what]><p>a&#" + "9" * 5000 + ";", "a\ufffd"),
        ("<nav>only a menu</nav><article></article><footer>and a footer</footer>", ""),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
        ("no markup", "no markup"),
    ],
    ids=[
        "references",
        "open tags",
        "stray tags",
        "broken",
        "no article",
        "deep",
        "plain",
    ],
)
def test_normalizes_text_and_handles_malformed_html(page, text):
    assert main_text(page) == text


fragments = "< > </ <! <![ <? <!-- --> <p> </p> <div> </div> <a> <li> <td> <script> <h1> &# x ' = /".split()
fragments += (
    "<article> </article> <main> <nav> </nav> <section> <h2> </h1> <br>".split()
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([*fragments, " "])).map("".join))
def test_arbitrary_markup_yields_normalized_text_without_raising(page):
    assert all(
        block == " ".join(block.split()) for block in main_text(page).split("\n\n")
    )


def test_density_matches_formula_and_decreases_with_links():
    expected = (
        100
        / 4
        * math.log(100 / 20 * 4 / 2)
        / math.log(math.log(100 / 80 * 20 + 0.1 * 100 + math.e))
    )
    assert composite_density(100, 4, 20, 2, 0.1) == pytest.approx(expected)
    assert (
        composite_density(100, 4, 0, 0, 0.1)
        > expected
        > composite_density(100, 4, 100, 4, 0.1)
        == 0
    )


def test_handles_edge_case_rows(spark):
    cases = [(None, ""), ("", ""), ("<p>a", "a"), ("<p>a", "a")]
    cases.append((LONG_TEXT.replace("\n", "<p>"), LONG_TEXT.replace("\n", "\n\n")))
    pages_df = frame(
        spark, "html string, text int", [(page, None) for page, _ in cases]
    )
    assert_rows_equal(extract_main_text(pages_df), cases)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_extracts_article_blocks_without_shuffle(spark, data_root):
    def extract_article(page):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    sf_dir = str(data_root / "sf0.1")
    expected = [
        (page_id, url, extract_article(page))
        for page_id, url, page in load_corpus_table(spark, sf_dir, "pages").collect()
    ]
    assert "Exchange" not in physical_plan(page_texts(spark, sf_dir))
    assert_rows_equal(
        page_texts(spark, sf_dir), [(*row, len(row[2])) for row in expected]
    )
