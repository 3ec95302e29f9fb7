import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.html_text import (
    composite_density,
    extract_article_text,
    compute_densities,
)
from ordermill.llm.html_tree import parse_page
from ordermill.llm.jobs import page_texts
from tests.llm.support import TextGenerator, stored
from tests.support import assert_same_rows

TEXT_GENERATOR = TextGenerator(1)
FIRST, SECOND, THIRD, ASIDE = (
    TEXT_GENERATOR.prose(length) for length in (60, 80, 70, 12)
)
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in TEXT_GENERATOR.words(8))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
HTML_FRAGMENTS = [
    " ",
    *"< > </ <! <![ <? -- & &# ; = ' x p li a td div nav script article href".split(),
]

LAYOUTS = {
    "no hints": f"<div><ul>{LINKS}</ul></div><div>{ASIDE}</div><div>{ARTICLE_HTML}</div><div>{ASIDE} <a href=/>Top</a></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>{ASIDE}</table>",
    "semantic": f"<header><h1>Site</h1></header><main><article>{ARTICLE_HTML}</article><aside>{THIRD}</aside></main>",
    "longer comments": f"<div>{ARTICLE_HTML}</div><div id=comments>{f'<article><p>{THIRD}</p></article>' * 9}</div>",
    "furniture": f"<article>{ARTICLE_HTML}<div class=adSlot>{THIRD}</div><form>{ASIDE}</form><ul>{LINKS}</ul></article>",
    "wrapped in a form": f"<form><div class=with-sidebar><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article></div></form>",
    "title apart": f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{FIRST}<p>Short.<p>{SECOND}</div></div>",
    "sections": f"<article><header><h1>Title</h1></header><div>{FIRST}</div><div>Short.</div><div>{SECOND}</article>",
    "split by links": f"<div><h1>Title</h1><p>{FIRST}</div><ul>{LINKS}</ul><div><p>Short.<p>{SECOND}</div>",
    "line breaks": f"<ul>{LINKS}</ul><div>Title<br>{FIRST}<br><br>Short.<hr>{SECOND}</div>",
    "teasers": f"<article>{ARTICLE_HTML}</article><div><article><a href=/>Next</a><p>{ASIDE}</p></article></div>",
    "unmarked comments": f"<div>{ARTICLE_HTML}</div><div>{f'<div><b>Jo, 2 May</b><p>{THIRD}</p></div>' * 9}</div>",
    "short starts": f"<h1></h1><div><div><p><b>Title</b><p>{FIRST}</div><div><p>Short.<p>{SECOND}</div></div>",
    "like parts": f"<div class=a>Title</div><div class=a><p>{FIRST}<p>Short.<p>{SECOND}</div><div>{ASIDE}</div>",
    "misleading classes": f"<div class=sidebar-left><article class='post has-comments'>{ARTICLE_HTML}</article></div>",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>a='</p><p>'</script></head>"
    assert (
        extract_article_text(f"{head}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just words", "just words"),
        (f"<nav>{ASIDE}</nav><ul>{LINKS}</ul>", ""),
        ("<p> a \n\t b<b>c </b> <a href=x>d</a>. </p><p>&nbsp;</p>", "a bc d."),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F6B2; &copy &nope; a<b",
            "<b> &amp; é🚲 © &nope; a",
        ),
        (
            "<p>a<!-- <p>b --><span hidden>c</span><i style='DISPLAY: none'>d</i><![odd]]>e",
            "ae",
        ),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        ("</div></p><p><b>a<p>b</i></div>", "a\nb"),
        (
            f"<div class=ad>{FIRST}</div><article><p>Hi.</p></article><footer>{FIRST}</footer>",
            "Hi.",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_extracts_text_from_edge_case_pages(page, text):
    assert extract_article_text(page) == text


@pytest.mark.parametrize(
    ("opening", "part"),
    [
        ("<h1>Title</h1>", "<li><em>Why?</em><p>{}"),
        ("<h1></h1><p>Title", "<li><h2>Why<a href=#>?</a></h2><p>{}"),
    ],
    ids=["questions", "linked headings"],
)
def test_repeated_article_sections_are_not_treated_as_comments(opening, part):
    page = f"<div>{opening}<ol>{part.format(FIRST)}{part.format(SECOND)}</ol></div>"
    assert extract_article_text(page) == f"Title\nWhy?\n{FIRST}\nWhy?\n{SECOND}"


def test_long_page_is_not_truncated():
    lines = [f"Line {number}." for number in range(30_000)]
    assert extract_article_text("<div><p>" + "<p>".join(lines)) == "\n".join(lines)


def test_densities_match_hand_computed_values():
    assert composite_density(100, 4, 20, 1, 0.3) == pytest.approx(
        25 * math.log(20, math.log(25 + 30 + math.e))
    )
    assert composite_density(20, 1, 20, 1, 0.3) == 0
    body, div, first_p, link, second_p = elements = parse_page(
        "<div><p>abcdef<a href=x>gh</a></p><p>ij</p></div>"
    )
    stats = compute_densities(elements)
    div_stats = stats[div]
    assert (
        div_stats.chars,
        div_stats.tags,
        div_stats.link_chars,
        div_stats.link_tags,
    ) == (10, 3, 2, 1)
    assert div_stats.density == composite_density(10, 3, 2, 1, 0.2)
    assert div_stats.child_sum == stats[first_p].density + stats[second_p].density
    assert (stats[link].density, stats[body].peak) == (0, div)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip(" ")
        for line in extract_article_text("".join(fragments)).splitlines()
    )


def test_extracts_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in stored(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir), expected)
