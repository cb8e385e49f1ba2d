"""Tests for main content extraction from synthetic HTML pages."""

import random

import pytest

from chaintill.llm.html_text import extract_main_text, extract_page_text
from tests.builders import listed, table
from tests.llm.corpora import generate_prose

FIRST, SECOND, REMARK = [generate_prose(random.Random(seed), 60) for seed in range(3)]
BODY = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = "\n\n".join(["A title", FIRST, "Yes.", SECOND, "End."])
MENU = "<ul>" + "<li><a href='/'>Home page</a>" * 6 + "</ul>"

LAYOUTS = {
    "semantic": f"""<title>Site</title><script>var t="</p>";</script><style>p{{}}</style>
        <header><h1>Site</h1></header><nav>{MENU}</nav><div class="ad">{REMARK}</div>
        <article>{BODY}</article><aside>{REMARK}</aside><footer>{REMARK}</footer>""",
    "unmarked": f"""<div>{MENU}</div><div><b>Sale</b> <i>now</i></div><div><div>{BODY}</div>
        <div><div><b>Ann</b><p>{REMARK}</p></div><div><b>Bo</b><p>{REMARK}</p></div></div></div>
        <div>{MENU}All rights reserved</div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td><small>Imprint</small></table>",
    "wrapped": f"<form><div class='with-sidebar'><div>{BODY}</div><input>{MENU}</div></form>",
    "interrupted": f"""<article>{BODY}<div class="shareButtons">Share this</div>{MENU}
        <p hidden>Unseen</p><form>Sign up</form><article><p>{REMARK}</p></article></article>
        <section id="comments">{f"<p>{REMARK}</p>" * 9}</section>""",
    "sections": f"""{MENU}<h1>A title</h1><section><p>{FIRST}<p>Yes.</section>
        <section><p>{SECOND}<p>End.</section>{MENU}""",
    "tagged": f"""<article class="post tag-social category-advertising has-comments">{BODY}
        </article><div class="comments">{f"<p>{REMARK}</p>" * 9}</div>""",
    "headed": f"""<header><h1>Site</h1></header><main><header><h1>A title</h1></header>
        <p>{FIRST}<p>Yes.<p>{SECOND}<p>End.</main>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "parts",
    [
        "<div>{title}<p>{first}<p>Yes.</div><div><p>{second}<p>End.</div>",
        "{title}<div class=lead><p>{first}<p>Yes.</div><div class=body><p>{second}<p>End.</div>",
        "<div>{title}<p>{first}<p>Yes.</div>{advert}<section><p>{second}<p>End.</section>",
        "<div><div>{title}<p>{first}<p>Yes.</div></div><div><div><p>{second}<p>End.</div></div>",
        "<div>{title}<p>{first}</div><h2><b><i>Yes.</i></b></h2><div><p>{second}<p>End.</div>",
    ],
    ids=[
        "unclassed",
        "differently classed",
        "interrupted",
        "wrapped",
        "heading between",
    ],
)
def test_merges_article_split_across_sibling_elements(parts):
    advert = f"<div class=ad>{REMARK}</div><div>{MENU}</div>"
    boilerplate = f"{advert}<div><b>Sale</b> <i>now</i></div>"
    article = parts.format(
        title="<h1>A title</h1>", first=FIRST, second=SECOND, advert=advert
    )
    assert extract_page_text(f"{boilerplate}{article}{boilerplate}") == EXPECTED_TEXT


def test_keeps_paragraph_adjacent_to_top_scoring_region():
    page = f"{MENU}<div><p>{FIRST}</p><div>{f'<p>{SECOND}' * 3}</div></div>{MENU}"
    assert extract_page_text(page) == "\n\n".join([FIRST, SECOND, SECOND, SECOND])


def test_keeps_sibling_with_single_short_sentence():
    page = f"<div><p>{FIRST}<p>{SECOND}</div><div class=last><p>And that was all.</p></div>"
    assert extract_page_text(page) == "\n\n".join([FIRST, SECOND, "And that was all."])


def test_later_heading_does_not_replace_title():
    page = f"<h1>A title</h1><div>{f'<p>{FIRST}' * 6}</div><div><h1>Part two</h1><p>{SECOND}</div>"
    assert extract_page_text(page) == "\n\n".join(
        ["A title", *[FIRST] * 6, "Part two", SECOND]
    )


def test_extracts_flat_page_by_text_to_tag_ratio():
    boilerplate = "<p><b><i>Top</i></b> <img></p>" * 5
    assert (
        extract_page_text(f"{boilerplate}<p>{FIRST}<p>{SECOND}{boilerplate}")
        == f"{FIRST}\n\n{SECOND}"
    )


def test_keeps_code_comments_and_drops_user_comments():
    code = (
        '<pre><code>x = 1 <span class="token comment"># the start</span></code></pre>'
    )
    page = (
        f'<article>{BODY}{code}<div class="comment"><pre>{REMARK}</pre></div></article>'
    )
    assert extract_page_text(page) == f"{EXPECTED_TEXT}\n\nx = 1 # the start"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<article><p><b>A &amp;\n\t b&#33;<br><p>c<i>d</i><br>e</article>",
            "A & b!\n\ncd e",
        ),
        (
            "<article><header><h1>T</h1></header><p>See <a href=x>it</a>.",
            "T\n\nSee it.",
        ),
        ("<article></article><div class=ad>Buy now</div><footer>Imprint</footer>", ""),
        ("plain text </b></div>", "plain text"),
        ("<![if x]><p>a &#" + "9" * 5000 + ";", "a \N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=["references", "own header", "all furniture", "no markup", "broken", "nested"],
)
def test_handles_markup_edge_cases(html, text):
    assert extract_page_text(html) == text


def test_handles_null_empty_duplicate_and_large_pages(spark):
    htmls = [None, "", BODY, BODY, f"<article>{BODY * 2000}</article>"]
    pages_df = table(spark, "html string, text int", [(html, 1) for html in htmls])
    texts = listed(extract_main_text(pages_df), "text")
    assert (
        texts[:2] == ["", ""]
        and texts[2] == texts[3]
        and texts[4] == "\n\n".join([EXPECTED_TEXT] * 2000)
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
