"""Articles of pages made up for the tests, each with other markup around them."""

import random
import time

import pytest

from panelflow.llm.page_text import extract_text, main_text

STORY = [
    "The harbour was quiet in the early morning, and the boats lay still beside the long wooden pier.",
    "Nobody had expected the letter, which arrived with the first post and changed the plans of the whole crew.",
    "By noon the wind had turned, so they raised the sails, counted the barrels again and left for the islands.",
]
TITLE = "A quiet morning"
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in STORY)
WHOLE = "\n\n".join([TITLE, *STORY])
MENU = "<ul>" + "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "World", "Sports", "Contact")) + "</ul>"
REMARK = "<p>I was there as well, and I remember that morning quite differently from what this story says about it.</p>"

PAGES = {
    "marked article": f"<body><nav>{MENU}</nav><article><h1>{TITLE}</h1>{PARAGRAPHS}</article><footer>Imprint</footer>",
    "plain boxes": f'<body><div>{MENU}</div><div id="c7"><h1>{TITLE}</h1>{PARAGRAPHS}</div><div>Imprint 2020</div></body>',
    "headline beside the text": f"<body><div>{MENU}</div><div><h1>{TITLE}</h1><div>{PARAGRAPHS}</div></div></body>",
    "named parts": (
        f'<body class="has-sidebar"><div class="top-menu">{MENU}</div><div class="cookie-notice">{STORY[0]}</div>'
        f'<div class="post"><h1>{TITLE}</h1>{PARAGRAPHS}</div><div id="sidebar">{REMARK}</div><div id="comments">{REMARK * 9}</div>'
    ),
    "sections": f"<main><h1>{TITLE}</h1>" + "".join(f"<section><p>{x}</p></section>" for x in STORY) + "</main>",
    "advert inside": f'<article><h1>{TITLE}</h1><div class="ad">Buy now</div>{PARAGRAPHS}<aside>{REMARK}</aside></article>',
    "form inside": f"<article><h1>{TITLE}</h1>{PARAGRAPHS}<form>Your mail <input><button>Send</button></form></article>",
    "own header": f"<header><h1>The Daily</h1></header><article><header><h1>{TITLE}</h1></header>{PARAGRAPHS}</article>",
    "unclosed": f"<body><nav>{MENU}</nav><article><h1>{TITLE}</h1>" + "".join(f"<p>{x}" for x in STORY),
    "related links": f"<article><h1>{TITLE}</h1>{PARAGRAPHS}{MENU}</article>",
}


@pytest.mark.parametrize("page", PAGES.values(), ids=PAGES)
def test_article_is_found(page):
    assert main_text(page) == WHOLE


def test_lines_references_and_spaces():
    assert main_text("<article><p>a  <b>b</b>c<br>d\n\te</p>x &amp;&nbsp;y &lt;b&gt;</article>") == "a bc d e\n\nx & y <b>"
    assert main_text('<article><script>var t="</p>";</script><p>1 < 2 <!-- no --> and 3</article>') == "1 < 2 and 3"
    assert main_text("<table><tr><td>one<td>two<tr><td>three</table>") == "one two\n\nthree"
    assert main_text("only text") == "only text"
    assert main_text("<nav>Menu</nav>") == main_text("") == main_text(None) == main_text("<p") == ""


def test_random_markup_never_fails():
    rng = random.Random(3)
    parts = ["<p>", "</p>", "<a href='x'>", "</a>", "<div class=ad>", "</div>", "word", " ", "<", ">", '"', "<!--", "-->",
             "<table>", "<td>", "</table>", "<script>", "</script>", "&amp;", "<li>", "<ul>", "</ul>", "<article>", "<b", "="]
    for _ in range(2000):
        assert isinstance(main_text("".join(rng.choice(parts) for _ in range(40))), str)


@pytest.mark.parametrize("part", ["<div>", "<b>", "<ul><li>", "<!--", "<a title='", "<p>word", "</x>"])
def test_time_grows_with_the_page_alone(part):
    started = time.perf_counter()
    main_text(part * 100_000)
    assert time.perf_counter() - started < 20


def test_every_page_keeps_its_row(spark):
    rows = [(1, "u", PAGES["plain boxes"], "x"), (2, None, None, "x"), (3, "u", "", None), (3, "u", "", None), (None, "u", "<p>é</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "html", "text", "n_chars"]
    got = sorted((row.page_id or 0, row.text, row.n_chars) for row in found.collect())
    assert got == [(0, "é", 1), (1, WHOLE, len(WHOLE)), (2, "", 0), (3, "", 0), (3, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0
