"""Main text: whole articles from made-up pages of different layouts, and nothing around them."""

import pytest

from benefactor.llm.page_text import extract_text, main_text

PAGES = "page_id long, url string, html string"
LONG = "The river rose by two metres in one night, and the lower town had to be cleared before dawn."
MORE = "Volunteers carried furniture, books and a piano to the school on the hill while it still rained."
SHORT = "Nobody was hurt."
ARTICLE = f"Flood in the valley {LONG} {SHORT} {MORE}"
BODY = f"<h1>Flood in the valley</h1><p>{LONG}</p>\n<p>{SHORT}</p><p>{MORE}</p>"
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8)) + "</ul>"
COMMENT = f"<p>I remember the flood of my childhood, it was far worse. {LONG} {LONG} {MORE} {MORE}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{MENU}</nav><div class='ad'>{LONG}</div><article>{BODY}</article><footer>&copy; us {LONG}</footer>",
        f"<header><h1>The Daily</h1>{MENU}</header><main><div>{BODY}</div></main><aside>{LONG}</aside>",
        f"<div id=site-header>{MENU}</div><div class=story><div>{BODY}</div></div><div class='sidebar-left'>{LONG}</div>",
        f"<body class='with-sidebar'>{MENU}<div class=text>{BODY}</div><section id=comments>{COMMENT}{COMMENT}</section>",
        f"<article><header><div><h1>Flood in the valley</h1></div><time>3 May</time></header>{BODY.split('</h1>')[1]}</article>"
        f"<article class=comment>{COMMENT}</article>",
        f"<div role=dialog>{LONG}</div><div class='cookieNotice'>{LONG}</div>{BODY}<form><p>{LONG}</p><input></form>",
        f"<p><a href=/>Home</a><p><a href=/news>News</a><p><a href=/mail>Mail</a>{BODY}<p><a href=/x>More</a>",
        f"<article>{BODY}<script>if (a < b) document.write('<p>{LONG}</p>')</script><style>p {{}}</style><!-- {LONG} --></article>",
    ],
)
def test_keeps_the_article_alone(page):
    assert main_text(page) == ARTICLE
    assert main_text(f"<!DOCTYPE html><html><head><title>{LONG}</title></head><body>{page}</body></html>") == ARTICLE


def test_white_space_references_and_inline_tags():
    page = "<article><p>Fish &amp; chips,\n\t  5&nbsp;&euro; <b>to</b>day<br>only &lt;here&gt;</p><p>a&#233;b</article>"
    assert main_text(page) == "Fish & chips, 5 € today only <here> aéb"


def test_pages_that_are_cut_off_or_badly_nested():
    assert main_text(f"<article><p><b>{LONG}<p>{MORE}</i></div><a hre") == f"{LONG} {MORE}"
    assert main_text(f"<p>{LONG}<!-- never closed <p>{MORE}").startswith(LONG)
    assert main_text("<div>" * 50_000 + LONG) == LONG
    assert main_text("<a " * 200_000) == "" and main_text("plain text") == "plain text"
    assert main_text("<p>1 < 2 and 3 > 2") == "1 < 2 and 3 > 2"


def test_odd_rows(spark):
    long = "<article>" + "<p>word</p>" * 50_000 + "</article>"
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<nav>menu</nav>"), (4, "u", long), (None, "u", BODY), (4, "u", long)]
    table = spark.createDataFrame(rows, PAGES).selectExpr("*", "url as text", "page_id as n_chars")
    found = sorted(extract_text(table).collect(), key=lambda r: r.page_id or 0)
    assert [(r.page_id, r.url, r.n_chars) for r in found] == [
        (None, "u", len(ARTICLE)), (1, "u", 0), (2, None, 0), (3, "u", 0), (4, "u", 249_999), (4, "u", 249_999)
    ]
    assert found[1].text == "" and found[0].text == ARTICLE
    assert extract_text(table.limit(0)).count() == 0
