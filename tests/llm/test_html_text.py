import pytest

from ridelens.llm.html_text import extracted_pages, main_text

LONG = "This is a long sentence of the article, with plenty of words and no tags at all. " * 3


@pytest.mark.parametrize("wrap", ["<article>{}</article>", '<div class="layout-sidebar"><main>{}</main></div>', '<div id="content">{}</div>', "{}"])
def test_article_without_what_surrounds_it(wrap):
    article = f"<h1>Title &amp; more</h1><p>{LONG}</p><p>Short.</p><p><b>Open\n  bold<br>next<p>{LONG}<aside>see also</aside><ul><li>one<li>two</ul><p>Fin."
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="with-menu"><header>Site</header>
    <nav><ul><li><a href="/">Home</a></li><li>More</li></ul></nav><div class="cookieNotice">We use cookies</div><div class="ad">Buy</div>
    {wrap.format(article)}<script>var t = "</p>";</script><form><p>Your mail<input></form>
    <div class="comments"><article><p>{"no comment"}</p></article></div><footer>&copy; us</footer></body></html>"""
    expected = ["Title & more", LONG.strip(), "Short.", "Open bold next", LONG.strip(), "one", "two", "Fin."]
    assert main_text(page).split("\n") == expected


def test_sections_split_by_a_list_all_stay():
    parts = [[LONG.strip()] * 4, ["short item"] * 20, [LONG.strip()] * 3]
    sections = "".join(f"<section>{''.join(f'<p>{text}</p>' for text in part)}</section>" for part in parts)
    assert main_text(f'<body><nav>Menu</nav><div id="content">{sections}</div><footer>us</footer></body>').split("\n") == sum(parts, [])


MENU = "<ul>" + "".join(f'<li><a href="/{k}">Topic {k}</a></li>' for k in range(12)) + "</ul>"


@pytest.mark.parametrize("wrap", ["<div>{}</div>", "<article>{}</article>", "<section><div>{}</div></section>", "{}"])
def test_unnamed_menus_and_last_lines_beside_the_article(wrap):
    article = f'<h1><a href="/me">Title</a></h1><p>{LONG}</p><p>{LONG}</p><p>See <a href="/x">more</a>.</p>'
    page = f'<body>{MENU}{wrap.format(article)}{MENU}<p>Copyright 2024 us</p></body>'
    assert main_text(page).split("\n") == ["Title", LONG.strip(), LONG.strip(), "See more."]


def test_links_of_the_article_stay():
    sources = '<h2>Sources</h2><ul><li><a href="/a">First</a><li><a href="/b">Second</a><li><a href="/c">Third</a></ul>'
    for element in ("div", "article"):
        page = f"<body>{MENU}<{element}><p>{LONG}</p>{sources}</{element}></body>"
        assert main_text(page).split("\n") == [LONG.strip(), "Sources", "First", "Second", "Third"]
    assert main_text(MENU).count("Topic") == 12
    assert main_text("<p>Copyright law is old.</p>") == "Copyright law is old."


@pytest.mark.parametrize("name", ["no-sidebar", "has-sidebar", "header-transparent", "share-enabled", "comments-open"])
def test_names_that_only_mention_other_parts(name):
    for element in ("div", "article"):
        assert main_text(f'<div class="site-footer">us</div><{element} class="{name}"><p>{LONG}</p><p>{LONG}</p></{element}>').count("\n") == 1


@pytest.mark.parametrize("page", [None, "", " ", "<html><body></body></html>", "<nav>Menu</nav>", "<script>x", "<!-- <p>x</p> -->"])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_broken_and_very_long_pages():
    assert main_text("just text") == "just text"
    assert main_text("</p></div><p>a</span> &lt;b&gt;") == "a <b>"
    assert main_text("<p>word " * 50_000).count("word") == 50_000
    assert main_text("<div>x" * 100_000).count("x") == 100_000
    assert main_text("<div>" * 2_000 + "deep" + "</div>" * 2_000) == "deep"


def test_columns(spark):
    rows = [(1, "u", "<p>a</p>", "old"), (1, "u", "<p>a</p>", "old"), (None, None, None, None)]
    got = extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert got.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "u", "a"), (1, "u", "a"), (None, None, "")], key=str)
    assert extracted_pages(spark.createDataFrame([], "html string")).count() == 0
