"""Main text of pages whose markup or host is unusual."""

import pytest

from clipwatch.llm import pages

MENU = "<div class='menu'><a href='/'>Home</a> <a href='/n'>News</a></div>"


@pytest.mark.parametrize(
    "html",
    [
        f"<body><form id='aspnetForm'>{MENU}<article>Story</article></form></body>",
        f"<body class='right-sidebar'>{MENU}<article>Story</article></body>",
        f"{MENU}<div class='has-sidebar'><main><p>Story</p></main><div class='sidebar'>More</div></div>",
        "<div>Home News Sport Weather</div><div class='nav-open'><article>Story</article></div>",
        "<article>Story<div class='comments'><article>Reply</article></div></article><aside><article>Teaser</article></aside>",
        "<main><p>Story</p><div class='promo'><article>Card</article></div></main>",
    ],
)
def test_wrappers_do_not_hide_the_article(html):
    assert pages.split_page(html)[0] == "Story"


def test_wrapped_page_without_article_may_be_main_text():
    _, other, may_be = pages.split_page(f"<form class='nav-open'>{MENU}<div>A story of some length</div></form>")
    assert dict(zip(other, may_be)) == {"Home News": False, "A story of some length": True}


def test_boilerplate_of_a_section_on_a_large_host(spark, monkeypatch):
    """Four of 100 pages have a menu of their own; pages are compared in parts of one."""
    monkeypatch.setattr(pages, "PART_TOKENS", 1)
    menu = "<div>Rugby Tennis Golf Cricket Rowing Sailing Boxing Judo Fencing</div>"
    story = lambda n: " ".join(f"s{n}w{i}" for i in range(12))
    rows = [(n, "http://a.example/x", (menu if n % 25 == 0 else "") + f"<p>{story(n)}</p>") for n in range(100)]
    rows += [(n, "http://b.example/x", f"{menu}<p>{story(n)}</p>") for n in (100, 101)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7))
    own = {n: story(n) for n in range(100)}
    few = {n: f"Rugby Tennis Golf Cricket Rowing Sailing Boxing Judo Fencing {story(n)}" for n in (100, 101)}
    assert {r.page_id: r.text for r in found.collect()} == own | few


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article>One<audio-player>two</audio-player><svg-icon>x</svg-icon><title-block>three</title-block></article>", "One two x three"),
        ("<article><h2 id='related-work'>Related work</h2><section id='social-policy'>Policy</section></article>", "Related work Policy"),
        ("<article>Text<div id='related-posts'>Other</div><div id='comments'>No</div><ul class='social'>Share</ul></article>", "Text"),
        ("<article><p title=it's>One</p><p>it's <a title=\"a > b\" href='#'>two</a></p></article>", "One it's two"),
        ("<header>Site</header><main><header>Headline</header>Text</main>", "Headline Text"),
    ],
)
def test_only_chrome_is_dropped(html, text):
    assert pages.split_page(html)[0] == text


def _texts(spark, rows):
    return {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_pages_without_markup_keep_articles(spark):
    """Copies of an article, and articles that begin alike; the made-up host has a header and a footer on all pages."""
    page = lambda story: f"<header>The Daily Example of all news</header><div>Home News Sport</div><div>Weather Travel Food Music</div><p>{story}</p><div>All rights reserved by the Daily Example of news 2019</div>"
    words = lambda n: " ".join(f"s{n}w{i}" for i in range(40))
    opening = "Our reporter in the north writes about the weather today"
    stories = [words(0)] * 4 + [f"{opening} {words(n)}" for n in range(1, 5)]
    rows = [(n, "http://a.example/x", page(story)) for n, story in enumerate(stories)]
    assert _texts(spark, rows) == dict(enumerate(stories))
    # Alone on their host, nothing tells the menu of copies from their text.
    assert all(words(0) in text for text in _texts(spark, rows[:4]).values())


def test_odd_rows_and_empty_tables(spark):
    long = "<p>" + "word " * 600_000 + "</p>"
    rows = [(1, None, "<article>a</article>"), (1, None, "<article>a</article>"), (None, "", ""), (2, "no url", None), (3, "http://a.example", long)]
    schema = "page_id long, url string, html string, content long, host string"
    found = pages.extract_main_text(spark.createDataFrame([(*r, 5, "h") for r in rows], schema)).collect()
    assert sorted(len(r.text) for r in found) == [0, 0, 1, 1, 2_999_999]
    assert pages.extract_main_text(spark.createDataFrame([], schema)).count() == 0
