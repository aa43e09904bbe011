"""Main text of small pages.  The pages are made up for the tests."""

import random

from devpulse.llm.html_text import extract_main_text, main_text

PROSE = "A sentence that is long enough to look like the running text of an article, and goes on."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/b">More</a></ul></nav>
<div class="cookie-notice"><p>{PROSE}</p></div><article><h1>Head&shy;line</h1>
<p>{PROSE}<br>Second&nbsp;  line<p>Short.<form><input>Subscribe</form><ul><li>One &amp; two<li>3 &lt; 4</ul>
<div class="ad">{PROSE}</div></article><aside>{PROSE}</aside><section id="comments"><p>{PROSE}</p></section>
<footer>&copy; us</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE).split("\n") == ["Head\xadline", f"{PROSE} Second line", "Short.", "One & two", "3 < 4"]


def test_page_without_article_element():
    page = f"<body><div><a>x</a> <a>y</a> <a>z</a></div><div><p>{PROSE}<p>{PROSE}<p>End.</div></body>"
    assert main_text(page) == f"{PROSE}\n{PROSE}\nEnd."


def test_articles_of_unequal_sections_stay_whole():
    menu = "<div><a>x</a> <a>y</a> <a>z</a></div>"
    long = f"<p>{PROSE}" * 6
    whole = "\n".join([f"First. {PROSE}", *[PROSE] * 6, f"Last. {PROSE}"])
    for tag in ("section", "blockquote", "div"):
        assert main_text(f"<body>{menu}<div><p>First. {PROSE}</p><{tag}>{long}</{tag}><p>Last. {PROSE}</p></div>") == whole
    parts = f"<article><p>First. {PROSE}</article><article>{long}</article><article><p>Last. {PROSE}</article>"
    assert main_text(f"<body>{menu}<main>{parts}</main>") == whole
    assert main_text(f"<body>{menu}{parts}") == whole
    assert main_text(f"<body>{menu}<div><h1>{PROSE}</h1><p>Short.</div>") == f"{PROSE}\nShort."


def test_odd_pages(spark):
    odd = [None, "", "   ", "plain", "<p>cut <b", "<article><p>" + "long " * 100_000, "<" * 1000, "</div></p>x", "&#0;&bogus;"]
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(odd)] * 2, "page_id bigint, url string, html string")
    got = extract_main_text(pages.selectExpr("*", "'clash' AS text")).collect()
    assert len(got) == 2 * len(odd)
    texts = {r.page_id: r.text for r in got}
    assert [texts[i] for i in range(5)] == ["", "", "", "plain", "cut"]
    assert texts[5] == ("long " * 100_000).strip() and texts[7] == "x"
    assert extract_main_text(pages.limit(0)).collect() == []


def test_names_that_only_mention_furniture_hide_nothing():
    for wrapper in ("content has-sidebar", "no-comments", "content-sidebar-wrap", "withAds", "sidebar"):
        assert main_text(f'<body><div class="{wrapper}"><article><p>{PROSE}</article></div>') == PROSE
        assert main_text(f'<body><div class="{wrapper}"><p>{PROSE}<p>{PROSE}</div>') == f"{PROSE}\n{PROSE}"
    sections = "".join(f'<section id="{name}"><p>{name}: {PROSE}</p></section>' for name in ("search-methods", "social-history", "search", "related-work"))
    assert main_text(f"<article>{sections}</article>").count("\n") == 3
    comments = f'<section id="comments"><article class="comment-body"><p>{PROSE}</article><article><p>{PROSE}</article></section>'
    assert main_text(f"<body><article><p>Text. {PROSE}</article>{comments * 9}") == f"Text. {PROSE}"


def test_pages_without_article_element_lose_menus_and_keep_links_in_text():
    menu = "<div><a>Home</a> <a>More</a></div>"
    body = f'<div><p>{PROSE}<p><a href="/x">One link alone</a><p>{PROSE}</div>'
    text = f"{PROSE}\nOne link alone\n{PROSE}"
    assert main_text(f"<body>{menu}{body}<div>Copyright 2020 by us. {PROSE}</div>") == text
    assert main_text(f"<body>{menu}{body}<div>&copy; us. {PROSE}</div>") == text
    assert main_text(f"<body><main><header><a>Home</a> <a>More</a></header>{body}</main>") == text
    assert main_text(f"<body><a>Home</a> <a>More</a><p>{PROSE}<!-- open <p>raw <b>markup") == PROSE


def test_made_up_pages_give_their_article():
    """Articles of known text inside random wrappers and between random furniture."""
    r = random.Random(4)
    menus = ['<nav><a>A</a> <a>B</a></nav>', '<div class="main-menu"><a>A</a> <a>B</a></div>', "<ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul>", "<div><a>A</a> | <a>B</a></div>"]
    extras = [f"<aside>{PROSE}</aside>", f'<div class="cookieNotice">{PROSE}</div>', f"<footer>{PROSE}</footer>", f'<div id="comments"><p>{PROSE}<p>{PROSE}</div>', f'<div class="ad">{PROSE}</div>', "<form>Name <input></form>"]
    for _ in range(300):
        lines = [" ".join(r.choices(PROSE.split(), k=r.choice([3, 15, 40, 90]))) for _ in range(r.randrange(2, 12))]
        lines[0] = PROSE
        inner = "".join(f"<{tag}>{line}</{tag}>" for line in lines for tag in [r.choice(["p", "p", "p", "h2", "blockquote", "div"])])
        tag = r.choice(["article", "main", "div", "section"])
        page = f"<{tag}>{inner}</{tag}>"
        for _ in range(r.randrange(3)):
            page = f'<div class="{r.choice(["wrap", "has-sidebar", "page no-comments", "layout-2"])}">{page}</div>'
        before, after = (r.sample(extras, r.randrange(3)) for _ in range(2))
        html = f"<body>{r.choice(menus)}{''.join(before)}{page}{''.join(after)}"
        assert main_text(html) == "\n".join(lines), html
