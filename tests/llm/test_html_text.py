"""The article is kept whole and everything around it goes. All pages here are made up for the tests."""

from __future__ import annotations

from arenalake.llm.html_text import extract_text, main_text

_LONG = "This is the first of the paragraphs that the article has, and it is long enough to be told from a menu."


def test_article_with_everything_around_it():
    page = f"""<!DOCTYPE html><html><head><title>Not text</title><style>p {{}}</style></head><body>
      <header><a href="/">Home</a> The name of the site</header>
      <nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
      <div class="cookie-notice">We use cookies and you have to agree with this long notice that is of no use to you.</div>
      <article><header><h1>The &amp; title</h1></header><p>{_LONG}<p>Short <b>bo</b>ld&nbsp;one.<br>Next
      line<script>var x = "</p><p>no";</script></p><!-- <p>hidden</p> --><div class="ad">Buy the best of all and be happy.</div>
      <p>a &lt; b</p><section id="comments"><article><p>{_LONG}</p></article></section></article>
      <aside><p>{_LONG}</p></aside><form>The form is for you <input> and for all of us who are here to fill it in now.</form>
      <footer>&copy; the owners of the site</footer></body></html>"""
    assert main_text(page) == f"The & title\n{_LONG}\nShort bold one. Next line\na < b"


def test_page_without_article_element():
    page = f"""<div id="menu"><a>One</a> <a>Two</a></div><div><p>Heading</p><p>{_LONG}</p><p>End.</p></div>
      <p><a href="/x">A long list of links is not a text, even if it has the words of a text</a></p>"""
    assert main_text(page) == f"Heading\n{_LONG}\nEnd."


def test_short_article_is_not_judged_by_the_menu():
    assert main_text("<nav><a>The menu</a></nav><article><h1>Brief</h1></article><footer>of it</footer>") == "Brief"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p>") == main_text("<script>unclosed") == ""
    assert main_text("plain text only") == "plain text only"
    assert main_text("1 < 2 and <a title='>'>3</a> > 2 are both true") == "1 < 2 and 3 > 2 are both true"
    assert main_text("<nav>never closed <article><p>Text") == "Text"
    assert main_text("<div>" * 20_000 + "deep") == "deep"


def test_embedded_elements_take_only_their_own_content():
    for tag in ('<svg viewBox="0 0 1 1"/>', "<math/>", "<button>", "<object data='x'>", "<video src='x'>", "<video-player></video-player>"):
        page = f"<article><p>{_LONG}</p>{tag}<p>{_LONG}</p></article><footer><button>Top</button></footer>"
        assert main_text(page) == f"{_LONG}\n{_LONG}", tag
    page = f"<article><p>{_LONG} <svg><style/><title>No</title><text>no</text></svg>And <object><p>no</p><b>no</b></object>more.</p><p>End"
    assert main_text(page) == f"{_LONG} And more.\nEnd"
    assert main_text(f"<article><p>Kept <button>too</p><p>{_LONG}</p></article>") == f"Kept\ntoo\n{_LONG}"
    assert main_text("<p>a" + "<button>" * 20_000 + "b") == "a\nb"


def test_names_do_not_take_running_text():
    for start in ("<body class='comments-open'>", "<article class='post has-comments'>", "<body class='sidebar'><main id='comments'>"):
        assert main_text(f"{start}<h1>Title</h1><p>{_LONG}</p>") == f"Title\n{_LONG}", start
    for name in ("discussion", "related-work"):
        page = f"<article><p>{_LONG}</p><section id='{name}'><h2>More</h2><p>{_LONG}</p></section></article>"
        assert main_text(page) == f"{_LONG}\nMore\n{_LONG}", name
    assert main_text(f"<div class='has-sidebar'><p>{_LONG}</p></div>") == _LONG
    long = f"{_LONG} {_LONG}"
    assert main_text(f"<p>{_LONG}</p><div class='widget'><h2>More</h2><p>{long}</p></div>") == f"{_LONG}\nMore\n{long}"
    assert main_text(f"<p>{_LONG}</p><div class='comment-list'><p>{long}</p></div><div id='main_menu'>Short</div>") == _LONG


def test_adverts_notices_and_comments_go_whatever_their_length():
    long = f"{_LONG} {_LONG} {_LONG}"
    for name in ("ad", "advert-box", "cookie-notice", "consent", "comments", "comment-list", "related-posts", "sponsored", "newsletter"):
        part = f"<div class='{name}'><p>{long}</p><article><p>{long}</p></article></div>"
        assert main_text(part) == "", name
        assert main_text(f"<article><p>{_LONG}</p>{part}<p>The end.</p></article>") == f"{_LONG}\nThe end.", name
    assert main_text("<nav>Menu</nav><div id='sidebar'>Short</div><footer>Foot</footer>") == ""
    for chapter in ("discussion", "related-work", "notice-period", "adaptation", "commentary"):
        page = f"<article><p>{_LONG}</p><section id='{chapter}'><h2>More</h2><p>{long}</p></section></article>"
        assert main_text(page) == f"{_LONG}\nMore\n{long}", chapter
    assert main_text(f"<div class='cookie-notice'><main><p>{_LONG}</p></main></div>") == _LONG


def test_table(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (1, "<p>a", "old"), (2, None, "old")], "page_id int, html string, text string")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, "a"), (1, "a"), (2, "")]
