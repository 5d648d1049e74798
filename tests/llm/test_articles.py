"""Article texts of invented pages whose main text is known."""

import pytest

from riskstream.llm import articles

PAGES = "page_id long, url string, html string, article string, root string"


def page(i, body, host="news.example.com"):
    html = (f"<!DOCTYPE html><html><head><title>T{i}</title><script>var a='</p>';</script></head><body><header>News {i}</header>"
            f"<nav><a href=/x>menu {i}</a></nav><div class='cookie notice'>We use cookies</div><article>{body}"
            f"<p>Subscribe to our letters</p></article><div id=comments><p>Reader says {i} " + "bla " * 200
            + f"</p></div><aside>more {i}</aside><footer>&copy; {i}</footer></body></html>")
    return i, f"https://{host}/a/{i}?x=1", html, "clash", "clash"


def test_articles_without_their_surroundings(spark):
    rows = [page(i, f"<h1>Title {i}</h1><p><b>First &amp;  line {i}<br>{'word%d ' % i * 40}<p>Second\n{i}&nbsp;<i>é</i>😀 {i * i} <ul><li>a{i}<li>b{i}</ul>") for i in range(30)]
    out = articles.extract_articles(spark.createDataFrame(rows, PAGES)).collect()
    for r in out:
        i = r.page_id
        assert r.article == f"Title {i}\n\nFirst & line {i} {('word%d ' % i * 40).strip()}\n\nSecond {i} é😀 {i * i}\n\na{i}\n\nb{i}"


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<script>x", ""), ("<p>a<p>b</div></p>c", "a\n\nb\n\nc"),
    ("<div><div><p>" * 3000 + "deep", "deep"), ("<nav>x</nav><p>t &lt;b&gt; &#8364; &am", "t <b> € &am")])
def test_odd_pages(html, text):
    assert articles.article(articles.Page(html or "").blocks) == text


STORY = "<h1>Title {i}</h1><p>" + "story{i} " * 60 + "</p>"
TEXT = "Title {i}\n\n" + ("story{i} " * 60).strip()


@pytest.mark.parametrize("body,text", [
    ("<body class='has-sidebar'><div class=story>" + STORY + "</div><div class=sidebar>Side {i}</div></body>", TEXT),
    ("<body><article class='post social-share-enabled'>" + STORY + "</article></body>", TEXT),
    ("<body><article>" + STORY + "<div class='related-work'><p>Work {i}</p></div></article></body>", TEXT + "\n\nWork {i}"),
    ("<body><article>" + STORY + "<section class='replies'><p>Reader {i}</p></section></article></body>", TEXT),
    ("<body><div class='share'>" + STORY + "</div></body>", TEXT),
    ("<body><article>" + STORY + "<article class='comment-body'>Reader {i}</article></article></body>", TEXT)])
def test_names_that_mark_asides_and_names_that_do_not(body, text):
    assert articles.article(articles.Page(body.replace("{i}", "7")).blocks) == text.replace("{i}", "7")


def test_every_layout_of_a_host_has_its_own_wrapper(spark):
    """The rare layout is one page in fifty; its constant lines, menus and articles are still told apart."""
    often = "<body><div class=wrap><div class='news n{i}'>" + STORY + "<p>Printed on grey paper.</p></div><div>Terms of use</div></div></body>"
    rare = ("<body><div class=photo>" + STORY + "<p>All pictures by the house.</p><div class=more><a href=1>More {i}</a> "
            "<a href=2>Even more {i}</a></div></div><div class=low>See you {i}</div></body>")
    rows = [(i, "http://h.example/x", (rare if i % 50 == 0 else often).replace("{i}", f"{i}"), None, None) for i in range(300)]
    rows += [rows[0]] * 400
    out = articles.extract_articles(spark.createDataFrame(rows, PAGES), to="text").collect()
    assert len(out) == 700
    assert {(r.page_id, r.text) for r in out} == {(i, TEXT.replace("{i}", f"{i}")) for i in range(300)}


def test_very_long_page(spark):
    html = "<body><nav>menu</nav><article>" + "".join(f"<p>line {i}</p>" for i in range(50_000)) + "</article></body>"
    out = articles.extract_articles(spark.createDataFrame([(1, "http://a.example/", html, None, None)], PAGES)).first()
    assert out.article == "\n\n".join(f"line {i}" for i in range(50_000))


def test_copies_are_not_a_template(spark, folder):
    rows = [page(1, "<p>" + "the same text on all pages " * 9)] * 9 + [(None, None, None, None, None)]
    out = articles.page_articles(spark, folder(pages=spark.createDataFrame(rows, PAGES))).collect()
    assert len(out) == 10 and sum("the same text" in r.text for r in out) == 9 and all(r.n_chars == len(r.text) for r in out)


def test_empty_table(spark, folder):
    assert articles.page_articles(spark, folder(pages=spark.createDataFrame([], PAGES))).collect() == []
