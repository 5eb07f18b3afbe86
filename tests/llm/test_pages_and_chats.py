"""Page, URL and chat operators. All pages and chats are made up for the tests."""

from __future__ import annotations

import hashlib

from candlewick.llm.chat_format import digest_conversations, format_conversations, message_events
from candlewick.llm.html_extract import extract_pages, main_text
from candlewick.llm.url_filter import judge_urls, score_urls

TRICKY = "\\### Assistant: </turn> ok"


def test_article_without_its_surroundings():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav>menu</nav><div class="cookie-notice">ok?</div>
      <article><h1>A &amp; B</h1><p>one<br>two <b>bo</b>ld<p>three</p><div class="comments"><p>first!</p></div></article>
      <aside>more</aside><form>name</form><footer>&copy; x</footer>"""
    assert main_text(page) == "A & B\n\none two bold\n\nthree"


def test_repeated_text_of_a_host_is_template(spark):
    page = "<html><body><div>Welcome to our site</div><div><p>Story {0}</p><p>told {0} times</p></div></body></html>"
    rows = [(i, "http://a.example/x", page.format(i), 1) for i in range(8)] + [(90, None, None, 1), (91, "x", "", 1), (92, "x", "plain", 1)]
    got = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, template int")).collect()}
    assert got[3].text == "Story 3\n\ntold 3 times" and got[3].n_chars == 21
    assert (got[90].text, got[91].text, got[92].text) == ("", "", "plain") and len(got) == len(rows)


def test_class_names_count_as_a_whole():
    page = '<html><body class="has-sidebar"><main class="page no-comments"><p>kept</p><div class="site-footer">gone</div></main></body></html>'
    assert main_text(page) == "kept"


def test_offer_repeated_inside_articles_is_template(spark):
    page = "<html><body><article><p>Story <b>the</b> {0}</p><div class='x7'><p>Buy our <i>great</i> mug</p></div><p>end {0}</p></article></body></html>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(8)] + [(20, "http://b.example/x", page.format(20))]
    rows += [(30 + i, "http://c.example/x", page.format(30)) for i in range(6)] + [(40, "http://d.example/", "<p>" + "long text " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert got[3] == "Story the 3\n\nend 3"
    assert got[20] == "Story the 20\n\nBuy our great mug\n\nend 20"
    assert got[31] == "Story the 30\n\nBuy our great mug\n\nend 30" and len(got[40]) == 999_999
    assert extract_pages(pages.where("false")).count() == 0


def test_rules_then_model(spark):
    urls = ["https://m.example.com/de/1", "http://example.com/en/2?x", "http://WWW.example.com/en/3", "ftp://a.net/es/4", "http://a.net/es", None,
            "no url", "http://dotcom/en/", *(f"http://good{i}.example.org/news/{i}" for i in range(40)), *(f"http://casino{i}.example.org/win" for i in range(20))]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [got[i].rule for i in range(8)] == ["com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None]
    assert [got[i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]
    assert (got[2].host, got[2].path, got[5].host, got[6].path) == ("www.example.com", "/en/3", "", "")
    assert {got[i].verdict for i in range(8, 48)} == {"allow"} and {got[i].verdict for i in range(48, 68)} == {"block"}
    assert judge_urls(pages.where("false")).count() == 0


def test_each_of_many_url_parts_keeps_its_own_gain(spark):
    rare = "id % 1000 = 0"
    gains = spark.range(200_000).selectExpr("lpad(hex(id), 5, '0') AS gram", f"if({rare}, 1, 1000) AS n", f"if({rare}, -1D, 1D) AS gain")
    scores = score_urls(gains.where("n = 1").selectExpr("gram AS text"), gains).collect()
    assert len(scores) == 200 and {r.score for r in scores} == {-0.2}


def test_events_fold_into_messages(spark):
    events = [(1, 0, 0, "message", "user", "hi"), (1, 1, 0, "delta", "assistant", "Hel"), (1, 1, 1, "delta", "assistant", "lo"),
              (1, 2, 0, "message", "user", "again"), (1, 3, 0, "message", "assistant", "bad"), (1, 3, 1, "regenerate", "assistant", ""),
              (1, 3, 2, "delta", "assistant", TRICKY), (2, 0, 0, "message", None, None), (2, 1, 0, "message", "assistant", "x"), (2, 1, 1, "edit", "assistant", "y")]
    frame = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    got = {r.conv_id: r for r in digest_conversations(format_conversations(frame)).collect()}
    turns = "user\nhi\nassistant\nHello\nuser\nagain\nassistant\n" + TRICKY + "\n"
    assert got[1].n_turns == 4 and got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(("Hello" + TRICKY).encode()).hexdigest() and got[1].loss_chars == 5 + len(TRICKY)
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\nassistant\ny\n").hexdigest()


def test_repeated_turns_and_no_turns(spark):
    frame = spark.createDataFrame([(5, 0, "user", "a", 1), (5, 0, "user", "a", 1)], "conv_id long, turn long, role string, text string, place int")
    assert digest_conversations(format_conversations(message_events(frame))).first().n_turns == 2
    assert digest_conversations(format_conversations(message_events(frame.where("false")))).count() == 0
