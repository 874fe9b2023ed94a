"""URL rules, web archives and main text on small made-up pages."""

from __future__ import annotations

import base64
import hashlib
import random

from wardflow.llm.html_blocks import leaf_blocks
from wardflow.llm.main_text import extract_main_text
from wardflow.llm.url_rules import UrlRule, judge_urls
from wardflow.llm.warc import LoserTree, capture_history, read_runs, write_archives
from wardflow.session import new_output_dir


def test_written_rules_and_mined_rules(spark):
    rules = [UrlRule("allow", "org/"), UrlRule("block", "a.org/es/"), UrlRule("block", "com/de/")]
    urls = ["http://A.org/es/1?x", "http://b.a.org/en", "https://xorg/", "ftp://c.com/de/#t", None, "no scheme",
            "http://bad.net/shop/9", "http://good.net/9", "http://a.org?es/", ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labelled = spark.createDataFrame([(f"http://bad.net/shop/{i}", "block") for i in range(20)] +
                                     [(f"http://good.net/{i}", "allow") for i in range(20)] + [(None, "allow")],
                                     "url string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules, labelled).collect()}
    assert got == {
        0: ("a.org", "/es/1", "a.org/es/", "block"), 1: ("b.a.org", "/en", "org/", "allow"),
        2: ("xorg", "/", None, "allow"), 3: ("c.com", "/de/", "com/de/", "block"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("bad.net", "/shop/9", None, "block"), 7: ("good.net", "/9", None, "allow"),
        8: ("a.org", "", None, "allow"), 9: ("", "", None, "allow")}
    assert judge_urls(pages, rules, labelled.limit(0)).count() == len(urls)


def test_rare_bad_hosts_are_found_among_many_addresses(spark):
    labelled = spark.range(10_000).selectExpr(
        "concat(if(id < 20, 'http://bad.net/', 'http://good.org/'), id) as url", "if(id < 20, 'block', 'allow') as verdict")
    pages = spark.createDataFrame([(1, "http://bad.net/x"), (2, "http://good.org/x")], "page_id bigint, url string")
    assert {r["page_id"]: r["verdict"] for r in judge_urls(pages, [], labelled).collect()} == {1: "block", 2: "allow"}


def test_archives_round_trip(spark):
    # The second payload looks like a record of its own.
    html = ["<p>é</p>", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n", None, "", "<p>é</p>", "long " * 100_000, "<p>é</p>"]
    urls = ["http://b.org/", "http://a.org/x\r\ny", None, "", "http://b.org/", "http://c.org", "http://a.org/"]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html))],
                                  "page_id bigint, url string, html string")
    path = new_output_dir(spark, "archives")
    write_archives(pages.repartition(3), path)
    rows = capture_history(read_runs(spark, path)).collect()
    last = {h or "": i for i, h in enumerate(html)}
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows} == {
        i: (len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(),
            "response" if last[h or ""] == i else "revisit", None if last[h or ""] == i else last[h or ""])
        for i, h in enumerate(html) for b in [(h or "").encode()]}
    keys = [(r["url_key"], r["captured"], r["page_id"]) for r in rows]
    assert keys == sorted(keys)
    empty = new_output_dir(spark, "archives")
    write_archives(pages.limit(0), empty)
    assert capture_history(read_runs(spark, empty)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(5)
    for n in range(8):
        runs = [sorted((rng.randrange(9), k) for k in range(rng.randrange(6))) for _ in range(n)]
        assert list(LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_main_text_of_unseen_templates(spark):
    # Made-up pages with other words and structures than the training pages.
    page = ("<html><head><title>t</title><script>x='</p>'</script></head><body><nav><a href=/>Start</a></nav>"
            "<div class='cookie-notice'>We use cookies.</div><article><h1>Fish &amp; ships</h1><p>First\n  line<br>on."
            "<p><b>Second</b> one.</p><div class='comments'><p>Nice text, thank you.</p></div></article>"
            "<footer>Imprint</footer></body></html>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>Home</a></nav>")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    text = "Fish & ships\nFirst line on.\nSecond one."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_broken_markup_ends():
    assert [b.text for b in leaf_blocks("<p>a<p>b</div><!-- c")] == ["a", "b"]
    for page in ("<a '" * 20_000, "<" * 50_000, "<script>" * 1_000):
        leaf_blocks(page)
