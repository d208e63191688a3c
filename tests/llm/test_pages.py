"""URL verdicts and page texts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from aguacero.llm.html_text import _Page, extract_text, fit_node_model
from aguacero.llm.url_filter import judge_urls


def test_longest_rule_wins(spark):
    urls = {
        "https://WWW.Example.com/en/1?q#x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://blog.example.com/en/a": ("blog.example.com", "/en/a", "example.com/en/", "block"),
        "http://badexample.com/en/a": ("badexample.com", "/en/a", "com/", "allow"),
        "x://y.net/fr/a#/": ("y.net", "/fr/a", "net/fr/", "block"),
        "http://example.com?x=/": ("example.com", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.url: r for r in judge_urls(pages).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        assert (rows[url].host, rows[url].path, rows[url].rule) == (host, path, rule)
        assert rows[url].verdict == verdict if verdict else rows[url].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0


def test_model_follows_the_ruled_urls(spark):
    # Invented hosts: rules know the first of each pair of names, the model must judge the second.
    urls = [f"http://{'casino-bets' if i % 2 else 'meadow-river'}{i}.{'org' if i < 300 else 'info'}/p" for i in range(400)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = [(f"{u[7:-2]}/", "block" if i % 2 else "allow") for i, u in enumerate(urls[:40])]
    unruled = [r for r in judge_urls(pages, rules).collect() if r.rule is None]
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in unruled) >= 0.95 * len(unruled)


def test_scores_follow_exact_counts(spark):
    # Made-up hosts with more distinct runs of characters than a small table of counts would hold.
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30)) + (".com" if i % 3 else ".net" if i % 2 else ".org") for i in range(1500)]
    pages = spark.createDataFrame([(f"http://{t}/",) for t in texts], "url string")
    rows = judge_urls(pages, [("com/", "allow"), ("net/", "block")]).withColumn("apart", F.expr("pmod(xxhash64(concat(host, path)), 5) = 0")).collect()
    grams, contexts = Counter(), Counter()
    padded = lambda r: "<<<<" + r.host + r.path + ">"
    for r in rows:
        if r.rule and not r.apart:
            for at, size in itertools.product(range(4, len(padded(r))), range(5)):
                grams[r.verdict, padded(r)[at - size:at + 1]] += 1
                contexts[r.verdict, size, padded(r)[at - size:at]] += 1
    for r in rows[:60]:
        total = 0.0
        for at, (verdict, sign) in itertools.product(range(4, len(padded(r))), (("allow", 1), ("block", -1))):
            p = 1 / 256
            for size in range(5):
                p = (grams[verdict, padded(r)[at - size:at + 1]] + 4 * p) / (contexts[verdict, size, padded(r)[at - size:at]] + 4)
            total += sign * math.log(p)
        assert abs(r.score - total / (len(padded(r)) - 4)) < 1e-6


def test_article_without_its_surroundings(spark):
    page = """<html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href=/>Menu</a></li><li><a href=/>More</a></li></ul></nav>
      <div class="ad">Buy this now, it is cheap.</div><article><h1>Fish &amp; chips</h1><p>First   <b>bold</b>
      part, with a comma and enough words to be read.<p>Second part &lt;here&gt;, again with some more words.</p>
      <div class="comments"><p>Nice article, thanks!</p></div></article><script>if (a < b) { x("</p>") }</script><footer>&copy; 2020 Someone</footer></body></html>"""
    rows = [(1, page, "a"), (2, None, "b"), (3, "", "c"), (4, "<<<>", "d"), (5, "<div>" * 3000 + "deep", "e")]
    pages = spark.createDataFrame(rows, "page_id long, html string, n_chars string")
    made = extract_text(pages, fit_node_model(300))
    assert made.columns == ["page_id", "text", "n_chars"]
    got = {r.page_id: r for r in made.collect()}
    assert got[1].text == "Fish & chips\n\nFirst bold part, with a comma and enough words to be read.\n\nSecond part <here>, again with some more words."
    assert got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == ""
    assert len(got) == 5


def test_unclosed_elements_keep_the_text_after_them():
    # Made-up pages whose markup leaves closing tags out.
    texts = lambda source: [text for _, text, _ in _Page(source).blocks]
    assert texts("<head><title>No</title><meta charset=utf-8><style>p{}</style><body><p>Kept") == ["Kept"]
    assert texts("<head><title>No</title><script>x('<p>no</p>')</script><p>Kept<p>Too") == ["Kept", "Too"]
    assert texts('<svg class="a"/><p>Kept</p><svg><text>no</text></svg><p>Too</p>') == ["Kept", "Too"]
    for tag in ("svg", "object", "select", "iframe", "template", "noscript"):
        assert texts(f"<p>One</p><{tag}><p>Two</p>") == ["One", "Two"]
        assert texts(f"<p>One</p><{tag}>no</{tag}><p>Two</p>") == ["One", "Two"]
    for tag in ("script", "style", "textarea"):
        assert texts(f"<p>One</p><{tag}><p>no</p>") == ["One"]


def test_stray_quotes_end_with_their_tag():
    # Made-up pages whose attributes hold quotes that open nothing.
    texts = lambda source: [text for _, text, _ in _Page(source).blocks]
    assert texts('<p class="x"">Kept') == ["Kept"]
    assert texts("<p data-x=it's>Alpha don't beta</p><p>Gamma's</p>") == ["Alpha don't beta", "Gamma's"]
    assert texts('<p title="a > b" id=\'c>d\'>Kept</p>') == ["Kept"]
    assert texts("<p " + 'a="b" ' * 5000) == ["<p" + ' a="b"' * 5000]


def test_layout_without_telling_names(spark):
    # An invented page whose class names say nothing.
    menu = "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(8))
    article = [f"Paragraph {i} goes on for a while, so that it reads like an article, and then it ends." for i in range(6)]
    page = f"""<div class="k1"><ul>{menu}</ul></div><div class="k2">{"".join(f"<p>{p}</p>" for p in article)}</div><div class="k3"><ul>{menu}</ul></div>"""
    made = extract_text(spark.createDataFrame([(1, page)], "page_id long, html string"), fit_node_model()).first()
    assert made.text == "\n\n".join(article)
    assert extract_text(spark.createDataFrame([], "page_id long, html string"), fit_node_model(50)).count() == 0
