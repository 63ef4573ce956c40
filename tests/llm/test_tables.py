"""Contamination, vector links, URL rules and page texts on small invented rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.contamination import build_index, contamination, drop_contaminated, find_passages, item_terms
from tessera.llm.html import describe, extract_main_text, fit_block_labeller, page_blocks
from tessera.llm.urls import UrlRules, judge_urls, split_url
from tessera.llm.vectors import link_vectors


def test_contamination_matches_brute_force(spark):
    generator = random.Random(4)
    pool = ["a", "b", "c", "Dé", "e1", "f"]

    def some(n):
        return "".join(w + generator.choice([" ", ", ", "\n", " - "]) for w in generator.choices(pool, k=n))

    items = [(i, some(generator.choice([0, 1, 3, 5, 9, 14]))) for i in range(12)] + [(50, None), (1, "b c")]
    texts = [(i, some(generator.randint(0, 60))) for i in range(60)] + [(99, None), (None, "a b c " * 9), (7, "a"), (7, "a")]
    texts += [(100, items[5][1] * 40)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("term", F.lit(1))
    bench = spark.createDataFrame(items, "item_id bigint, text string")

    def split(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return "".join(c if c.isalnum() else " " for c in low).split()

    want = []
    for doc_id, text in texts:
        own, hit, ids = split(text), set(), set()
        for item_id, item in items:
            ws = split(item)
            k = min(5, len(ws))
            for at in range(len(ws) - k + 1 if ws else 0):
                for start in range(len(own) - k + 1):
                    if own[start:start + k] == ws[at:at + k]:
                        hit.update(range(start, start + k))
                        ids.add(str(item_id))
        want.append((str(doc_id), len(own), len(hit), sorted(ids), 0 < len(hit) and 20 * len(hit) >= len(own)))
    rows = contamination(docs, bench, window=5).collect()
    got = [(str(r.doc_id), r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows]
    assert sorted(got) == sorted(want)
    kept = drop_contaminated(docs, bench, window=5)
    assert kept.columns == docs.columns and kept.count() == sum(not w[4] for w in want)
    assert contamination(docs, bench.limit(0)).where("contaminated or n_hit > 0").count() == 0
    assert contamination(docs.limit(0), bench).count() == 0


def test_proximity_match_allows_moved_words(spark):
    docs = spark.createDataFrame([(1, "red green or blue car"), (2, "red green far away from blue")], "doc_id bigint, text string")
    terms = item_terms(spark.createDataFrame([(5, "red green blue")], "item_id bigint, text string"))
    index = build_index(docs, terms)
    assert find_passages(index, terms, slop=0).count() == 0
    assert find_passages(index, terms, slop=1).count() == 1
    assert find_passages(index, terms, slop=3).select("row_a").distinct().count() == 2


def test_vector_links_match_brute_force(spark):
    generator = np.random.default_rng(6)
    base = generator.standard_normal((40, 24))
    rows = [(i, (base[i % 40] + generator.standard_normal(24) * 0.03).tolist(), i % 2) for i in range(160)]
    rows += [(500 + i, (base[0] + generator.standard_normal(24) * 0.02).tolist(), 0) for i in range(700)]
    rows += [(2000 + i, base[1].tolist(), 1) for i in range(50)]
    links_with_nothing = [(3000, None, 1), (3001, [0.0] * 24, 1), (3002, [1.0, None], 1), (3003, base[0].tolist(), None),
                          (3004, [float("nan")] * 24, 0), (3005, [float("inf")] * 24, 0), (3006, [], 0)]
    frame = spark.createDataFrame(rows + links_with_nothing, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(frame).collect()}
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :])
    root = ids.copy()
    while ((lower := np.where(close, root[None, :], 10 ** 9).min(1)) != root).any():
        root = lower
    want = {int(i): (int(n) - 1, int(r), bool(i == r)) for i, n, r in zip(ids, close.sum(1), root)}
    want |= {row[0]: (0, row[0], True) for row in links_with_nothing}
    assert got == want
    assert link_vectors(frame.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "a.org/f")]
    cases = {
        "http://x.example.NET/en/1?q=/": ("x.example.net", "/en/1", "example.net/en/", "allow"),
        "http://x.example.net/env": ("x.example.net", "/env", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://hypernet/": ("hypernet", "/", None, "allow"),
        "https://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "https://b.a.org/full/x": ("b.a.org", "/full/x", "a.org/f", "allow"),
        "https://a.org/e?u=://": ("a.org", "/e", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    frame = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: tuple(r.found) for r in frame.select("url", judge_urls(rules).alias("found")).collect()} == cases
    assert split_url("x://H?a/b") == ("h", "")
    assert UrlRules([], "block").judge("a", "/") == (None, "block")


def test_page_texts(spark):
    # Invented pages: a menu, an advert, an article with a reader comment, and a footer.
    def page(i):
        return (f"<html><head><title>T</title><style>p {{}}</style></head><body><nav><ul><li><a href='/'>Home {i}</a></ul></nav>"
                f"<div class='ad'>Buy now</div><article><h1>Story {i}</h1><p>It was a long &amp; quiet\n day.<p><b>Then it"
                f" ended.</b><br><script>var x='</p>';</script></article><footer>Terms</footer>")

    rows = [(i, page(i)) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "<div class='sidebar'>Other stories</div>" + page(52)
                                   + "<div class='comments'><p>Nice one, thanks.</p></div>")]
    frame = spark.createDataFrame(rows, "page_id bigint, html string")
    got = {r[0]: r[1] for r in frame.select("page_id", extract_main_text(fit_block_labeller(frame))).collect()}
    for i in [*range(40), 52]:
        assert got[i] == f"Story {i}\n\nIt was a long & quiet day.\n\nThen it ended."
    assert got[50] == got[51] == ""
    assert fit_block_labeller(frame.limit(0)).margins([]) == []


def test_page_in_a_form_without_telling_names(spark):
    # Invented pages: menu, advert, article and footer share their words.
    generator = random.Random(8)

    def some(number):
        return " ".join(generator.choices("the old town has seen a long and cold winter".split(), k=number))

    def page(menu, advert, article, footer):
        said = [some(generator.randint(3, 60)) + "." for _ in range(generator.randint(3, 9))]
        return said, (f"<html><body><form id=f><{menu}><ul>" + "".join(f"<li><a href=/>{some(1)}</a>" for _ in range(5)) +
                      f"</ul></{menu}><div{advert}>{some(5)}.</div><{article}>" + "".join(f"<p>{t}</p>" for t in said) +
                      f"</{article}><{footer}>{some(4)}</{footer}></form></body></html>")

    taught = [page("nav", " class=ad", "article", "footer")[1].replace("<form id=f>", "") for _ in range(200)]
    network = fit_block_labeller(spark.createDataFrame(list(enumerate(taught)), "page_id bigint, html string"))
    for said, html in [page("div", "", "div", "div") for _ in range(20)]:
        margins = network.margins([describe(page_blocks(html))])[0]
        assert [b.text for b, margin in zip(page_blocks(html), margins) if margin > 0] == said


def test_blocks_of_broken_markup():
    assert [b.text for b in page_blocks("a < b <p>x<!-- <p>no</p> --> y<td>z</nothing> &lt;w&gt;<script>never")] == [
        "a < b", "x y", "z <w>"]
    assert len(page_blocks("<div>" * 3000 + "deep" + "<p " + "a" * 100_000)) >= 1
