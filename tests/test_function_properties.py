"""Column functions against plain-Python statements of the same rules, on random
and odd text (blanks, tabs, separators, non-ASCII, emoji).  Each property builds
one DataFrame of all examples, so Spark runs one job per property."""

import hashlib
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import messages as MF
from tessera.functions import news as NF
from tessera.functions import text as TF

ALPHABET = st.sampled_from(list("ab Z.,:#_\t\n()é❤-/") + ["List(", ". ", "not ", "good", "bad",
                                                         "#Alpha", "MENAFN", ".example"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _apply(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.x for r in df.select("i", expr.alias("x")).orderBy("i").collect()]


@SETTINGS
@given(texts=TEXTS)
def test_list_items(spark, texts):
    def python(t):
        body = t[5:] if t.startswith("List(") else t
        body = body[:-1] if body.endswith(")") else body
        items = [re.sub(r"^\s+|\s+$", "", x) for x in body.split(",")]
        return [x for x in items if x != ""]
    assert _apply(spark, texts, TF.list_literal_items("t")) == [python(t) for t in texts]


@SETTINGS
@given(texts=TEXTS)
def test_tokens_sentences_ascii(spark, texts):
    assert _apply(spark, texts, TF.tokenize("t")) == [[x for x in re.split(r"\s+", t) if x]
                                                       for t in texts]
    assert _apply(spark, texts, TF.split_sentences("t")) == [t.split(". ") for t in texts]
    assert _apply(spark, texts, TF.strip_non_ascii("t")) == [
        "".join(c for c in t if ord(c) < 128) for t in texts]


@SETTINGS
@given(texts=TEXTS)
def test_hashtags(spark, texts):
    want = [[m.lower() for m in re.findall(r"#[A-Za-z0-9_]+", t)] for t in texts]
    assert _apply(spark, texts, TF.hashtags("t")) == want


@SETTINGS
@given(texts=TEXTS)
def test_sentiment_score(spark, texts):
    def python(t):
        tokens = re.findall(r"[a-z]+", "".join(c for c in t if ord(c) < 128).lower())
        s = 0
        for i, tok in enumerate(tokens):
            v = MF.LEXICON.get(tok, 0)
            s += -v if i > 0 and tokens[i - 1] == "not" else v
        return s / math.sqrt(s * s + MF.ALPHA)
    got = _apply(spark, texts, MF.sentiment_score("t"))
    assert got == [python(t) for t in texts]


@SETTINGS
@given(texts=TEXTS)
def test_md5_bucket(spark, texts):
    want = [int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) % 300 for t in texts]
    assert _apply(spark, texts, TF.md5_bucket("t", 300)) == want


@SETTINGS
@given(texts=TEXTS)
def test_clean_text_menafn_and_newlines(spark, texts):
    def python(t):
        m = re.match(r"\([^)]*\)", t, re.S)
        if m and "MENAFN" in m.group(0):
            t = t[m.end():]
        return t.replace("\n", " ")
    df_texts = [t for t in texts]
    got = _apply(spark, df_texts, NF.clean_text(F.lit("menafn_gulf"), "t"))
    assert got == [python(t) for t in df_texts]


@SETTINGS
@given(texts=TEXTS)
def test_section_links(spark, texts):
    def python(u):
        i = u.find(".example")
        if i >= 0:
            j = u.find("/", i + len(".example"))
            u = u[: i + len(".example")] + (u[j:] if j >= 0 else "")
        m = re.match(r"[^:/]+://[^/]*", u)
        host = m.group(0) if m else ""
        return host + "/world_" + u.split("/")[-1]
    urls = ["http://" + t.replace("\n", "") for t in texts]
    assert _apply(spark, urls, NF.canonical_url(F.lit("world_ledger"), "t")) == [python(u) for u in urls]


@SETTINGS
@given(values=st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False)
                       | st.sampled_from([5.0, 0.0005, 4.333333333333333, 1e-7, 12345678.5,
                                          1e10, -2.5e-5, 0.1, 0.0]), min_size=1, max_size=40))
def test_double_text(spark, values):
    from decimal import Decimal
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r.x for r in df.select("i", TF.double_text("v").alias("x")).orderBy("i").collect()]
    for v, text in zip(values, got):
        assert float(text) == v
        assert "E" not in text and "e" not in text and "." in text and not text.endswith(".")
        want = format(Decimal(repr(v)), "f")
        if "." not in want:
            want += ".0"
        assert text == want


@SETTINGS
@given(stamps=st.lists(st.tuples(
    st.datetimes(min_value=__import__("datetime").datetime(1990, 1, 1),
                 max_value=__import__("datetime").datetime(2030, 12, 31)).map(
        lambda d: d.replace(microsecond=0)),
    st.integers(min_value=-12 * 60, max_value=14 * 60).map(lambda m: m - m % 15),
    st.sampled_from(["gmt", "offset", "iso"])), min_size=1, max_size=30))
def test_feed_dates_round_trip(spark, stamps):
    import datetime as dt
    texts, want = [], []
    for moment, minutes, form in stamps:
        if form == "gmt":
            texts.append(moment.strftime("%a, %d %b %Y %H:%M:%S GMT"))
        elif form == "iso":
            texts.append(moment.strftime("%Y-%m-%dT%H:%M:%SZ"))
        else:
            local = moment + dt.timedelta(minutes=minutes)
            sign = "+" if minutes >= 0 else "-"
            hh, mm = divmod(abs(minutes), 60)
            texts.append(local.strftime("%a, %d %b %Y %H:%M:%S ") + f"{sign}{hh:02d}{mm:02d}")
        want.append(moment)
    assert _apply(spark, texts, NF.parse_feed_date("t")) == want


HTML_PIECES = st.sampled_from([
    "<article>", "<ARTICLE class='x'>", "</article>", "</Article >", "<articles>", "<script>",
    "</script>", "<style type='t'>", "</style>", "<p>", "</p>", "<b>", "&amp;", "&lt;", "&gt;",
    "&quot;", "&#39;", "&nbsp;", "&copy;", "&amp;lt;", "word", "Two", " ", "\n", "\t", "<", ">"])
PAGES = st.lists(st.lists(HTML_PIECES, max_size=16).map("".join), min_size=1, max_size=30)


@SETTINGS
@given(pages=PAGES)
def test_article_text(spark, pages):
    def python(html):
        start = re.search(r"(?i)<article(?:\s[^>]*)?>", html)
        if not start:
            return ""
        rest = html[start.end():]
        end = re.search(r"(?i)</article\s*>", rest)
        body = rest[:end.start()] if end else rest
        body = re.sub(r"(?is)<script(?:\s[^>]*)?>.*?(?:</script\s*>|\Z)", "", body)
        body = re.sub(r"(?is)<style(?:\s[^>]*)?>.*?(?:</style\s*>|\Z)", "", body)
        body = re.sub(r"<[^>]*>", "", body)
        for entity, char in NF.ENTITIES:
            body = body.replace(entity, char)
        body = re.sub(r"[ \t\n\x0b\f\r\xa0]+", " ", body)
        return body.strip(" ")
    assert _apply(spark, pages, NF.article_text("t")) == [python(p) for p in pages]


CLEAN_PIECES = st.sampled_from([
    "(photo by REUTERS", "(photo by REUTERS/A B)", ")", "(", "MENAFN", "(MENAFN - X)", " ", "\n",
    "Subscribe to our newsletter for the latest headlines delivered every morning.", "text",
    "Subscribe"])


@SETTINGS
@given(texts=st.lists(st.lists(CLEAN_PIECES, max_size=8).map("".join), min_size=1, max_size=30),
       site=st.sampled_from(["boiler_times", "photo_daily", "menafn_east", "menafn_gulf", "other"]))
def test_clean_text_all_rules(spark, texts, site):
    literal = NF.CLEAN_RULES[0][2]

    def python(t):
        if site == "boiler_times":
            t = t.replace(literal, "")
        if site == "photo_daily":
            i = t.find("(photo by REUTERS")
            j = t.find(")", i + 1) if i >= 0 else -1
            if j >= 0:
                t = t[j + 1:]
        if site in ("menafn_east", "menafn_gulf") and t.startswith("("):
            j = t.find(")")
            if j >= 0 and "MENAFN" in t[1:j]:
                t = t[j + 1:]
        return t.replace("\n", " ")
    assert _apply(spark, texts, NF.clean_text(F.lit(site), "t")) == [python(t) for t in texts]
