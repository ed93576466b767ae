"""URL verdicts and text statistics against plain Python on random small input, made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from aerolens.llm import quality_rules, url_filter

RULES = (*url_filter.RULES, ("m.net/es/a", "allow"), ("org/fr", "block"))


def plain_verdict(url):
    """(host, path, rule, verdict of the rule) by reading the URL from left to right."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    host, path = re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path
    fits = [(rule, verdict) for rule, verdict in RULES
            if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    return host, path, *(max(fits, key=lambda r: len(r[0])) if fits else (None, None))


def test_url_rules_equal_plain_python(spark):
    rng = random.Random(4)
    parts = ["http", "://", "/", "?", "#", ".", "www.", "m.", "Example", "example.com", "com", "net", "NET", "org", "en/", "es/", "fr",
             "a", "É", "\n", " ", "12"]
    urls = ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(300)]
    urls += [f"https://{''.join(rng.choices(parts, k=rng.randint(1, 7)))}" for _ in range(700)]
    urls += [f"http://{h}/{p}" for h in ("m.net", "example.com", "www.example.com", "xcom", "b.org") for p in ("es/a1", "en/1", "fr", "")]
    urls += [None, "", "http://" + "a/" * 20000] + urls[-3:]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumns(
        {name: F.lit("x") for name in ("host", "path", "found", "label", "features", "verdict")})
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_verdict(url)
        r = rows[i]
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == (verdict or ("block" if r.spam > 0.5 else "allow"))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_urls_not_learned_from_are_judged_right(spark):
    labelled = url_filter.example_labels(spark).withColumn("fold", F.crc32("url") % 5).cache()
    right = 0
    for fold in range(5):
        held_out = labelled.filter(F.col("fold") == fold).withColumn("page_id", F.monotonically_increasing_id())
        judged = url_filter.judge_urls(held_out, (), labelled.filter(F.col("fold") != fold)).join(held_out, "page_id")
        right += judged.filter((F.col("verdict") == "block") == F.col("blocked")).count()
    assert right / labelled.count() > 0.75


def test_verdicts_follow_the_labelled_table(spark):
    mine = spark.createDataFrame([(f"http://{w}{i}.test/", w == "tulip") for w in ("tulip", "gravel") for i in range(9)]
                                 + [(None, True), ("http://gravel.test/", None)], "url string, blocked boolean")
    pages = spark.createDataFrame([(1, "http://tulip-shop.test/"), (2, "http://gravel-pit.test/"), (3, "http://tulip.test/7"),
                                   (4, "http://tulip.test/123")], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, (), mine).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "block"}


def plain_statistics(text):
    """The base statistics of one text, counted one by one."""
    def words_of(t):
        return re.findall(r"[^\x20\x09-\x0D]+", t)

    words, seen, repeated_lines = words_of(text), set(), 0
    for line in text.split("\n"):
        if words_of(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(again)


@pytest.mark.parametrize("seed", [1, 2])
def test_text_statistics_equal_plain_python(spark, seed):
    rng = random.Random(seed)
    pieces = ["a", "b", "é", "日本", "c#", "<b>", "x|y", " ", "\x1c", " ", " ", "  ", "\t", "\n", "\n", "\n\n", "\r", "\x0b", "a b c\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 150))) for _ in range(150)] + [None, "", "\n", "a\n" * 700]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.judge_documents(docs, labels).collect()}
    for i, text in enumerate(texts):
        n_words, *_, repeated = expected = plain_statistics(text or "")
        failed = n_words < 50 or 100 * repeated > 50 * n_words
        assert tuple(rows[i])[1:8] == (*expected, failed, not failed), text
