"""URL rules against plain Python, and the URL model on addresses it never saw."""

import re

import pytest
from pyspark.sql import functions as F

from tarmac.llm import jobs, url_filter
from tarmac.llm.labelled_urls import labelled_urls

LABELLED = "url string, unwanted int"


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit(spark.createDataFrame(labelled_urls(), LABELLED).coalesce(1))


# made-up addresses
URLS = [
    None, "", "example.com/en/1", "http://example.com", "http://example.com/", "https://WWW.Example.COM/en/7?x=/fr/", "http://www.example.com/En/7",
    "https://blog.example.com/en/1#a", "http://notexample.com/en/", "http://a.www.example.com/en/", "http://example.net/es/3", "http://net/fr/",
    "http://example.net/de/://x.com/", "http://example.net?/es/", "http://internet/es/", "ftp://ÄÖ.example.org/ß/?q", "://x.com/y", "http://x.com:80/",
    "http://long.example.net/es/" + "a/" * 100_000,
]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fitting = [r for r in jobs.URL_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_rules_equal_plain_python(spark, model):
    table = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(URLS)], "page_id int, url string, host string")
    got = {row["page_id"]: row for row in url_filter.judge(table, "url", jobs.URL_RULES, model).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        assert got[i]["verdict"] == (verdict or ("block" if got[i]["unwanted"] >= 0.5 else "allow"))


def test_held_out_addresses(spark):
    rows = spark.createDataFrame(labelled_urls(), LABELLED).coalesce(1)
    fold = F.pmod(F.xxhash64("url"), F.lit(4))
    right = 0
    for number in range(4):
        fitted = url_filter.fit(rows.filter(fold != number))
        scored = fitted.score(rows.filter(fold == number), "url", "p")
        right += scored.filter((F.col("p") >= url_filter.UNWANTED) == (F.col("unwanted") == 1)).count()
    assert right >= 0.8 * len(labelled_urls())


def test_model_knows_kinds_of_sites(spark, model):
    urls = [("http://casino-royal.example.org/en/5", True), ("https://m.ads-exchange.example.net/7", True),
            ("https://pills-shop.example.org/de/1", True), ("http://spam-hub.example.net/en/30", True),
            ("https://blog.therton.example.org/en/5", False), ("http://www.anterby.example.net/de/7.html", False)]
    scored = model.score(spark.createDataFrame(urls, "url string, bad boolean"), "url", "p").collect()
    assert [row["p"] >= url_filter.UNWANTED for row in scored] == [row["bad"] for row in scored]


@pytest.mark.parametrize("labels, expected", [([], 0.0), ([0, 0], 0.0), ([1], 1.0), ([None, 5, 1], 1.0)])
def test_labels_of_one_kind(spark, labels, expected):
    rows = spark.createDataFrame([("http://example.com/", label) for label in labels], LABELLED)
    scored = url_filter.fit(rows).score(spark.createDataFrame([("http://example.org/x",)], "url string"), "url")
    assert scored.first()["unwanted"] == expected


def test_no_pages_give_no_rows(spark, model):
    assert url_filter.judge(spark.createDataFrame([], "url string"), "url", jobs.URL_RULES, model).isEmpty()
