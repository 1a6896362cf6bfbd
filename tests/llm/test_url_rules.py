"""URL verdicts against trying every rule on every URL."""

import random
import re

import pytest

from vintagekit.llm import url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "", "allow"), ("a.net", "/es/de", "allow"), ("org", "/x", "block"), (None, "/", "block")]
ODD_URLS = [None, "", "no scheme", "http://", "http:///en/", "https://EXAMPLE.com", "https://example.com/en", "https://example.com/en/?a=/x/",
            "http://com/", "http://notexample.com/en/", "x://a.net/es/delta//", "http://a..com/\n/b", "a://b://c.com/", "http://net?x#y", "http://a.org/xyz"]


def plain(url):
    m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(-len(h + p), -len(h), v, h + p) for h, p, v in RULES if h and m and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = min(fits, default=None)
    return host, path, best[3] if best else None, best[2] if best else "allow"


def test_verdicts_match_every_rule_tried(spark):
    rng = random.Random(8)
    pick = lambda *x: rng.choice(x)
    urls = ODD_URLS * 2 + [f"http{pick('', 's')}://{pick('', 'www.', 'a.', 'b.a.')}{pick('example.com', 'net', 'a.net', 'c.org')}"
                           f"{pick('', '/', '/en/', '/es/', '/es/deep/er', '/x', '/en')}{pick('', '?q=/en/', '#/es/')}" for _ in range(400)]
    df = spark.createDataFrame([(i, u, "r", "h", "k") for i, u in enumerate(urls)], "page_id long, url string, rule string, hash string, row string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = url_rules.judge_urls(df, rules).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.page_id]), urls[r.page_id]
        assert (r.hash, r.row) == ("h", "k")
    assert url_rules.judge_urls(df.limit(0), rules).count() == 0


def test_plan_stays_in_the_engine(spark):
    df = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    plan = url_rules.judge_urls(df, spark.createDataFrame(RULES, "host string, path string, verdict string"))._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Cartesian", plan)


def test_long_urls_take_no_longer(spark):
    urls = ["http://" + "a." * 20_000 + "com/" + "b/" * 50_000 + "c", "http://x.com/" + "b/" * 3, "http://com"]
    table = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    rules = spark.createDataFrame([("com", "/b/b/", "block"), ("x.com", "", "allow")], "host string, path string, verdict string")
    assert [r.rule for r in url_rules.judge_urls(table, rules).orderBy("id").collect()] == ["com/b/b/", "com/b/b/", None]
