"""URL rules against a plain walk through all rules."""

from __future__ import annotations

import random

from riskcards.llm import url_rules
from riskcards.llm.url_rules import SITE_RULES, Rule, default_rules, filter_rule, filter_rules, judge_urls, judged_pages


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:cut], rest[cut:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    return host, rest[: min([rest.index(c) for c in "?#" if c in rest], default=len(rest))]


def site_rule_for(host, path):
    fits = []
    for rule, verdict in SITE_RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return max(fits)[1:] if fits else None


def test_matches_walk_through_all_rules(spark, tmp_path):
    rng = random.Random(2)
    hosts = ["example.net", "a.Example.NET", "net", "planet", "example.com", "example.org", "ads.shop.org", "myexample.net", "spam-farm.example.org", "Éa.org", ""]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(['/en/', '/de/', '/fr/', '/fr', '/EN/', '', '?x=/en/', '#/fr/', '/en/x?y', '/a/en/'])}{rng.randint(0, 9)}" for _ in range(400)]
    urls += [None, "", "no scheme/en/", "x://", "http://example.net://other/en/", "\nhttp://example.com/de/\n1", "http://example.net/" + "en/" * 9000]
    spark.createDataFrame([(i, u, "", "") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in judged_pages(spark, str(tmp_path)).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = parts(url)
        want = site_rule_for(host, path)
        assert (got[i].host, got[i].path) == (host, path), url
        assert got[i].rule == (want[0] if want else None), url
        bad = any(w in ("ads", "spam") for w in host.replace("-", ".").split("."))
        assert got[i].verdict == (want[1] if want else "block" if bad else "allow"), url


def test_weights_ties_and_empty_table(spark):
    rules = [Rule("first", "shop", ("shop",), "block"), Rule("second", "/shop/", ("shop",), "allow"), Rule("third", "x+/shop", ("shop",), "allow", 1)]
    df = spark.createDataFrame([(1, "http://a/shop/"), (1, "http://a/shop/"), (2, "http://a/xx/shop/")], "page_id long, url string")
    assert sorted((r.page_id, r.rule) for r in judge_urls(df, rules).collect()) == [(1, "first"), (1, "first"), (2, "third")]
    assert judge_urls(df.where("page_id > 9"), rules).count() == 0


# made-up block list and addresses
LINES = [
    "! a comment", "[header]", None, "", "example.org##.banner", "||script.example^$third-party", "||tracker.example^", "@@||good.tracker.example^",
    "/Banner/*/img", "|start.example/a", "end.gif|", "/ad[0-9]+x/", "||shop.example/buy", "-promo-", "||tracker.example^",
]
ADDRESSES = {
    "http://tracker.example/": "||tracker.example^",
    "https://a.Tracker.example:80/x": "||tracker.example^",
    "https://good.tracker.example/x": "@@||good.tracker.example^",
    "http://nottracker.example/": None,
    "http://tracker.example.org/": None,
    "http://b.example/BANNER/1/img2": "/Banner/*/img",
    "http://start.example/abc": "|start.example/a",
    "http://x.start.example/abc": None,
    "http://c.example/the-end.gif": "end.gif|",
    "http://c.example/the-end.gif/2": None,
    "http://c.example/ad77x": "/ad[0-9]+x/",
    "http://shop.example/buyers": "||shop.example/buy",
    "http://c.example/big-promo-now": "-promo-",
    "http://script.example/": None,
}


def test_block_list_lines(spark):
    rules = filter_rules(spark.createDataFrame([(x,) for x in LINES], "line string"))
    pages = spark.createDataFrame(list(enumerate([*ADDRESSES, None, *ADDRESSES])), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    want = [*ADDRESSES.values(), None, *ADDRESSES.values()]
    assert [got[i].rule for i in range(len(want))] == want
    assert {r.verdict for r in got.values() if r.rule and r.rule[0] != "@"} == {"block"} and got[2].verdict == "allow"
    listed = [r for r in map(filter_rule, LINES) if r]
    assert {r.page_id: r.rule for r in judge_urls(pages, listed).collect()} == {i: r.rule for i, r in got.items()}
    assert judge_urls(pages, rules.limit(0)).where("rule IS NULL AND verdict = 'allow'").count() == len(want)


def test_long_lists_are_joined_with_the_same_result(spark, monkeypatch):
    hosts = ["ads.example.net", "example.com", "a.org", "casino-bet.net", "x.example.net", "plain.io", ""]
    pages = spark.createDataFrame([(i, f"http://{h}{p}") for i, (h, p) in enumerate((h, p) for h in hosts for p in ("", "/en/", "/de/x", "/fr/"))], "page_id long, url string")
    want = sorted(judge_urls(pages).collect(), key=lambda r: r.page_id)
    monkeypatch.setattr(url_rules, "SENT_RULES", len(default_rules()) - 1)
    assert sorted(judge_urls(pages).collect(), key=lambda r: r.page_id) == want
