"""URL rules and the walks over links between hosts. All pages are made up for these tests."""

import pytest

from listenlab.llm import hosts

RULES = hosts.Rules(hosts.POLICY)


def test_urls_split_and_longest_rule_wins():
    assert hosts.split_url("HTTP://A.Éx.NET:8/En/x?y#z") == ("a.Éx.net:8".replace("É", "É"), "/En/x")
    assert hosts.split_url("http://x.org?p=/fr/") == ("x.org", "") and hosts.split_url("x.org/fr/") == ("", "")
    text = lambda url: (r := RULES.fitting(*hosts.split_url(url))) and r.host + r.path
    assert [text(u) for u in ("http://a.net/", "http://a.example.net/en/1", "http://example.net/en", "http://badexample.com/de/1", "http://x.example.com/de/1")] == [
        "net/", "example.net/en/", "net/", None, "example.com/de/"]
    assert [text(u) for u in ("http://a.org/fr/?q", "http://a.org/en", "http://a.net", "", "http:///x")] == ["org/fr/", None, None, None, None]


def test_links_are_read_as_a_browser_does():
    html = """<a title="x > y" HREF='//One.test/a'>1</a><a href=https://two.test:80?x>2</a><!-- <a href="//no.test"> --><a href="/own">3</a>
        <script>"<a href='//no.test'>"</script><area href="http&#58;//three.test"><a data-href="//no.test">4</a><abbr href="//no.test"><a href="mailto:x@no.test"><a href="//two.test:80"""
    assert hosts.linked_hosts(html) == ["one.test", "three.test", "two.test:80"]
    assert hosts.linked_hosts("<a " * 100_000) == hosts.linked_hosts('<a href="' * 100_000) == []


@pytest.mark.parametrize("fan", [hosts.FAN, 1])
def test_walks_match_plain_sums(spark, monkeypatch, fan):
    monkeypatch.setattr(hosts, "FAN", fan)
    links = [("a", "b", 1), ("a", "c", 3), ("b", "a", 1), ("c", "d", 2), ("d", "d2", 1), ("x", "a", 5)]
    score, seeds = {}, {"a": 1.0, "x": 0.5}
    wave = seeds
    for _ in range(200):
        score = {h: score.get(h, 0) + wave.get(h, 0) for h in {*score, *wave}}
        after = {}
        for a, b, w in links:
            after[b] = after.get(b, 0) + hosts.DAMPING * wave.get(a, 0) * w / sum(k for c, _, k in links if c == a)
        wave = after
    got = hosts.spread(spark.createDataFrame([("t", *s) for s in seeds.items()], "walk string, host string, score double"),
                       spark.createDataFrame([("t", *x) for x in links], "walk string, host string, to string, weight long"))
    got = {r.host: r.score for r in got.collect()}
    assert got.keys() == score.keys() and all(abs(got[h] - score[h]) < 1e-2 for h in got)


def test_verdicts_follow_links(spark):
    link = lambda *to: "".join(f'<a href="http://{h}/">x</a>' for h in to)
    pages = [(1, "http://bad.net/", ""), (2, "http://farm.com/1", link("bad.net")), (3, "http://farm.com/2", link("bad.net")),
             (4, "http://fine.org/fr/", link("friend.com")), (5, "http://friend.com/", link("bad.net", "other.com")), (6, "http://other.com/", None),
             (7, None, link("bad.net")), (8, "no url", ""), (9, "http://bad.net/x", ""), (9, "http://bad.net/x", ""), (10, "http://a.example.net/en/", "")]
    rows = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, html string, host string, score int").repartition(3)
    found = sorted(hosts.filter_urls(rows, hosts.POLICY).collect())
    assert [r.page_id for r in found] == [p[0] for p in pages]
    verdicts = {r.page_id: r.verdict for r in found}
    blocked = {p for p, v in verdicts.items() if v == "block"}
    assert blocked == {1, 2, 3, 9}
    assert [(r.host, r.path, r.rule) for r in found if r.page_id in (7, 8)] == [("", "", None)] * 2
    assert hosts.filter_urls(rows.limit(0), hosts.POLICY).count() == 0
