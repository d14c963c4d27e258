"""URL filters: rules for hosts and paths, and verdicts on all other hosts by the links between them.

Trust starts at hosts that rules allow and follows links forwards; distrust starts at hosts
that rules block and follows links backwards, to those who link there. Both are personalised
PageRank, computed wave by wave over a table of links between hosts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_texts
from .pages import ATTRIBUTES
from .storage import stored

#: Share of a host's score that its links pass on.
DAMPING = 0.85
#: Waves end when none of them adds as much as this to any host.
TOLERANCE = 1e-3
#: A host is blocked at this much distrust (1: all its pages are blocked by rules), if trust is less.
LIMIT = 0.5
#: Links of a host that one task joins; more are dealt to further tasks.
FAN = 100_000
#: What doesn't count as links, and the attributes of a link.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
LINK = re.compile(r"<a(?:rea)?[\s/](" + ATTRIBUTES + ")", re.I)
TARGET = re.compile(r"""(?:\A|[\s"'/])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ELSEWHERE = re.compile(r"\s*(?:https?:)?//([^/?#\\\s]+)", re.I)


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, where the path starts with `path`."""

    host: str
    path: str
    allow: bool


def split_url(url: str) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without `://`."""
    _, found, rest = url.partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if found else ("", "")
    return host.encode("utf-8", "replace").lower().decode(), path


class Rules:
    """Looks up the longest rule that fits; of equally long ones, that with the longer host."""

    def __init__(self, rules: Sequence[Rule]):
        self.of: dict[str, list[Rule]] = {}
        for rule in sorted(rules, key=lambda r: -len(r.path)):
            self.of.setdefault(rule.host, []).append(rule)

    def fitting(self, host: str, path: str) -> Rule | None:
        best, labels = None, host.split(".")
        for i in range(len(labels)):
            rule = next((r for r in self.of.get(".".join(labels[i:]), ()) if path.startswith(r.path)), None)
            if rule and (best is None or len(rule.host + rule.path) > len(best.host + best.path)):
                best = rule
        return best


def linked_hosts(html: str) -> list[str]:
    """The other sites' hosts that a page links to, each once."""
    values = (next(filter(None, m.groups()), "") for a in LINK.finditer(UNSEEN.sub(" ", html)) for m in TARGET.finditer(a[1]))
    return sorted({split_url("://" + m[1])[0] for v in values if (m := ELSEWHERE.match(unescape(v)))})


def judged(pages: DataFrame, rules: Rules, keep: Sequence[str]) -> DataFrame:
    """The kept columns, host, path, rule (its text, or null) and allowed (null without a rule) for each page's url."""

    def work(urls: list[str]) -> list[list]:
        parts = [split_url(u) for u in urls]
        found = [rules.fitting(*p) for p in parts]
        return [[h for h, _ in parts], [p for _, p in parts], [r and r.host + r.path for r in found], [r and r.allow for r in found]]

    return map_texts(pages, work, "host string, path string, rule string, allowed boolean", keep=keep, text="url")


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """walk, host and score: personalised PageRank of every host that a seed reaches, times 1 / (1 - DAMPING).

    seeds: walk, host, score. links: walk, host, to, weight; a host's score is shared among its
    links by weight. A host with many links is dealt over several tasks. Every wave is written
    to the shared folder, and what it adds shrinks by DAMPING at least.
    """
    fans = links.groupBy("walk", "host").agg(F.sum("weight").alias("total"), F.ceil(F.count("*") / FAN).cast("int").alias("parts"))
    fans = stored(fans, "fans")
    part = F.pmod(F.xxhash64("to"), F.col("parts")).cast("int")
    shares = stored(links.join(fans, ["walk", "host"]).select("walk", "host", part.alias("part"), "to", (F.col("weight") / F.col("total")).alias("share")), "shares")
    waves = [stored(seeds.select("walk", "host", "score"), "wave")]
    while True:
        leaving = waves[-1].join(fans, ["walk", "host"]).select("walk", "host", "score", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
        passed = F.sum(DAMPING * F.col("score") * F.col("share")).alias("score")
        waves.append(stored(shares.join(leaving, ["walk", "host", "part"]).groupBy("walk", F.col("to").alias("host")).agg(passed), "wave"))
        most = waves[-1].agg(F.max("score")).first()[0]
        if most is None or most < TOLERANCE:
            return reduce(DataFrame.union, waves).groupBy("walk", "host").agg(F.sum("score").alias("score"))


def host_scores(pages: DataFrame, rules: Rules) -> DataFrame:
    """host, trust and distrust of every host that has pages under a rule or is reached from one.

    A host counts as a seed with the share of its pages that rules allow, or block. A link
    weighs as many pages as have it; links within a host don't count.
    """
    # The links first, so that the whole pages are read once and go no further.
    linked = map_texts(pages, lambda html: [list(map(linked_hosts, html))], "targets array<string>", keep=("url",), text="html")
    read = stored(judged(linked, rules, ("targets",)).where("host != ''").select("host", "allowed", "targets"), "linked-pages")
    share = lambda fits: F.avg(F.when(fits, 1.0).otherwise(0.0))
    seeds = read.groupBy("host").agg(share(F.col("allowed")).alias("trust"), share(~F.col("allowed")).alias("distrust"))
    seeds = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("walk", "score")).where("score > 0")
    links = read.select("host", F.explode("targets").alias("to")).where("host != to").groupBy("host", "to").agg(F.count("*").alias("weight"))
    links = stored(links, "host-links")
    both = links.select(F.lit("trust").alias("walk"), "host", "to", "weight").union(
        links.select(F.lit("distrust").alias("walk"), F.col("to").alias("host"), F.col("host").alias("to"), "weight"))
    of = lambda walk: F.round(F.sum(F.when(F.col("walk") == walk, F.col("score")).otherwise(0)), 9).alias(walk)
    return spread(seeds, both).groupBy("host").agg(of("trust"), of("distrust"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row of pages.

    A rule that fits decides; else the page's host is blocked if its distrust is at least LIMIT
    and more than its trust. Urls that are null or lack `://` have an empty host and path and are
    allowed. Repeated rows are judged each; null or empty html has no links.
    """
    known = Rules(rules)
    bad = host_scores(pages, known).where((F.col("distrust") >= LIMIT) & (F.col("distrust") > F.col("trust")))
    found = judged(pages, known, ("page_id",)).join(stored(bad.select("host", F.lit(False).alias("trusted")), "blocked-hosts"), "host", "left")
    allowed = F.coalesce("allowed", "trusted", F.lit(True))
    return found.select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"))


#: A small policy: one domain with an exception, and one language section each blocked and allowed.
POLICY = (Rule("net", "/", False), Rule("example.net", "/en/", True), Rule("example.com", "/de/", False), Rule("org", "/fr/", True))


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's url judged by POLICY and by the links between hosts."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), POLICY)
