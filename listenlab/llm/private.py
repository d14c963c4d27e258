"""Personal data: plain patterns, and identifiers found by the contexts those appear in.

What the plain patterns find seeds a bootstrap. A lexical pattern is the two words before an
identifier with the identifier's form, such as a run of digit groups, however these are
written. Spark scores the graph of patterns and identifiers
in rounds: patterns that hold known identifiers almost always are trusted, and what stands
in enough trusted patterns becomes known itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_texts
from .storage import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Groups of digits, with a blank, sign or brackets between them at most, after a blank or punctuation.
GROUPS = re.compile(r"""(?<![^\s.,;:!?()\[\]{}<>"'])(?:\([0-9]++\)[ -]?|\+)?[0-9]++(?:[ ./-]?[0-9]++|[ -]?\([0-9]++\)[ ./-]?[0-9]++)*+""")
DOTTED = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
#: A word from its @ on; blanks part words.
MARKED = re.compile(r"@[^ \t-\r]*")
BLANKS, TRIMMED = " \t\n\r\x0b\x0c", ".,;:!?()[]{}<>\"'"
#: Rounds of the bootstrap; known identifiers that a pattern needs and their least share in it.
ROUNDS, LEAST_KNOWN, LEAST_SHARE = 3, 5, 0.9
SPANS = "array<struct<kind:int,start:int,end:int,pattern:bigint,value:bigint>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            yield start, (done := found.end())
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """start, number of the kind and end of what the plain patterns find, in this order."""
    found = [(a, 0, b) for a, b in emails(text)]
    small = lambda part: len(part := part.lstrip("0")) < 3 or len(part) == 3 and part <= "255"
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def marked_words(text: str) -> Iterator[tuple[int, int]]:
    """Words with an @, without punctuation around them."""
    for m in MARKED.finditer(text):
        start = m.start()
        while start and text[start - 1] not in BLANKS:
            start -= 1
        word = text[start : m.end()]
        left = len(word) - len(word.lstrip(TRIMMED))
        yield start + left, start + len(word.rstrip(TRIMMED))


def n_digits(value: str) -> int:
    """Digits after leading zeros."""
    return len(re.sub("[^0-9]", "", value).lstrip("0"))


def digit_groups(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Numbers between two places, whose groups may be words of their own.

    A word with 10 digits or more, or with four dotted groups, ends a number; a word that goes
    on with other characters is none.
    """
    for m in GROUPS.finditer(text, start, end):
        words = [(m.start() + w.start(), m.start() + w.end()) for w in re.finditer("[^ ]+", m[0])]
        if m.end() < len(text) and text[m.end()] not in BLANKS and text[m.end()] not in TRIMMED:
            words.pop()
        first, last, whole = None, None, False
        for a, b in words:
            dotted, digits = DOTTED.fullmatch(text, a, b), n_digits(text[a:b])
            if first is not None and (whole or dotted or digits >= 14):
                yield first, last
                first = None
            first, last, whole = a if first is None else first, b, dotted or digits >= 10
        if first is not None:
            yield first, last


def form(value: str) -> str | None:
    """What an identifier looks like at large; None if it can't be one.

    Numbers are told apart by length only: phone numbers have 7 to 13 digits after leading
    zeros, card numbers 14 to 19.
    """
    if "@" in value:
        return "name@host" if value.strip("@").count("@") == 1 else None
    if DOTTED.fullmatch(value):
        return "dotted"
    digits = n_digits(value)
    return "short number" if 7 <= digits <= 13 else "long number" if 14 <= digits <= 19 else None


def number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def spans_in_context(text: str) -> list[tuple]:
    """Plain spans, and what else has the form of an identifier (kind null), each with its pattern's and value's number."""
    found = [(kind, a, b) for a, kind, b in plain_spans(text)]
    covered, i, at = sorted((a, b) for _, a, b in found), 0, 0
    for a, b in marked_words(text) if "@" in text else ():
        while i < len(covered) and covered[i][1] <= a:
            i += 1
        if a < b and (i == len(covered) or covered[i][0] >= b):
            found.append((None, a, b))
    for a, b in sorted((a, b) for _, a, b in found) + [(len(text), len(text))]:
        found += [(None, *span) for span in digit_groups(text, at, a)] if at < a else []
        at = max(at, b)
    rows = []
    for kind, a, b in found:
        value = text[a:b]
        if like := form(value):
            before = text[max(0, a - 80) : a].lower().split()[-2:]
            rows.append((kind, a, b, number(" ".join([*before, like])), number(value)))
        elif kind is not None:
            rows.append((kind, a, b, number(value), number(value)))
    return rows


def learned_values(spans: DataFrame) -> DataFrame:
    """pattern, value and kind of what trusted patterns hold besides the plain spans.

    spans: kind (null if unknown), pattern, value. A pattern is trusted with LEAST_KNOWN
    distinct known values of a kind or more that make up LEAST_SHARE of its values.
    """
    graph = stored(spans.groupBy("pattern", "value").agg(F.min("kind").alias("kind")), "patterns")
    known, trusted = graph.where("kind is not null").select("value", "kind").distinct(), None
    for _ in range(ROUNDS):
        marked = graph.select("pattern", "value").join(known.groupBy("value").agg(F.min("kind").alias("kind")), "value", "left")
        sums = marked.groupBy("pattern").agg(F.count("*").alias("n"), *(F.count(F.when(F.col("kind") == k, 1)).alias(f"n{k}") for k in range(len(KINDS))))
        best = F.greatest(*(F.struct(F.col(f"n{k}").alias("n"), F.lit(k).alias("kind")) for k in range(len(KINDS))))
        trusted = sums.select("pattern", "n", best.alias("best")).where(f"best.n >= {LEAST_KNOWN} and best.n >= {LEAST_SHARE} * n").select("pattern", F.col("best.kind").alias("kind"))
        learned = graph.where("kind is null").select("pattern", "value").join(trusted, "pattern")
        known = stored(known.union(learned.select("value", "kind")).distinct(), "known")
    return graph.where("kind is null").select("pattern", "value").join(trusted, "pattern")


def personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns, plain and spans of every whole text: arrays of start, kind (its place in
    KINDS) and end, sorted. spans adds to the plain ones what the bootstrap finds.

    Places count characters. Null texts have no spans; repeated rows come out alike.
    """

    def work(texts: list[str]) -> list[list]:
        names = ("kind", "start", "end", "pattern", "value")
        return [[[dict(zip(names, s)) for s in spans_in_context(t)] for t in texts]]

    found = stored(map_texts(docs, work, f"found {SPANS}", keep).withColumn("place", F.monotonically_increasing_id()), "spans")
    each = found.select("place", F.inline("found"))
    learned = learned_values(each.select("kind", "pattern", "value")).withColumnRenamed("kind", "learned")
    added = each.where("kind is null").join(learned, ["pattern", "value"]).groupBy("place").agg(F.collect_list(F.struct("start", F.col("learned").alias("kind"), "end")).alias("added"))
    plain = F.expr("array_sort(transform(filter(found, s -> s.kind is not null), s -> struct(s.start as start, s.kind as kind, s.end as end)))")
    found = found.join(added, "place", "left").withColumn("plain", plain)
    return found.select(*keep, "plain", F.expr("array_sort(concat(plain, coalesce(added, array())))").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """docs with all personal data in text replaced by its kind in brackets; all rows stay."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "text")
    found = personal_data(rows, keep=("row",))
    marks = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    # From the left: text up to each span that starts behind the last one, then its mark. A span
    # that starts inside the last one goes with it, to its own end.
    text = F.expr(
        "aggregate(spans, struct('' as done, 0 as at), (s, x) -> if(x.start < s.at, struct(s.done as done, greatest(s.at, x.end) as at), struct("
        "concat(s.done, substring(row.text, s.at + 1, x.start - s.at), element_at(marks, x.kind + 1)) as done, x.end as at)),"
        " s -> concat(s.done, substring(row.text, s.at + 1)))"
    )
    found = found.withColumn("marks", marks).withColumn("redacted", F.when(F.size("spans") > 0, text).otherwise(F.col("row.text")))
    return found.select(*(F.col("redacted").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    names = reduce(lambda rest, k: f"if(s.kind = {k}, '{KINDS[k]}', {rest})", range(len(KINDS)), "''")
    joined = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', {names}, s.start, s.end)), ',')")
    counts = [F.expr(f"size(filter(plain, s -> s.kind = {k}))").cast("long").alias(f"n_{KINDS[k]}") for k in range(len(KINDS))]
    return found.select("doc_id", *counts, F.sha2(joined("plain"), 256).alias("base_sha256"), joined("spans").alias("spans"))
