"""Main text of web pages: a bidirectional LSTM labels every block of a page in its context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_texts
from .linear import sigmoid

#: What may stand in a tag after its name: a quoted value may hold `>`.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
#: Comments, elements whose content is no text, and tags. What is never closed ends with the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg)\b" + ATTRIBUTES + r"(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)(" + ATTRIBUTES + r")(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Tags that don't end a block, and tags that hold nothing.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Names in a block's path that tell what it is when the labeller is fitted.
MAIN = "article main content post entry story body-text article-body post-content".split()
ASIDE = (
    "nav header footer aside form menu navbar sidebar ad ads advert advertisement banner sponsored promo cookie notice consent popup newsletter "
    "subscribe comments comment replies related recommended share social breadcrumb pagination widget copyright toolbar"
).split()
#: Hashed names of the path, hashed words, and three figures: links, length and a constant.
PATH_SLOTS, WORD_SLOTS = 128, 32
WIDTH, HIDDEN = PATH_SLOTS + WORD_SLOTS + 3, 16
#: Pages that the labeller is fitted on, and blocks of each that are read then, at most.
SAMPLE_PAGES, SAMPLE_BLOCKS, EPOCHS = 400, 80, 12
#: Blocks labelled at once, filled up to the longest page's number for each page; a longer page goes alone.
TOGETHER = 1 << 14


class Path:
    """An open element's names (tag, classes, ids) and the elements around it, shared by all blocks inside."""

    __slots__ = ("names", "around", "marks")

    def __init__(self, names: tuple[str, ...], around: Path | None = None):
        self.names, self.around, self.marks = names, around, None

    def all_names(self) -> list[str]:
        """From the outermost element inwards."""
        found, at = [], self
        while at:
            found.append(at.names)
            at = at.around
        return [n for names in reversed(found) for n in names]

    def slots(self) -> np.ndarray:
        """1 in the slot of each hashed name of the path; worked out once for each element."""
        chain, at = [], self
        while at and at.marks is None:
            chain.append(at)
            at = at.around
        marks = at.marks if at else np.zeros(PATH_SLOTS, np.uint8)
        for at in reversed(chain):
            slots = [crc32(part.encode("utf-8", "replace")) % PATH_SLOTS for name in at.names for part in (name, *re.split(r"[-_]", name))]
            if not all(marks[s] for s in slots):
                marks = marks.copy()
                marks[slots] = 1
            at.marks = marks
        return marks


@dataclass
class Block:
    """path: the open elements; linked: characters inside links."""

    path: Path
    text: str
    linked: int = 0


def blocks(html: str) -> list[Block]:
    """The page's runs of text between block tags, in page order, with references decoded and white space joined."""
    found: list[Block] = []
    stack: list[tuple[str, Path]] = []
    still_open: Counter[str] = Counter()
    top = Path(())
    parts: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            found.append(Block(stack[-1][1] if stack else top, text, linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if any(tag == "a" for tag, _ in stack[-4:]):
                linked += len(text)

    for m in MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE:
            close()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            for i in range(len(stack) - 1, -1, -1) if still_open[tag] else ():
                if stack[i][0] == tag:
                    still_open.subtract(name for name, _ in stack[i:])
                    del stack[i:]
                    break
                if tag in INLINE and stack[i][0] not in INLINE:
                    break
        elif tag not in EMPTY:
            if tag not in INLINE:  # what may stay open ends where its next sibling begins
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == "p" or stack[-1][0] == tag in ("li", "dd", "dt", "td", "tr", "option")):
                    still_open[stack.pop()[0]] -= 1
            names = [w for n in NAMES.findall(m[4]) for w in "".join(n).lower().split()] if m[4] else []
            stack.append((tag, Path((tag, *names), stack[-1][1] if stack else None)))
            still_open[tag] += 1
    add(html[at:])
    close()
    return found


def vectors(page: list[Block]) -> np.ndarray:
    """One row for each block: its path's names and its words, hashed, and the three figures."""
    x = np.zeros((len(page), WIDTH), np.float32)
    for row, block in zip(x, page):
        row[:PATH_SLOTS] = block.path.slots()
        words = block.text.split()
        for word in words:
            row[PATH_SLOTS + crc32(word.encode("utf-8", "replace")) % WORD_SLOTS] += 1 / len(words)
        row[-3:] = min(1.0, block.linked / len(block.text)), np.log1p(len(block.text)) / 8, 1
    return x


def together(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side: (block, page, feature), and 1 where a page has a block."""
    x = np.zeros((max(map(len, pages)), len(pages), WIDTH), np.float32)
    there = np.zeros((*x.shape[:2], 1), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
        there[: len(page), i] = 1
    return x, there


class Labeller:
    """Bidirectional LSTM with one output for each block, in numpy."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = lambda *n: rng.normal(0, 1 / np.sqrt(n[0]), n).astype(np.float32)
        self.weights = {f"{part}{way}": shape(n, 4 * HIDDEN) for way in (0, 1) for part, n in (("in", WIDTH), ("back", HIDDEN))}
        self.weights |= {"out": shape(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}

    def run(self, x: np.ndarray, there: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States after each block, read from the start (way 0) or from the end, and what backpropagation needs."""
        hidden = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        entering, kept = x @ self.weights[f"in{way}"], []
        for t in range(len(x)) if way == 0 else range(len(x) - 1, -1, -1):
            z = entering[t] + h @ self.weights[f"back{way}"]
            gates = 0.5 * (1 + np.tanh(0.5 * z[:, : 3 * HIDDEN]))
            take, keep, give = np.split(gates, 3, 1)
            new = np.tanh(z[:, 3 * HIDDEN :])
            before, c_before = h, c
            c = (keep * c + take * new) * there[t]
            squashed = np.tanh(c)
            h = hidden[t] = give * squashed
            kept.append((t, take, keep, give, new, squashed, before, c_before))
        return hidden, kept

    def scores(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        both = np.concatenate([self.run(x, there, way)[0] for way in (0, 1)], 2)
        return sigmoid(both @ self.weights["out"] + self.weights["bias"])[..., 0]

    def slopes(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all blocks."""
        runs = [self.run(x, there, way) for way in (0, 1)]
        both = np.concatenate([hidden for hidden, _ in runs], 2)
        error = ((sigmoid(both @ self.weights["out"] + self.weights["bias"]) - labels[..., None]) * there / there.sum()).astype(np.float32)
        slopes = {"out": np.einsum("tbh,tbo->ho", both, error), "bias": error.sum((0, 1))}
        into = error @ self.weights["out"].T
        for way, (_, kept) in enumerate(runs):
            dz = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            back = np.zeros_like(self.weights[f"back{way}"])
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, take, keep, give, new, squashed, before, c_before in reversed(kept):
                dh = dh + into[t, :, way * HIDDEN : (way + 1) * HIDDEN]
                dc = (dc + dh * give * (1 - squashed**2)) * there[t]
                dz[t] = np.concatenate([dc * new * take * (1 - take), dc * c_before * keep * (1 - keep), dh * squashed * give * (1 - give), dc * take * (1 - new**2)], 1)
                back += before.T @ dz[t]
                dh, dc = dz[t] @ self.weights[f"back{way}"].T, dc * keep
            slopes[f"in{way}"], slopes[f"back{way}"] = np.einsum("tbi,tbz->iz", x, dz), back
        return slopes


def is_main(block: Block) -> bool | None:
    """What the path says: aside names win over main ones; None without either."""
    names = {part for name in block.path.all_names() for part in (name, *re.split(r"[-_]", name))}
    return False if names & set(ASIDE) else True if names & set(MAIN) else None


def varied(page: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """The page with other names for its main part, and asides of other kinds in and around it,
    so that the labeller meets layouts that the sample lacks."""
    main = str(rng.choice(MAIN))
    found, labels = [], []
    others = [b for b in page if is_main(b) is False] or page
    for block in page:
        label = bool(is_main(block))
        while rng.random() < 0.08:
            kind = str(rng.choice(ASIDE))
            around = block.path.all_names() if rng.random() < 0.5 else ("html", "body")
            inner = str(rng.choice(["p", "li", "div", "span", "h3"]))
            for _ in range(rng.integers(1, 5)):
                source = others[rng.integers(len(others))] if rng.random() < 0.5 else page[rng.integers(len(page))]
                found.append(Block(Path((*around, *((kind,) if kind in ASIDE[:5] else ("div", kind)), inner)), source.text, source.linked))
                labels.append(False)
        path = tuple(main if n in MAIN else n for n in block.path.all_names())
        if main not in MAIN[:2]:
            path = tuple(x for n in path for x in (("div", n) if n == main else (n,)))
        found.append(Block(Path(path), block.text, block.linked))
        labels.append(label)
    # From anywhere in a long page, so that its end is seen as well.
    start = rng.integers(max(1, len(found) - SAMPLE_BLOCKS + 1))
    return found[start : start + SAMPLE_BLOCKS], labels[start : start + SAMPLE_BLOCKS]


def fit_labeller(pages: list[str], seed: int = 0) -> Labeller:
    """Fit on pages whose main part the names in their paths tell; others are left out."""
    rng = np.random.default_rng(seed)
    known = [p for p in map(blocks, pages) if any(map(is_main, p))]
    model = Labeller(seed)
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square, step = {k: np.zeros_like(w) for k, w in model.weights.items()}, 0
    for _ in range(EPOCHS if known else 0):
        order = rng.permutation(len(known))
        for start in range(0, len(order), 32):
            some = [varied(known[i], rng) for i in order[start : start + 32]]
            x, there = together([vectors(page) for page, _ in some])
            labels = np.zeros(there.shape[:2], np.float32)
            for i, (_, own) in enumerate(some):
                labels[: len(own), i] = own
            step += 1
            for k, slope in model.slopes(x, there, labels).items():  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                model.weights[k] -= 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: Labeller) -> list[str]:
    """The blocks labelled as main text, joined by a space, for each page."""
    read = [blocks(p) for p in pages]
    found = [""] * len(pages)
    order = sorted((i for i, page in enumerate(read) if page), key=lambda i: len(read[i]))
    groups: list[list[int]] = []
    for i in order:
        if not groups or (len(groups[-1]) + 1) * len(read[i]) > TOGETHER:
            groups.append([])
        groups[-1].append(i)
    for some in groups:
        scores = model.scores(*together([vectors(read[i]) for i in some]))
        for column, i in enumerate(some):
            found[i] = " ".join(b.text for b, score in zip(read[i], scores[:, column]) if score >= 0.5)
    return found


def extract(pages: DataFrame, model: Labeller) -> DataFrame:
    """page_id, url, text and n_chars of every page; null or blank pages have an empty text and
    repeated rows come out alike."""

    def work(texts: list[str]) -> Iterator[list]:
        found = main_texts(texts, model)
        return [found, list(map(len, found))]

    return map_texts(pages, work, "text string, n_chars bigint", keep=("page_id", "url"), text="html")


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, by a labeller fitted on a bounded sample of them."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    # Keys are picked first, so that no task sends whole pages that aren't.
    picked = pages.where("html is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    sample = pages.where("html is not null").join(F.broadcast(picked), "page_id").select("html").collect()
    return extract(pages, fit_labeller(sorted(r["html"] for r in sample)))
