"""Byte-level BPE: vectorised pre-tokenisation, cached pair merging, and decoding.

A text is cut where the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

cuts it, without a regex: a small automaton reads one symbol per character, and as its
transition functions compose associatively, numpy scans all characters block-wise at once.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from array import array
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .batches import code_points, map_texts

#: Symbols: letter, number, other, apostrophe of a contraction with one or two letters, blank
#: before a non-space, other space before a non-space, space before a space or the end, end of text.
LETTER, NUMBER, OTHER, SHORT, LONG, BLANK, SPACE, SPACES, END = range(9)
#: States: a token must start; inside letters, numbers, others or spaces; after the blank that
#: belongs to the next token; one or two letters of a contraction are left.
FRESH, LETTERS, NUMBERS, OTHERS, GAP, JOINED, ONE_LEFT, TWO_LEFT = range(8)
#: White space by the Unicode property, which leaves out the separators U+001C to U+001F.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Distinct words whose ids a worker remembers.
CACHED_WORDS = 1_000_000


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a token starts at this symbol."""
    if symbol == END:
        return FRESH, False
    if symbol == BLANK:
        return JOINED, True
    if symbol == SPACE:
        return FRESH, True
    if symbol == SPACES:
        return GAP, state != GAP
    if state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (SHORT, LONG) and state not in (OTHERS, JOINED):
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    inside = {LETTER: LETTERS, NUMBER: NUMBERS}.get(symbol, OTHERS)
    return inside, state not in (inside, JOINED)


@cache
def transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the symbols' transition functions: the number of each pair's
    composition, the state each function leads to, and where tokens start by state and symbol.
    The functions of the symbols come first, then the identity."""
    functions = [tuple(step(s, x)[0] for s in range(8)) for x in range(9)] + [tuple(range(8))]
    numbers: dict[tuple, int] = {}
    for i, f in enumerate(functions):
        numbers.setdefault(f, i)
    rows = []
    for f in functions:  # grows while it is read, until no composition is new
        for g in functions[:9]:
            if (h := tuple(g[s] for s in f)) not in numbers:
                numbers[h] = len(functions)
                functions.append(h)
    for f in functions:
        rows.append([numbers[tuple(g[s] for s in f)] for g in functions])
    starts = np.array([[step(s, x)[1] for x in range(9)] for s in range(8)])
    return np.array(rows, np.uint16), np.array(functions, np.uint8), starts


def states_before(symbols: np.ndarray, block: int = 512) -> np.ndarray:
    """The automaton's state before each symbol, by a block-wise scan of transition functions."""
    compose, leads, _ = transitions()
    width, pairs = len(compose), compose.ravel()
    identity, n = 9, len(symbols)
    blocks = -(-n // block)
    padded = np.full(blocks * block, identity, np.uint16)
    padded[:n] = symbols
    columns = np.ascontiguousarray(padded.reshape(blocks, block).T)
    before = np.empty_like(columns)
    total = np.full(blocks, identity, np.uint16)
    for j in range(block):
        before[j] = total
        total = pairs.take(total.astype(np.intp) * width + columns[j])
    reach = 1
    while reach < blocks:  # prefix compositions of whole blocks, doubling their reach
        total[reach:] = compose[total[:-reach], total[reach:]]
        reach *= 2
    at_block = np.concatenate([[FRESH], leads[total[:-1], FRESH]]).astype(np.uint8)
    return leads.ravel().take(before.astype(np.int32) * 8 + at_block).T.reshape(-1)[:n]


@cache
def classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACES for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[[ord(c) for c in WHITE]] = SPACES
    return table


def word_bounds(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """The texts joined with one character between them; start and end of each word in it; words per text."""
    joined = "\0".join([*texts, ""])
    points = code_points(joined)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = classes()[points]
    symbols[ends] = END
    following = np.append(symbols[1:], END)
    before_word = (symbols == SPACES) & (following != SPACES) & (following != END)
    quotes = np.flatnonzero(points == ord("'"))
    symbols[before_word] = np.where(points[before_word] == ord(" "), BLANK, SPACE)
    if len(quotes):
        tail = np.append(points, [0, 0])
        one, two = tail[quotes + 1], tail[quotes + 2]
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        symbols[quotes[pair]] = LONG
    cut = transitions()[2].ravel().take(states_before(symbols) * np.uint8(9) + symbols)
    cut[ends] = True
    at = np.flatnonzero(cut)
    words = symbols[at] != END
    starts = at[words]
    return joined, starts, np.append(at[1:], len(points))[words], np.diff(np.searchsorted(starts, ends), prepend=0)


class Merges:
    """Byte pair merges by rank: the ids of one word."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        size = max(self.ranks.values()) + 1
        self.tokens, self.decimals = [b""] * size, [str(i) for i in range(size)]
        for token, rank in self.ranks.items():
            self.tokens[rank] = token

    def __call__(self, word: bytes) -> list[int]:
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        if len(word) > 200:
            return self.long(word)
        parts = [word[i : i + 1] for i in range(len(word))]
        worst = len(ranks)
        pairs = [ranks.get(a + b, worst) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) < worst:
            i = pairs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], worst)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], worst)
        return [ranks[p] for p in parts]

    def long(self, word: bytes) -> list[int]:
        """The same with a heap, so that time doesn't grow with the square of the length."""
        ranks, n = self.ranks, len(word)
        ends, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        alive = bytearray(b"\1") * n

        def offer(i: int) -> None:
            if i >= 0 and ends[i] < n and (r := ranks.get(word[i : ends[ends[i]]])) is not None:
                heapq.heappush(heap, (r, i, ends[ends[i]]))

        while heap:
            _, i, end = heapq.heappop(heap)
            if alive[i] and ends[i] < n and ends[i] != end and ends[ends[i]] == end:
                alive[ends[i]] = 0
                ends[i] = end
                if end < n:
                    previous[end] = i
                offer(i)
                offer(previous[i])
        return [ranks[word[i : ends[i]]] for i in range(n) if alive[i]]


class WordIds(dict):
    """Numbers distinct words and keeps the ids of all of them in one array."""

    def __init__(self, merge):
        super().__init__()
        self.merge, self.ids, self.starts = merge, array("i"), array("q", [0])

    def __missing__(self, word: str) -> int:
        self.ids.extend(self.merge(word.encode("utf-8", "surrogatepass")))
        self.starts.append(len(self.ids))
        self[word] = number = len(self.starts) - 2
        return number


class Encoder:
    """Encodes texts with the rank file at `path`; keeps the ids of frequent words."""

    def __init__(self, path: str):
        self.merge = Merges(path)
        self.known = WordIds(self.merge)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset of each text's ids (and of the end)."""
        if len(self.known) > CACHED_WORDS:
            self.known = WordIds(self.merge)
        joined, starts, ends, per_text = word_bounds(texts)
        words = np.fromiter(map(self.known.__getitem__, map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))), np.int64, len(starts))
        return spread(words, per_text, np.array(self.known.ids), np.array(self.known.starts))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.merge.tokens.__getitem__, ids.tolist()))


def spread(words: np.ndarray, per_text: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words one after the other, and the offsets of each text's ids."""
    sizes = starts[words + 1] - starts[words]
    reached = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(reached[-1]) + np.repeat(starts[words] - reached[:-1], sizes)
    return ids[at], reached[np.concatenate([[0], np.cumsum(per_text)])]


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and ids (array<int>) of every whole text, by the rank file at `path`, which every
    executor can read; null counts as empty and has no ids."""

    def work(texts: list[str]) -> list[pa.Array]:
        ids, offsets = encoder(path).encode(texts)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]

    return map_texts(docs, work, "ids array<int>")


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids (decimal, joined by commas) and of the decoded bytes."""

    def work(texts: list[str]) -> list:
        own = encoder(path)
        ids, offsets = own.encode(texts)
        each = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        return [
            np.diff(offsets),
            [sha256(",".join(map(own.merge.decimals.__getitem__, i.tolist())).encode()).hexdigest() for i in each],
            [sha256(own.decode(i)).hexdigest() for i in each],
        ]

    return map_texts(docs, work, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the encoded and the decoded text of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoding_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
