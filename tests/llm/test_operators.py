"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for these tests.
"""

import base64
import hashlib
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from listenlab.llm import packing, pages, passages, prints, private, quality, sharding, simhash, tokens, toxicity

ODD = [(1, "one two three four"), (2, None), (3, ""), (4, " \n\t"), (None, "one two three four"), (5, "x" * 5000), (5, "x" * 5000), (6, "é ü 字 " * 300)]
VOCABULARY = os.environ["TOKENIZER_DIR"]


def frame(spark, rows):
    """Documents with further columns, whose names the operators use too."""
    rows = [(*r, "a", 1.5, True) for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, score double, removed boolean").repartition(3)


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmno") for _ in range(rng.randrange(2, 8))) for _ in range(n))


@pytest.mark.parametrize("crowd", [passages.CROWD, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    rng = random.Random(3)
    shared = [words(rng, n)[:length] for n, length in ((90, 300), (60, 130), (40, 101), (40, 99), (40, 70))]
    docs = [(i, " ".join(rng.choice([words(rng, rng.randrange(30)), rng.choice(shared), rng.choice(shared)[rng.randrange(40) :]]) for _ in range(5))) for i in range(120)]
    docs += [(500, "ab" * 400), (501, "a" * 700), (502, None), (503, "a" * 100), (504, "é" * 90)]
    seen, expected = set(), {}
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.without_repeats(frame(spark, docs)).collect()}
    assert got == expected


def test_long_texts_have_the_same_anchors_in_stretches():
    text = np.frombuffer(words(random.Random(9), 900).encode(), np.uint8)
    ends = np.array([0, 400, 450, 2000, len(text)])

    def anchors(stretch):
        first, last, place, anchor = passages.anchored_segments(text, ends, stretch)
        return {s: (p, h) for a, b, p, h in zip(first.tolist(), last.tolist(), place.tolist(), anchor.tolist()) for s in range(a, b + 1)}

    assert anchors(137) == anchors(len(text)) and len(anchors(137)) == len(text) - 50 - 3 * 99


def test_linked_fingerprints_match_brute_force(spark):
    rng = random.Random(4)
    base = [words(rng, 80) for _ in range(60)]
    docs = [(i, t if i % 3 else t.replace(t.split()[5], "changed", 1)) for i, t in enumerate(base * 3)] + [(900, None), (901, " "), (902, "A b")]
    found = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, docs)).collect()}
    for doc_id, text in docs:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[doc_id].fingerprint % (1 << 64) == want
    component = {d: d for d, _ in docs}
    for _ in docs:
        for a in component:
            near = [b for b in component if ((found[a].fingerprint ^ found[b].fingerprint) % (1 << 64)).bit_count() <= 2]
            component[a] = min(component[b] for b in near)
    assert {d: r.component_id for d, r in found.items()} == component


def test_vantage_point_tree_loses_no_pair():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    points = np.unique(np.concatenate([points, points[:800] ^ np.uint64(5), points[:300] ^ np.uint64(1 << 60)]))
    (tree,) = simhash.layout(points, 7)
    routed = {}
    for rows, shard, home in simhash.routes(tree, points, np.arange(len(points)), np.ones(len(points), bool)):
        routed.setdefault(shard, []).append((rows, home))
    got = set()
    for parts in routed.values():
        rows, home = (np.concatenate(x) for x in zip(*parts))
        for a, b in simhash.near_pairs(points[rows], home):
            got |= {(min(x), max(x)) for x in zip(rows[a].tolist(), rows[b].tolist())}
    near = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2, 1))
    assert got == set(map(tuple, near.tolist()))


def test_encoding_equals_the_library():
    path = os.path.join(VOCABULARY, "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["", "it's we've 'll 'x", "a" * 700 + "b" * 300, "\x1c \x85\xa0 x  "] + ["".join(rng.choice("ab1 '\n!srevld　é字") for _ in range(rng.randrange(40))) for _ in range(3000)]
    encoder = tokens.Encoder(path)
    ids, offsets = encoder.encode(texts)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids[a:b]) == text.encode()


def test_packed_pieces_cover_every_token_once(spark):
    docs = frame(spark, [*ODD, *((100 + i, words(random.Random(i), 40 * i)) for i in range(60))])
    pieces = packing.pack(packing.token_pieces(docs, packing.vocabulary_path(), with_ids=True)).collect()
    library = Tokenizer.from_file(os.path.join(VOCABULARY, "byte_bpe_50k.json"))
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    used, documents = {}, {}
    for p in pieces:
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
        documents.setdefault(p.doc_id, {})[p.start] = p.ids
        assert p.ids_crc32 == crc32(np.array(p.ids, "<u4").tobytes())
    for doc_id, parts in documents.items():
        ids = [i for start in sorted(parts) for i in parts[start]]
        assert ids == [*library.encode(text[doc_id], add_special_tokens=False).ids, 0]
    for parts in used.values():
        assert [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]] and sum(n for _, n in parts) <= 1024


def test_first_fit_decreasing_matches_a_plain_search():
    sizes = np.random.default_rng(1).integers(1, 1025, 400)
    room, expected = [], {}
    for i in sorted(range(400), key=lambda i: -sizes[i]):
        at = next((k for k, r in enumerate(room) if r >= sizes[i]), len(room))
        room += [1024] * (at == len(room))
        expected[i] = (at, 1024 - room[at])
        room[at] -= sizes[i]
    bins, offsets = packing.first_fit_decreasing(sizes)
    assert {i: (bins[i], offsets[i]) for i in range(400)} == expected


def test_shards_are_even_and_cuts_are_minimal(spark):
    docs = frame(spark, [*ODD, *((100 + i, words(random.Random(i % 700), 30)) for i in range(900))])
    rows = sharding.shard_documents(docs, 5).collect()
    assert len(rows) == docs.count()
    slots, sizes = {}, [0] * 5
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(sizes) < 1.1 * sum(sizes) / 5 + 5008
    rng = random.Random(1)
    for _ in range(200):
        groups = [rng.randrange(9) for _ in range(rng.randrange(1, 9))]
        parts = lambda cuts: [sum(groups[a:b]) for a, b in zip([0, *cuts], [*cuts, len(groups)])]
        best = min(max(parts((a, b))) for a in range(len(groups) + 1) for b in range(a, len(groups) + 1))
        assert max(parts(sharding.cuts(np.array(groups), 3).tolist())) == best


def test_rule_counts_match_plain_counting():
    rng = random.Random(6)
    texts = ["", "a b\na b\n\na b", "# $ x" * 9] + ["\n".join(" ".join(rng.choice("ab") for _ in range(rng.randrange(12))) for _ in range(8)) for _ in range(60)]
    counts = np.stack(quality.rule_counts(texts, quality.Words(texts)), 1).tolist()
    for text, got in zip(texts, counts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert got == [len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_classifiers_tell_held_out_texts_apart(spark):
    rng = random.Random(7)
    docs, labels = [], []
    for i in range(400):
        bad, toxic = i % 4 == 0, i % 5 == 0
        text = words(rng, 60)
        text = text + " vilepest " + words(rng, 5) if toxic else text
        docs.append((i, " ".join(w + "!!" for w in text.upper().split()) if bad else text))
        labels.append((i, int(not bad), int(toxic)))
    docs, labels = frame(spark, [*docs, *ODD]), spark.createDataFrame([*labels, (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    truth = {r.doc_id: r for r in labels.where("doc_id is not null and quality is not null").collect()}
    scored = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels, ~labels.doc_id.between(300, 399))).collect()
    held_out = [r for r in scored if r.doc_id and 300 <= r.doc_id < 400]
    assert len(scored) == docs.count() and np.mean([r.predicted == truth[r.doc_id].toxic for r in held_out]) > 0.95
    model = quality.fit_quality(docs, labels.where("doc_id < 300"))
    judged = [r for r in quality.quality_verdicts(docs, model).collect() if r.doc_id and 300 <= r.doc_id < 400]
    assert np.mean([r.kept == bool(truth[r.doc_id].quality) for r in judged]) > 0.95
    assert quality.filter_good(docs, model).columns == docs.columns


def test_search_for_near_fingerprints_broadcasts_no_keys(spark):
    table = spark.createDataFrame([(prints.fingerprint(f"word {i}").hex(),) for i in range(50)], "fingerprint string")
    found = prints.near_fingerprints(table, table)
    assert len(found.collect()) == 50
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_edited_texts_and_near_fingerprints(spark):
    docs = [(i, words(random.Random(i % 40), 50)) for i in range(60)] + [(99, None), (98, "x")]
    found = {r.doc_id: r for r in prints.edited_fingerprints(frame(spark, docs)).collect()}
    order = sorted(docs, reverse=True, key=lambda d: d[0])
    for (doc_id, text), (_, following) in zip(order, [*order[1:], order[0]]):
        text, following = text or "", following or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[doc_id].n_chars == len(text)
    assert np.mean([r.near_edited > r.near_next for r in found.values()]) > 0.9
    table = spark.createDataFrame([(r.fingerprint,) for r in found.values()], "fingerprint string")
    near = {r.fingerprint: r.n_near for r in prints.near_fingerprints(table, table).collect()}
    apart = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    assert near == {r.fingerprint: sum(apart(r.fingerprint, o.fingerprint) <= prints.RADIUS for o in found.values()) for r in found.values()}


def test_texts_with_one_changed_word_are_near(spark):
    rng = random.Random(11)
    texts = [words(rng, n).split() for n in range(100, 500, 2)]
    edited = [[*t[: len(t) // 2], "changed", *t[len(t) // 2 + 1 :]] for t in texts]
    table, queries = (spark.createDataFrame([(prints.fingerprint(" ".join(t)).hex(),) for t in x], "fingerprint string") for x in (texts, edited))
    found = prints.near_fingerprints(table, queries).collect()
    assert len(found) > 0.95 * len(texts) and all(r.n_near == 1 for r in found)


def test_search_finds_every_fingerprint_within_the_radius(spark):
    rng = random.Random(12)
    queries = [rng.getrandbits(128) for _ in range(20)]
    flip = lambda q, n: q ^ sum(1 << b for b in rng.sample(range(128), n))
    others = [flip(q, n) for q in queries for n in range(2 * prints.RADIUS) for _ in range(10)] + queries[:5] * 2
    table, asked = (spark.createDataFrame([(f"{x:032x}",) for x in rows], "fingerprint string") for rows in (others, queries))
    got = {r.fingerprint: r.n_near for r in prints.near_fingerprints(table, asked).collect()}
    assert got == {f"{q:032x}": sum((q ^ o).bit_count() <= prints.RADIUS for o in others) for q in queries}


def test_personal_data_by_pattern_and_context(spark):
    # Invented numbers: those of "customer card" fail the card check but for the seeds.
    seeds = [f"{4111111111111111 + 10**7 * k}" for k in range(200)]
    seeds = [s for s in seeds if private.luhn(s)][:15]
    docs = [(i, f"our customer card {s} is on file") for i, s in enumerate(seeds)] + [(90, "our customer card 4111111111111112 is new"), (91, "build 4111111111111112x of 2024"), (92, "write to a.b@c.example or +1 (555) 555-0100")]
    rows = {r.doc_id: r for r in private.personal_data(frame(spark, [*docs, *ODD])).collect()}
    assert [tuple(s) for s in rows[90].spans] == [(18, 2, 34)] and not rows[90].plain and not rows[91].spans
    assert [s.kind for s in rows[92].plain] == [0, 3]
    redacted = {r.doc_id: r.text for r in private.redact(frame(spark, docs)).collect()}
    assert redacted[90] == "our customer card [CARD] is new" and redacted[92] == "write to [EMAIL] or [PHONE]"


def test_identifiers_in_known_contexts_are_found_however_written(spark):
    # Invented names and numbers; only the seeds match the plain patterns.
    seeds = [f"ring me at +1 (555) 555-01{k:02} today" for k in range(100)] + [f"mail goes to user{k}@mail.example today" for k in range(30)] + [f"the host is 10.0.0.{k} today" for k in range(30)]
    new = ["020-7946-0958", "020 7946 0958", "(020) 7946 0958", "02079460958", "0044 20 7946 0958", *(f"0161 496 000{k}" for k in range(5))]
    hidden = [("ring me at", 3, n) for n in new] + [("mail goes to", 0, "jos\u00e9@mail.example"), ("the host is", 1, "10.0.0.300")]
    # The new numbers also stand in a context without seeds, which then is known too.
    spread = [("desk line is", 3, n) for n in [*new, "(0113) 496-0000"]]
    none = ["ring me at 24 hours", "ring me at 020-7946-0958x", "order number 020 7946 0959 left", "mail goes to @home", "room 020 7946"]
    docs = [*seeds, *(f"{before} {value}, please" for before, _, value in hidden + spread), *none]
    rows = {r.doc_id: r for r in private.personal_data(frame(spark, list(enumerate(docs)))).collect()}
    assert all(len(rows[i].plain) == 1 and rows[i].spans == rows[i].plain for i in range(len(seeds)))
    for i, (before, kind, value) in enumerate(hidden + spread, len(seeds)):
        assert not rows[i].plain and [tuple(s) for s in rows[i].spans] == [(len(before) + 1, kind, len(before) + 1 + len(value))], docs[i]
    assert not any(rows[i].spans for i in range(len(docs) - len(none), len(docs)))


def test_numbers_next_to_each_other_stay_apart():
    # Invented numbers.
    text = "4111111111111112 4111111111111113 12 10.0.0.300 24 (020) 7946 0958"
    assert [text[a:b] for a, b in private.digit_groups(text, 0, len(text))] == ["4111111111111112", "4111111111111113", "12", "10.0.0.300", "24 (020) 7946 0958"]


def test_main_text_of_pages_with_an_unseen_layout():
    rng = random.Random(8)
    paragraphs = lambda n: "".join(f"<p>{words(rng, 30)}." for _ in range(n))
    page = lambda: f"<html><body><nav><a href=x>{words(rng, 2)}</a></nav><article><h1>{words(rng, 5)}</h1>{paragraphs(4)}</article><footer>{words(rng, 6)}</footer></body></html>"
    model = pages.fit_labeller([page() for _ in range(150)])
    html = f'<div class="menu"><a>Home</a></div><div class="content"><h1>Tom &amp;\n Ann</h1><p>{"good words " * 20}<script>x="</p>"</script></div><div class="comments"><p>me too</div>'
    assert pages.main_texts([html, "", "<p>"], model) == ["Tom & Ann " + ("good words " * 20).strip(), "", ""]


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_operators_take_odd_and_empty_tables(spark, rows):
    docs = frame(spark, rows)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)),
        quality.quality_verdicts(docs, quality.fit_quality(docs, labels)),
        tokens.encode_documents(docs, os.path.join(VOCABULARY, "byte_bpe_multi_50k.tiktoken")),
        passages.remove_repeats(docs), simhash.near_duplicates(docs), prints.edited_fingerprints(docs),
        private.redact(docs), sharding.shard_documents(docs, 3),
    ]
    assert [r.count() for r in results] == [len(rows)] * len(results)
    assert simhash.one_of_each(docs).count() <= len(rows)
