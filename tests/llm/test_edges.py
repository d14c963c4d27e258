"""Texts side by side, overlapping finds, odd markup and the whole pipeline. All data is made up for these tests."""

import random

import numpy as np

import corpus_pipeline
from listenlab.llm import pages, passages, private, toxicity


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmno") for _ in range(rng.randrange(2, 8))) for _ in range(n))


def test_a_toxicity_score_depends_on_its_text_alone():
    rng = np.random.default_rng(1)
    model = toxicity.ToxicityModel(rng.normal(size=1 << toxicity.BITS), 0.1)
    texts = [words(random.Random(i), i % 9) for i in range(60)] + ["", "a", "é字"]
    alone = [model.score([t])[0] for t in texts]
    plain = []
    for t in texts:
        grams = toxicity.distinct_grams(t)
        plain.append(1 / (1 + np.exp(-(0.1 + model.weights[grams].sum()))))
    order = rng.permutation(len(texts))
    together = model.score([texts[i] for i in order])
    assert np.allclose(alone, plain) and np.allclose(together, np.array(alone)[order], atol=1e-12)


def test_overlapping_finds_are_redacted_whole(spark):
    texts = ["see 4111 1111 1111 1111.smith@mail.example now", "a@b.example.10.0.0.1 x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in sorted(private.redact(docs).collect())]
    assert got[0] == "see [CARD] now" and not any(c.isdigit() for text in got for c in text) and "smith" not in got[0]


def test_pages_with_odd_markup_and_repeated_rows(spark):
    site = lambda i: f"""<html><body><nav><a href="/">Home {i}</a></nav><article title="a > b"><p id='>'>{words(random.Random(i), 40)}</p></article><footer>Imprint</footer></body></html>"""
    model = pages.fit_labeller([site(i) for i in range(120)])
    rows = [(1, "u", site(500)), (1, "u", site(500)), (2, None, None), (3, "u", ""), (4, "u", "<div>" * 20_000 + "x")]
    data = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    got = sorted(pages.extract(data, model).collect(), key=lambda r: r.page_id)
    assert [r.text for r in got[:4]] == [words(random.Random(500), 40)] * 2 + ["", ""] and got[0].n_chars == len(got[0].text)
    assert pages.extract(data.limit(0), model).count() == 0


def test_many_blocks_and_elements_stay_bounded():
    found = pages.blocks("<div>" * 50_000 + "x</p>" * 50_000)
    assert len(found) == 50_000 and found[0].path is found[-1].path
    assert len(pages.main_texts(["<p>word" * 40_000, "<p>a"], pages.Labeller())) == 2


def test_repeats_with_clashing_column_names(spark):
    text = words(random.Random(3), 60)
    docs = spark.createDataFrame([(1, text, 5, "a"), (2, text, 6, "b"), (3, None, 7, None)], "doc_id long, text string, kept int, n_removed string")
    assert sorted(map(tuple, passages.remove_repeats(docs).collect())) == [(1, text, 5, "a"), (2, "", 6, "b"), (3, "", 7, None)]


def test_the_whole_pipeline(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice("the of and river house walk green over light seven after bridge garden people water stone morning road".split()) + rng.choice(["", "s", "ed", "ly"]) for _ in range(n))
    good = [prose(150) for _ in range(60)]
    rows = [(i, t + f" Write to ann{i}@mail.example please.") for i, t in enumerate(good)] + [(100, good[0] + " Write to ann0@mail.example please."), (101, "buy now"), (102, None), (103, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0 if t is None else len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(30)] + [(101, 0, 0), (103, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert kept <= set(range(60)) | {100} and len(kept & {0, 100}) == 1 and len(kept) >= 55
    used = {}
    for r in packed:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 1024
