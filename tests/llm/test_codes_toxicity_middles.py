"""Vector codes, toxicity scores and fill-in-the-middle texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from roomcast.llm import middles, toxicity, vector_codes
from roomcast.llm.vector_codes import Blocks, curve_order


def brute_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, errors, codebooks) of whole-number vectors in the order of their ids, comparing every part with every entry."""
    x = vectors.reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = np.stack([((x[:, p, None] - b) ** 2).sum(-1) for p, b in enumerate(books)], 1)
        codes = distance.argmin(-1)
        for p, b in enumerate(books if turn < rounds else []):
            for k in range(len(b)):
                if (own := codes[:, p] == k).any():
                    b[k] = x[own, p].sum(0) // own.sum()
    return codes, distance.min(-1).sum(1), books


def test_codes_equal_those_of_comparing_everything(spark):
    r = np.random.default_rng(3)
    vectors = r.integers(-3, 4, (300, 8)) / 2  # many equal parts and equally near entries
    vectors[200:] = vectors[7]
    rows = [(i, i % 3 if i % 5 else None, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, 1, None), (901, 1, [1.0, None] * 4), (902, 1, [float("nan")] * 8), (903, 1, [float("inf")] * 8)]
    found = vector_codes.encode(spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").repartition(5), parts=4, entries=20)
    found = {f["vec_id"]: f for f in found.collect()}
    codes, errors, books = brute_codes(np.floor(vectors * 256).astype(np.int64), 4, 20, 2)
    assert len(found) == 300
    assert [found[i]["code"] for i in range(300)] == [bytes(c.tolist()).hex() for c in codes]
    assert [found[i]["error"] for i in range(300)] == errors.tolist()
    assert {f["codebooks_sha256"] for f in found.values()} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


def test_vectors_of_other_lengths_have_their_own_codebooks(spark):
    rows = [(1, None, [1.0] * 8), (2, None, [2.0] * 8), (3, None, [1e30] * 3), (3, None, []), (None, None, [0.0] * 8)]
    found = vector_codes.encode(spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")).collect()
    assert len(found) == 5 and all(f["error"] == 0 for f in found)
    assert len({f["codebooks_sha256"] for f in found}) == 3
    assert vector_codes.encode(spark.createDataFrame([], "vec_id long, label int, vector array<double>")).count() == 0


def test_a_box_never_hides_the_nearest_entry():
    r = np.random.default_rng(5)
    parts, entries = r.integers(-900, 900, (1000, 4)).astype(np.int32), r.integers(-900, 900, (64, 4))
    blocks = Blocks.build(parts := parts[curve_order(parts)])
    distance = ((parts[:, None] - entries) ** 2).sum(-1)
    nearest, best = (a.ravel()[:1000] for a in blocks.assign(entries))
    assert (nearest == distance.argmin(1)).all() and (best == distance.min(1)).all()
    assert len(blocks.shortlist(entries)[0]) < 0.9 * len(entries) * len(blocks.flat)
    sums = blocks.sums(entries)
    assert (sums[:, -1] == np.bincount(nearest, minlength=64)).all()
    assert (sums[9, :-1] == parts[nearest == 9].sum(0)).all()


def invented_texts(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Texts of made-up words; every fifth holds one of three made-up insults somewhere."""
    r = np.random.default_rng(seed)
    words = np.array(["".join(r.choice(list("abcdefghij"), 5)) for _ in range(300)])
    texts, labels = [], (np.arange(n) % 5 == 0).astype(float)
    for bad in labels:
        text = r.choice(words, r.integers(5, 200)).tolist()
        if bad:
            text.insert(r.integers(0, len(text)), str(r.choice(["zorkhead", "vlumpface", "quixnose"])))
        texts.append(" ".join(text))
    return texts, labels


def test_toxic_words_are_found_anywhere_in_unseen_texts():
    texts, labels = invented_texts(500, 1)
    network = toxicity.learn([t.encode() for t in texts], labels)
    unseen, truth = invented_texts(300, 2)
    found = network.predict(unseen) >= toxicity.THRESHOLD
    assert (found == (truth == 1)).mean() > 0.97
    clean = unseen[1]
    long = " ".join([clean] * 300)
    assert network.predict([long])[0] < toxicity.THRESHOLD <= network.predict([f"{long} Zorkhead, {long}"])[0]
    few = network.predict(["", None, " \n", "x"])
    assert few[0] == few[1] == few[2] and ((0 <= few) & (few <= 1)).all()


def test_gradients_of_the_network_agree_with_differences():
    texts = [b"one two three four", b"five six one seven eight nine", b"two two ten"]
    v, labels = toxicity.Vocabulary(texts), np.array([1.0, 0.0, 1.0])
    codes = v.windows()[0]
    net = toxicity.Network(v.word[:5])
    r = np.random.default_rng(2)
    net.w = {k: r.normal(size=w.shape) * 0.4 for k, w in net.w.items()}

    def loss() -> float:
        score = net.forward(net.inputs(v)[1], codes)[0].astype(np.float64)
        return float(np.mean(np.logaddexp(0, score) - labels * score))

    slopes = net.gradients(v, codes, labels)
    for name, w in net.w.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), w.shape)
        old, step = w[at], 1e-2
        w[at] = old + step
        above = loss()
        w[at] = old - step
        assert (above - loss()) / (2 * step) == pytest.approx(float(slopes[name][at]), rel=0.03), name
        w[at] = old


def test_toxicity_of_documents_with_odd_rows(spark):
    texts, labels = invented_texts(60, 3)
    docs = spark.createDataFrame([*enumerate(texts), (100, None), (101, ""), (None, "x"), (5, texts[5])], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels)] + [(100, 1), (3, None), (None, 1)], "doc_id long, toxic int")
    network = toxicity.fit(docs, marks)
    assert toxicity.score(docs, network).where("score between 0 and 1").count() == 64
    nothing = toxicity.fit(docs.limit(0), marks)
    assert toxicity.score(docs, nothing).where("score < 0.3").count() == 64
    assert toxicity.score(docs.limit(0), nothing).count() == 0


def plain_middle(doc_id, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_those_of_listing_all_units(spark):
    texts = [None, "", "word", "Ünïcode ß and 漢字 and 😀😀!", "\n\n a\r\n<", "ends with <P", "has a <M> mark", "é", "aé" * 70, "long " * 50_000, "<S" * 9]
    rows = [(i, texts[i % len(texts)]) for i in range(200)] + [(None, "no id"), (3, "same id")]
    made = middles.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    found = made.withColumn("back", middles.restored(made["output"], made["form"])).collect()
    assert sorted(map(str, ((f[0], *f[1:6]) for f in found))) == sorted(str((i, *plain_middle(i, t))) for i, t in rows)
    assert sorted(f["back"] for f in found) == sorted(t or "" for _, t in rows)
    assert {f["form"] for f in found} == {"plain", "psm", "spm"}


def test_ranks_on_a_wavelet_matrix():
    values = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    m, at = middles.WaveletMatrix(values), np.array([0, 1, 63, 64, 65, 500, 1000])
    for v in range(4):
        assert m.rank(v, at).tolist() == [int((values[:a] == v).sum()) for a in at]
