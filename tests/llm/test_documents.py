"""Document operators against brute force, on small made-up tables with odd rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomcast.llm import fingerprints, language, mixing, packing, scoring
from roomcast.llm.components import connected_components, joined_by
from roomcast.llm.near_duplicates import near_duplicates
from roomcast.llm.words import shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"


def words(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def rows():
    """Invented texts: null, blank, very long, repeated, near copies in a chain, and clashing column names."""
    random.seed(3)
    vocabulary = ["".join(random.choices("abcdeé", k=4)) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one", "ÉCOLE a b c", "123 !!!", " ".join(random.choices(vocabulary, k=60_000))]
    chain = random.choices(vocabulary, k=80)
    for i in range(40):  # each differs from the one before in one word
        chain = [*chain]
        chain[(i * 7) % 80] = f"new{i}"
        texts.append(" ".join(chain))
    texts += [texts[-1]] * 5 + [" ".join(random.choices(vocabulary, k=random.randrange(1, 90))) for _ in range(60)]
    return [(i * 3, t, "xx" if i % 2 else None, random.choice([None, "a", "b", "é"]), None, "k", "s") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == {i: root(i) for i in sets}
    assert all(r.n_shingles == len(sets[i]) and r.kept == (i == r.component_id) for i, r in found.items())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 60)] + [(3, 3)]
    groups = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in groups.collect()} == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(10, 60)]}
    more = joined_by(groups, spark.createDataFrame([(20, 130), (1, 2)], "a long, b long"))
    assert {(r.node, r.component) for r in more.collect()} == {(i, 7) for i in [7, *range(10, 60), *range(100, 161)]} | {(1, 1), (2, 1)}


def test_shingles_of_words(rows):
    assert [len(s) for s in shingle_sets(r[1] for r in rows)] == [len(shingles(r[1])) for r in rows]


def test_winnowing_keeps_the_rightmost_smallest():
    text = "abracadabra " * 5 + "é" * 40 + "xyz"
    grams = fingerprints._keys(np.frombuffer(text.encode("utf-32-le"), np.uint32), 6, 0) >> np.uint64(32)
    want = sorted({max(j for j in range(i, i + 4) if grams[j] == grams[i : i + 4].min()) for i in range(len(grams) - 3)})
    hashes, positions = fingerprints.winnow(text, 6, 4)
    assert positions.tolist() == want and hashes.tolist() == grams[want].tolist()
    shared = "a passage of thirty-five characters"
    kept = [set(fingerprints.winnow(a + shared + b)[0].tolist()) for a, b in (("one ", " two"), ("something else, ", "!"))]
    assert kept[0] & kept[1]
    assert fingerprints.winnow(None)[0].size == 0 and fingerprints.winnow("x")[0].size == 1


def test_edited_texts(docs, rows):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for (i, text, *_), (_, after, *_) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        tail = len(text) // 4
        edited = text[: len(text) - tail] + after[:tail]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if text == after:
            assert found[i].near_next == 1
    assert len(found) == len(rows)


def test_languages_are_told_apart(spark):
    random.seed(5)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ich"], "cc": ["eau", "oux", "ent"]}  # invented languages
    say = lambda lang: " ".join("".join(random.choices(sounds[lang], k=3)) for _ in range(8))
    rows = [(i, say(lang), lang, "s", 0) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    model = language.fit(docs.where("doc_id < 60"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 .. ½ 😀")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.predict(docs.select("doc_id", "text").union(odd), model).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang, *_ in rows)
    assert all(found[i].lang_pred == "und" for i in (900, 901, 902))
    assert [r.lang_pred for r in language.predict(odd, language.fit(docs.limit(0))).collect()] == ["und"] * 3


def test_texts_in_unknown_languages_are_left_out(spark):
    random.seed(6)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ich"], "dd": ["zwy", "prz", "ecj"], "ee": ["жи", "во", "ща"]}  # invented languages
    say = lambda lang: " ".join("".join(random.choices(sounds[lang], k=3)) for _ in range(12))
    rows = [(i, say(lang), lang if i < 400 else None, "s", None) for i, lang in enumerate(["aa", "bb"] * 250)]
    rows += [(1000 + i, say(lang), None, "s", None) for i, lang in enumerate(["dd", "ee"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id: r.lang for r in language.keep_known_languages(spark, docs, "").collect()} == {i: ["aa", "bb"][i % 2] for i in range(500)}


def test_codewords_differ():
    for n in (2, 4, 6, 7, 30):
        code = language.codewords(n)
        assert min((code[a] != code[b]).sum() for a in range(n) for b in range(a)) >= (1 if n == 2 else 2)


def test_mixing_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 17)), s) for i, s in enumerate(["a"] * 900 + ["b"] * 200 + [None] * 100)] + [(5000, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.sample(docs).toPandas()
    assert sorted(found.doc_id) == sorted(r[0] for r in rows) and found.copies.max() <= 2
    for _, g in found.groupby(found.source.fillna("\0")):
        assert abs((g["copies"] * g["size"]).sum() - g.target.iloc[0]) <= 32
    again = mixing.sample(docs.repartition(5)).toPandas()
    assert dict(zip(found.doc_id, found.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.targets({"a": 100, "b": 10, None: 10}) == {"a": 140.0, "b": 20.0, None: 20.0}
    assert mixing.sample(docs.limit(0)).count() == 0


def test_scores_match_word_counts_and_sum_to_one(spark, docs, rows):
    found = {r.doc_id: r for r in scoring.score(docs, F.col("doc_id") % 2 == 0).collect()}
    counts = {}
    for i, text, *_ in rows:
        if i % 2 == 0:
            for w in [*words(text), None]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, text, *_ in rows:
        want = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*words(text), None])
        assert abs(found[i].base_score - want) < 1e-5 * max(1, abs(want)) and found[i].train_tokens == total
        assert found[i].n_tokens == len(words(text)) + 1 and found[i].n_known == sum(w in counts for w in [*words(text), None])
        assert np.isfinite(found[i].score) and found[i].score < 0
    seen = scoring.count(*scoring.deal(docs, F.lit(True))).where(F.col("kind") == scoring.CONTEXT_ROW).select("key", "n")
    befores = [int.from_bytes(context, "big") << 8 for context in (b"\n\n\n\n\n", b"new1 ", b"zzzzz", b"one\n\n")]
    asked = spark.createDataFrame([(before | b, 0) for before in befores for b in range(256)], "key long, n long")
    cost = {r.key: r.value for r in scoring.costs(seen.union(asked).groupBy("key").agg(F.sum("n").alias("n"))).collect()}
    for before in befores:
        assert sum(10 ** cost[before | b] for b in range(256)) == pytest.approx(1, abs=1e-6)


def plain_score(texts, text):
    """log10 probability of a text after others, following the model byte by byte in a dictionary of contexts."""
    follow = {}
    for t in texts:
        t = b"\n" * 5 + " ".join(t.lower().split()).encode() + b"\n"
        for i in range(5, len(t)):
            for n in range(6):
                after = follow.setdefault(t[i - n : i], {})
                after[t[i]] = after.get(t[i], 0) + 1
    t, total = b"\n" * 5 + " ".join(text.lower().split()).encode() + b"\n", 0.0
    for i in range(5, len(t)):
        ruled_out, found = set(), False
        for n in range(5, -1, -1):
            left = {b: c for b, c in follow.get(t[i - n : i], {}).items() if b not in ruled_out}
            if left:
                found = t[i] in left
                total += np.log10((left[t[i]] if found else len(left)) / (sum(left.values()) + len(left)))
                ruled_out |= set(left)
            if found:
                break
        total -= 0 if found else np.log10(256 - len(ruled_out))
    return total


def test_scores_equal_those_of_a_plain_model(spark):
    texts = ["the cat sat on the mat", "The dog sat  on the log", "a cat and a dog", "the hat", "zebra café", "", "the cat sat on the mat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in scoring.score(docs, F.col("doc_id") < 3).collect():
        assert r.score == pytest.approx(plain_score(texts[:3], texts[r.doc_id]), rel=1e-5), texts[r.doc_id]


def test_rare_contexts_count_in_a_large_table(spark):
    rows = [(0, "ab " * 1_700_000), (1, "quick zebra"), (2, "quick zebra")]
    found = {r.doc_id: r for r in scoring.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 2).collect()}
    # One of two texts begins with q; each later byte is the only one known after those before it.
    assert found[2].score == pytest.approx(np.log10(1 / 4) + 11 * np.log10(1 / 2))


def test_bounds_and_best_fit():
    random.seed(1)
    for _ in range(30):
        lengths = np.array([random.randint(1, 20) for _ in range(random.randint(1, 60))])
        bins, place, used = packing.best_fit(lengths, 20)
        assert used.max() <= 20 and used.sum() == lengths.sum()
        assert packing.lower_bound(np.bincount(lengths, minlength=21)) <= len(used)
        for b in range(len(used)):
            at = sorted(zip(place[bins == b], lengths[bins == b]))
            assert [p for p, _ in at] == np.cumsum([0] + [n for _, n in at])[:-1].tolist()
    assert packing.lower_bound(np.bincount([11] * 7, minlength=21)) == 7


def test_packing_keeps_every_token(docs, rows, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    found = packing.pack_documents(docs.sparkSession, docs, "", tokenizer_path).toPandas()
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = found[found.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 1024).all()
        assert [zlib.crc32(np.array(ids[s : s + n], "<u4").tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    found = found.sort_values(["sequence_id", "offset"])
    ends = found.groupby("sequence_id").length.cumsum()
    assert (ends - found.length == found.offset).all() and ends.max() <= 1024
    assert packing.pack_documents(docs.sparkSession, docs.limit(0), "", tokenizer_path).count() == 0


def test_ids_equal_the_tokenizers(tokenizer_path):
    from roomcast.llm.bpe import encoder

    random.seed(2)
    signs = "ab Z'sstmdrevl  \n\t\r9५½²_-.,<|> \u0085 ​́éßΩ中😀\x1c\x00﻿"
    texts = ["".join(random.choices(signs, k=random.randrange(30))) for _ in range(3000)] + ["", "a <|endoftext|> b"]
    e = encoder(tokenizer_path)
    assert [i.tolist() for i in e.encode(texts)] == [x.ids for x in e.tokenizer.encode_batch(texts, add_special_tokens=False)]
