"""Token ids of many texts at once, for byte-level BPE vocabularies.

Such a tokenizer splits a text into runs of letters, digits and signs before it
merges bytes, and a run's ids don't depend on its neighbours. The runs of a whole
batch are found with array operations, and each distinct run is merged once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer

from roomcast.llm.words import _powers, mix

KNOWN_RUNS = 1_000_000  # runs remembered at a time by each worker
CHUNK_CHARS = 2_000_000
SIGN, LETTER, DIGIT, SPACE, BETWEEN = range(5)
BETWEEN_TEXTS = 0x110000  # follows each text; no code point
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    kind = np.zeros(BETWEEN_TEXTS + 1, dtype=np.uint8)
    for c in range(BETWEEN_TEXTS):
        kind[c] = {"L": LETTER, "N": DIGIT}.get(unicodedata.category(chr(c))[0], SIGN)
    kind[WHITE], kind[BETWEEN_TEXTS] = SPACE, BETWEEN
    return kind


def run_starts(points: np.ndarray) -> np.ndarray:
    """Where the runs of texts given as code points start, each text followed by BETWEEN_TEXTS.

    One space before a run belongs to it; other white space stands alone. 's, 't,
    'm, 'd, 're, 've and 'll are runs of their own where they begin one.
    """
    kind = _kinds()[points]
    start = np.ones(len(points), dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    start |= kind == BETWEEN
    word = np.flatnonzero(start[1:] & (kind[:-1] == SPACE) & (kind[1:] < SPACE)) + 1
    start[word - 1] = True
    start[word[points[word - 1] == 0x20]] = False
    quote = np.flatnonzero((points == ord("'")) & start)
    padded = np.append(points, [BETWEEN_TEXTS] * 2)
    one, two = padded[quote + 1], padded[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ~short & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
    for which, size in ((short, 2), (long, 3)):
        start[quote[which] + 1] = False
        start[quote[which] + size] = True
    return np.flatnonzero(start)


class Encoder:
    """Reads a tokenizer file of the `tokenizers` library and gives the ids its `encode` gives without special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        # Byte-level files write printable bytes as themselves and the others, in order, as the code points from 256.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        written = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(written[c] for c in token): i for token, i in vocabulary.items() if token not in added}
        self.added = sorted(added)
        self.merge = tiktoken.Encoding("runs", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(0, dtype="<u4")  # of all known runs, one after the other
        self.size = np.zeros(0, dtype=np.int64)

    def _learn(self, keys: list[int], runs: list[str]) -> None:
        merged = [self.merge(r.encode()) if r else [] for r in runs]
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys))))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(merged), dtype="<u4"))
        self.size = np.append(self.size, np.fromiter(map(len, merged), dtype=np.int64))

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        between = BETWEEN_TEXTS.to_bytes(4, "little")
        points = np.frombuffer(b"".join(t.encode("utf-32-le") + between for t in texts), dtype=np.uint32)
        start = run_starts(points)
        power, inverse = _powers(1 << max(16, len(points).bit_length()))
        total = np.zeros(len(points) + 1, dtype=np.uint64)
        np.cumsum((points + np.uint64(1)) * np.uint64(0x9FB21C651E98DF25) * power[: len(points)], out=total[1:])
        end = np.append(start[1:], len(points))
        code, distinct = pd.factorize(mix((total[end] - total[start]) * inverse[start]))
        if len(self.known) > KNOWN_RUNS:
            self.forget()
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if new:
            where = np.zeros(len(distinct), dtype=np.int64)
            where[code[::-1]] = np.arange(len(code))[::-1]  # the first run of each kind
            text, at = "\0".join(texts) + "\0", where[new]
            stop = np.where(points[start[at]] == BETWEEN_TEXTS, start[at], end[at])
            self._learn([keys[i] for i in new], [text[a:z] for a, z in zip(start[at].tolist(), stop.tolist())])
        run = np.fromiter(map(self.known.__getitem__, keys), dtype=np.int64, count=len(keys))[code]
        size = self.size[run]
        first = (np.cumsum(self.size) - self.size)[run]
        before = np.cumsum(size) - size
        ids = self.ids[np.repeat(first - before, size) + np.arange(int(size.sum()))]
        stops = before[points[start] == BETWEEN_TEXTS]
        return np.split(ids, stops[:-1]) if len(texts) > 1 else [ids]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Texts that spell an added token, which is one id, take the tokenizer's own way."""
        out: list[np.ndarray | None] = [None] * len(texts)
        batch, size = [], 0
        for i, t in enumerate(texts):
            if any(a in t for a in self.added):
                out[i] = np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, dtype="<u4")
                continue
            if batch and size + len(t) > CHUNK_CHARS:
                for j, ids in zip(batch, self._plain([texts[j] for j in batch])):
                    out[j] = ids
                batch, size = [], 0
            batch.append(i)
            size += len(t)
        for j, ids in zip(batch, self._plain([texts[j] for j in batch]) if batch else []):
            out[j] = ids
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return Encoder(path)
