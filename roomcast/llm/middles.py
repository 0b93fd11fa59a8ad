"""Fill-in-the-middle training texts.

A text is cut at two places into prefix, middle and suffix, and the middle moves to
the end, behind marks, so that a model learns to fill gaps. Cuts fall between
units: a unit is a run of letters A-Z or a-z, or any other single character.

The cuts are found on a wavelet matrix over the classes of a text's UTF-8 bytes.
It answers how many bytes of a class stand before any place. The first letters of
runs and the other characters' first bytes together count the units before a
place, so bisection on these ranks finds where the n-th unit ends, and the ranks
of the trailing bytes turn that place into a number of characters. No unit is ever
listed, however long the text.

Null texts count as empty. A text that is empty or holds one of the marks, and the
share of texts that is to stay as it is, give the form `plain`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.words import in_chunks
from roomcast.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_FROM = 90  # of 100 texts, those from this one on stay plain
SUFFIX_FIRST = 20  # of 100 cut texts, so many have the suffix before the prefix
SEED = 1
LETTER, FURTHER, OTHER, TRAILING = range(4)  # a run's first letter, its further ones, another character's first byte, further bytes of one

_WORD = 64


def _classes(data: np.ndarray) -> np.ndarray:
    """The class of each byte of UTF-8 text; texts are set apart by a line feed."""
    kind = np.full(256, OTHER, dtype=np.uint8)
    kind[0x80:0xC0] = TRAILING
    kind[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
    found = kind[data]
    letter = found == LETTER
    found[1:][letter[1:] & letter[:-1]] = FURTHER
    return found


class WaveletMatrix:
    """Ranks of small whole numbers in a sequence, from one bit vector per binary digit.

    At each digit, highest first, the sequence is parted into those with a 0 and
    those with a 1, each side in its old order; a rank follows one side per digit.
    """

    def __init__(self, values: np.ndarray, digits: int = 2):
        self.digits, self.size = digits, len(values)
        self.bits, self.before, self.zeros = [], [], []
        for d in range(digits - 1, -1, -1):
            one = (values >> d & 1).astype(bool)
            words = np.packbits(np.pad(one, (0, -len(one) % _WORD + _WORD)), bitorder="little").view("<u8")
            self.bits.append(words)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            self.zeros.append(len(one) - int(self.before[-1][-1]))
            values = np.concatenate([values[~one], values[one]])
        # Where the numbers of each kind begin once all digits are parted.
        self.first = [self._follow(v, np.zeros(1, np.int64))[0] for v in range(1 << digits)]

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        word = at // _WORD
        low = (np.uint64(1) << (at % _WORD).astype(np.uint64)) - np.uint64(1)
        return self.before[level][word] + np.bitwise_count(self.bits[level][word] & low)

    def _follow(self, value: int, at: np.ndarray) -> np.ndarray:
        for level in range(self.digits):
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if value >> self.digits - 1 - level & 1 else at - ones
        return at

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How many of the numbers before each place are `value`."""
        return self._follow(value, at) - self.first[value]


def _units(m: WaveletMatrix, at: np.ndarray) -> np.ndarray:
    """Units that begin before each place."""
    return m.rank(LETTER, at) + m.rank(OTHER, at)


def cuts(texts: list[bytes], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """A row per text: its number of units n, and the characters before the cuts after h1 % (n + 1) and h2 % (n + 1) units, the smaller first."""
    m = WaveletMatrix(_classes(np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)))
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    start = np.cumsum(size + 1) - size - 1
    end = start + size
    base = _units(m, start)
    n = _units(m, end) - base
    wanted = np.sort(np.stack([h1 % (n + 1), h2 % (n + 1)]), 0)
    # The last place before which so many units begin, at most: there the next one begins.
    low, high = np.tile(start, (2, 1)), np.tile(end, (2, 1))
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = _units(m, middle) - base <= wanted
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    chars = low - start - (m.rank(TRAILING, low) - m.rank(TRAILING, start))
    return np.stack([n, *chars], 1)


def _cut(text: pd.Series, h1: pd.Series, h2: pd.Series) -> pd.DataFrame:
    out, at = [np.zeros((0, 3), np.int64)], 0
    for chunk in in_chunks(text):
        here = slice(at, at := at + len(chunk))
        out.append(cuts(chunk, h1.to_numpy()[here], h2.to_numpy()[here]))
    return pd.DataFrame(np.concatenate(out), columns=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, n (its units), form, prefix_chars and middle_chars (null if plain) and the training text `output`.

    Form, cuts and order follow from doc_id and `seed` alone; a null doc_id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    rows = rows.select("doc_id", "text", *(number(i).alias(f"h{i + 1}") for i in range(4)))
    rows = rows.withColumn("cut", F.pandas_udf(_cut, "n long, first long, second long")("text", "h1", "h2"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= PLAIN_FROM)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    part = lambda start, size: F.substring("text", start + 1, size)
    prefix, middle, suffix = part(F.lit(0), first), part(first, second - first), part(second, F.length("text"))
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    moved = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"), F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("text")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that a training text was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(order)


def middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, by digests of the text and of what is read back from it."""
    made = fill_in_middle(spark.read.parquet(table_path(folder, "documents")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
