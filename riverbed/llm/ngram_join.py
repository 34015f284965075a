"""Exact Jaccard links between documents on word n-grams.

Documents are compared only within bands of similar set size. In a band, the n-grams are dealt into
parts by hash; two sets that differ little have equal parts, so documents that share one meet. The
number of differing bits of two small bitmaps bounds their overlap from above, and only pairs that
pass are intersected.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.links import components_by_keys
from riverbed.llm.storage import broadcast_if_small, saved

MOST_KEYS = 32
BITMAP_WORDS = 16
SLICE_BYTES = 1 << 18
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    return np.random.default_rng(11).integers(0, 2 ** 64, 256, np.uint64)


@lru_cache(maxsize=8)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64 and of its inverse."""
    ratio = np.full(length, ODD)
    inverse = np.full(length, np.uint64(pow(int(ODD), -1, 2 ** 64)))
    ratio[0] = inverse[0] = 1
    return np.cumprod(ratio), np.cumprod(inverse)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, A-Z in lower case."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    if len(raw) <= SLICE_BYTES:
        return slice_hashes(raw, inside)
    # A long text goes slice by slice, each cut at a space, so memory doesn't grow with it.
    spaces = np.flatnonzero(~inside)
    after = np.searchsorted(spaces, np.arange(SLICE_BYTES, len(raw), SLICE_BYTES))
    cuts = np.unique(spaces[after[after < len(spaces)]])
    return np.concatenate([slice_hashes(*part) for part in zip(np.split(raw, cuts), np.split(inside, cuts))])


def slice_hashes(raw: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Hashes of the words in some bytes; `inside` tells which bytes belong to a word."""
    inside = np.concatenate([[False], inside, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = powers(1 << max(12, len(raw).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum(byte_values()[raw] * up[:len(raw)])])
    return mixed((total[ends] - total[starts]) * down[starts])


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of `width` words; of the whole text if it has fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(min(width, len(words))):
        runs = mixed(runs * ODD + words[i:i + count])
    return np.unique(runs)


def most_differences(total: int, threshold: float) -> int:
    """Largest number of elements in which two sets of `total` elements together may differ and link."""
    return math.floor((1 - threshold) / (1 + threshold) * total + 1e-9)


def band_keys(found: np.ndarray, threshold: float) -> list[int]:
    """Keys of a set: two sets that link have one in common.

    Sizes between two powers of the square root of 2 form a band; a set also enters the next band if
    it may link with sets there. With more parts than differing elements some part is equal, and up
    to 32 parts all of them are keys. Larger sets get half as many parts again and the first 32 of
    them are keys: at the threshold each is equal with a chance of about a half or more, so a link is
    missed less than once in a hundred million.
    """
    keys: list[int] = []
    size = len(found)
    band = math.floor(2 * math.log2(size) + 1e-9)
    for level in (band, band + 1):
        top = math.ceil(2 ** ((level + 1) / 2)) - 1
        if level > band and size < threshold * 2 ** (level / 2) - 1e-9:
            break
        parts = most_differences(2 * top, threshold) + 1
        whole = parts <= MOST_KEYS
        if not whole:
            parts += parts // 2
        part = (found >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        numbers, starts = np.unique(part[order], return_index=True)
        sums = np.zeros(parts, np.uint64)
        sums[numbers.astype(int)] = np.add.reduceat(mixed(found[order] * ODD), starts)
        used = np.arange(parts) if whole else numbers[numbers < MOST_KEYS].astype(int)
        labels = mixed(np.uint64(level * 4096) + used.astype(np.uint64))
        keys += mixed(sums[used] + labels).view(np.int64).tolist()
    return keys


def bitmap(found: np.ndarray) -> list[int]:
    """1,024 bits; each element flips one. Two bitmaps differ in no more bits than their sets in elements."""
    flips = np.bincount((found >> np.uint64(40)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS)
    return np.packbits(flips % 2 == 1).view(np.int64).tolist()


def describe(text: Column, width: int, threshold: float) -> Column:
    """Set size, identity, keys and bitmap of a text column."""
    @F.pandas_udf("n int, same binary, keys array<bigint>, bits array<bigint>")
    def described(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, width)
            # A set that can only link with equal ones needs no keys.
            near = len(found) and most_differences(2 * len(found) + 1, threshold)
            rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                         band_keys(found, threshold) if near else [], bitmap(found) if near else []))
        return pd.DataFrame(rows, columns=["n", "same", "keys", "bits"])

    return described(text)


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                       threshold: float = 0.8) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    A document's set holds its distinct runs of `width` words, with A-Z in lower case and ASCII white
    space between words; with fewer words, the whole sequence. Two documents link if their sets have
    a Jaccard similarity of `threshold` or more, and component_id is the smallest id that links reach.
    Null texts and those without a word have an empty set and link with nothing. Documents with equal
    sets are compared once. Repeated rows give equal results; an empty table gives an empty one.
    """
    sets = saved(docs.select(F.col(id_col).alias("id"), describe(F.col(text_col), width, threshold).alias("set"))
                 .select("id", "set.*"))
    classes = saved(sets.where("n > 0").groupBy("same").agg(F.min("id").alias("first")))
    firsts = classes.select(F.col("first").alias("id"))
    near = saved(sets.where(F.size("keys") > 0).join(firsts, "id", "left_semi").dropDuplicates(["id"]))
    ratio = (1 - threshold) / (1 + threshold)

    def possible(x, y) -> Column:
        differing = sum((F.bit_count(F.get(x("bits"), F.lit(i)).bitwiseXOR(F.get(y("bits"), F.lit(i))))
                         for i in range(BITMAP_WORDS)), F.lit(0))
        smaller, larger = F.least(x("n"), y("n")), F.greatest(x("n"), y("n"))
        return (smaller >= larger * threshold - 1e-9) & (differing <= (x("n") + y("n")) * ratio + 1e-9)

    @F.pandas_udf("array<bigint>")
    def elements(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text, width).view(np.int64))

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        def similar(a, b) -> bool:
            common = len(np.intersect1d(a, b, assume_unique=True))
            return common >= threshold * (len(a) + len(b) - common) - 1e-9
        return pd.Series([similar(a, b) for a, b in zip(left, right)], dtype=bool)

    def verified(pairs: DataFrame) -> DataFrame:
        wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        found = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                      .join(broadcast_if_small(wanted), "id", "left_semi").dropDuplicates(["id"])
                      .select("id", elements("text").alias("found")))
        both = (pairs.join(found.select(F.col("id").alias("a"), F.col("found").alias("fa")), "a")
                .join(found.select(F.col("id").alias("b"), F.col("found").alias("fb")), "b"))
        return both.where(linked("fa", "fb")).select("a", "b")

    keyed = saved(near.select("id", F.explode("keys").alias("key")))
    parts = components_by_keys(keyed, possible, verified, near.select("id", "n", "bits"))
    named = saved(classes.join(parts, F.col("first") == F.col("id"), "left")
                  .select("same", F.coalesce("component", "first").alias("component")))
    return (sets.join(named, "same", "left")
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
