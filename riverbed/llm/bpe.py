"""Byte-pair encoding and decoding of whole texts, long ones as a tree of halves."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How the vocabulary's byte-level pre-tokenizer splits text.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

LEAF_CHARS = 16_384
WINDOW_TOKENS = 32


@lru_cache(maxsize=4)
def encoder(ranks: bytes):
    """The encoding of a rank file: lines of a base64 token and its id."""
    import tiktoken

    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens,
                             special_tokens=SPECIAL_TOKENS)


def encode_text(encoding, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """Token ids of a text, exactly those that encoding it in one piece gives.

    A text above `leaf_chars` is encoded by halves, and those by halves again, so no single call
    handles a long run that the split pattern leaves whole. At each join, see `join_halves`.
    """
    if len(text) <= leaf_chars:
        return encoding.encode_to_numpy(text, allowed_special="all")
    middle = len(text) // 2
    return join_halves(encoding, encode_text(encoding, text[:middle], leaf_chars),
                       encode_text(encoding, text[middle:], leaf_chars))


def join_halves(encoding, left: np.ndarray, right: np.ndarray, window: int = WINDOW_TOKENS) -> np.ndarray:
    """Token ids of the text whose halves encode to `left` and `right`.

    The tokens on both sides of the join are turned back into text and encoded again. If the new
    tokens begin as the left half's and end as the right half's do (a quarter of the window each),
    every pair of neighbours is one that the encoder makes, and the tokens are those of the whole
    text. If not, the window doubles, at last to both halves.
    """
    while True:
        start, end = max(0, len(left) - window), min(len(right), window)
        window *= 2
        old_left, old_right = left[start:], right[:end]
        between = encoding.decode_bytes(np.concatenate([old_left, old_right]).tolist())
        try:
            new = encoding.encode_to_numpy(between.decode("utf-8"), allowed_special="all")
        except UnicodeDecodeError:  # the window cuts through a character
            continue
        same = window // 8
        if ((start == 0 or np.array_equal(new[:same], old_left[:same]))
                and (end == len(right) or np.array_equal(new[-same:], old_right[-same:]))):
            return np.concatenate([left[:start], new, right[end:]])


def read_ranks(path: str) -> bytes:
    """The content of a rank file."""
    with open(path, "rb") as file:
        return file.read()


def ids_of(encoding, texts: pa.Array, leaf_chars: int) -> pa.ListArray:
    """Token ids of each text; none for null."""
    ids = [encode_text(encoding, text.as_py() or "", leaf_chars) for text in texts]
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)))


def texts_of(encoding, ids: pa.ListArray) -> pa.Array:
    """The text of each row of token ids; an empty one for null."""
    return pa.array([encoding.decode_bytes(row.values.to_pylist() if row.is_valid else [])
                     .decode("utf-8", errors="replace") for row in ids], pa.string())


def encode(spark: SparkSession, text: Column, ranks_path: str, leaf_chars: int = LEAF_CHARS) -> Column:
    """Token ids of a text column as array<int>; null and empty texts give an empty array.

    The rank file is read where the job starts and sent to the executors; its size is that of the
    vocabulary. The text of a special token becomes that token.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return ids_of(encoder(ranks.value), texts, leaf_chars)

    return token_ids(text)


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The text of a column of token ids, special tokens included; null ids give an empty text.

    Bytes that are not UTF-8, as from a cut sequence of ids, become replacement characters.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        return texts_of(encoder(ranks.value), ids)

    return texts(ids)


def encode_and_decode(spark: SparkSession, text: Column, ranks_path: str, leaf_chars: int = LEAF_CHARS) -> Column:
    """Struct of `ids`, as from `encode`, and `decoded`, as from `decode` of these ids.

    Both come from one pass through Python, with half the workers that two columns would take.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        encoding = encoder(ranks.value)
        ids = ids_of(encoding, texts, leaf_chars)
        return pa.StructArray.from_arrays([ids, texts_of(encoding, ids)], ["ids", "decoded"])

    return both(text)
