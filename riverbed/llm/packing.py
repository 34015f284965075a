"""Pack token sequences into windows of one length by best-fit decreasing.

A document longer than a window first gives full windows; what is left of it, and every shorter
document, is placed whole, the longest first, into the open window with the least room that still
holds it. The room left at the end is filled from the emptiest windows, whose few documents are cut
for it. The last window is cut at powers of two, lengths that need no padding, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed.llm.word_tokens import word_tokens

Piece = tuple[int, int, int]  # document, start in it, length

PIECES = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows with room left, found by the least room that suffices.

    A segment tree over the amounts of room counts the windows below each node, so a search goes up
    and down one path however many windows are open.
    """

    def __init__(self, most_room: int):
        self.leaves = 1 << most_room.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(most_room + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least `size`, if there is one."""
        node = self.leaves + size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: list[int], window: int) -> list[list[Piece]]:
    """Windows of whole documents, and of full windows cut from longer ones."""
    windows = [[(doc, start, window)] for doc, length in enumerate(lengths)
               for start in range(0, length - window + 1, window)]
    rests = [(length % window, doc) for doc, length in enumerate(lengths) if length % window]
    room = OpenWindows(window)
    for length, doc in sorted(rests, key=lambda rest: (-rest[0], rest[1])):
        left, place = room.take_tightest(length) or (window, len(windows))
        if place == len(windows):
            windows.append([])
        windows[place].append((doc, lengths[doc] - length, length))
        if left > length:
            room.add(left - length, place)
    return windows


def fill_room(windows: list[list[Piece]], window: int) -> list[list[Piece]]:
    """The same tokens without padding: each sequence is a full window or has a power of two as length.

    The emptiest windows are taken apart to fill the others, which cuts at most one piece for each.
    """
    sizes = [sum(length for _, _, length in pieces) for pieces in windows]
    order = sorted(range(len(windows)), key=lambda place: (-sizes[place], place))
    whole, left = divmod(sum(sizes), window)
    loose = [piece for place in order[whole:] for piece in windows[place]]
    sequences = [windows[place] + cut(loose, window - sizes[place]) for place in order[:whole]]
    while left:
        size = 1 << (left.bit_length() - 1)
        sequences.append(cut(loose, size))
        left -= size
    return sequences


def cut(pieces: list[Piece], size: int) -> list[Piece]:
    """Remove pieces of `size` in all from the end of a list, the last one in part."""
    taken = []
    while size:
        doc, start, length = pieces.pop()
        if length > size:
            pieces.append((doc, start, length - size))
            start, length = start + length - size, size
        taken.append((doc, start, length))
        size -= length
    return taken


def pack(lengths: list[int], window: int) -> list[list[Piece]]:
    """Sequences that hold every token of the documents once and need no padding."""
    return fill_room(best_fit(lengths, window), window)


def pack_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 4096, end_id: int | None = 2, lot_tokens: int = 1 << 22) -> DataFrame:
    """One row per piece of a document in a sequence: its id, start, length, tokens, doc_tokens, sequence_id, offset.

    A document's tokens are those of its whole text, then `end_id`. `start` counts its tokens before the
    piece, `offset` the sequence's; `tokens` holds the ids as 32-bit little-endian numbers, as a trainer
    reads them. Each task packs its documents in lots of about `lot_tokens`, so memory stays bounded and
    nothing is shuffled; what a lot can't fill costs a few short sequences, not padding.

    Null and empty texts have only the end token, or no piece if `end_id` is None. Repeated rows are
    packed each, ties go by row order, and an empty table gives no rows. Other columns are left out.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")

    def sequences_of(ids: pa.ChunkedArray, tokens: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        sequences = pack([len(row) // 4 for row in tokens], window)
        sizes = [len(pieces) for pieces in sequences]
        doc, start, length = np.array([piece for pieces in sequences for piece in pieces], np.int64).reshape(-1, 3).T
        before = np.concatenate([[0], np.cumsum(length)[:-1]]) if len(length) else length
        heads = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes) if sizes else length
        columns = [ids.take(pa.array(doc)).combine_chunks(), start, length,
                   pa.array([tokens[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
                   np.array([len(row) // 4 for row in tokens], np.int64)[doc],
                   np.repeat(np.arange(first, first + len(sizes)), sizes), before - before[heads]]
        return pa.RecordBatch.from_arrays([pa.array(column) if isinstance(column, np.ndarray) else column
                                           for column in columns], schema.names), first + len(sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(vocabulary.value)
        ids, tokens, size, first = [], [], 0, None
        for batch in batches:
            if first is None and len(batch):
                first = batch.column(2)[0].as_py()
            begun = 0
            for place, text in enumerate(batch.column(1)):
                tokens.append(words.encode(text.as_py() or "") + end)
                size += len(tokens[-1]) // 4
                if size >= lot_tokens:
                    packed, first = sequences_of(pa.chunked_array([*ids, batch.column(0)[begun:place + 1]]), tokens, first)
                    yield packed
                    ids, tokens, size, begun = [], [], 0, place + 1
            ids.append(batch.column(0)[begun:])
        if tokens:
            yield sequences_of(pa.chunked_array(ids), tokens, first)[0]

    schema = StructType([docs.schema[id_col], *StructType.fromDDL(PIECES).fields])
    # The first row's number opens a range of ids that no other partition uses.
    rows = docs.select(id_col, text_col, F.monotonically_increasing_id().alias("_row"))
    return rows.mapInArrow(run, schema)
