"""Packing tokenized documents into training sequences by the sum-of-squares rule.

Each task packs its own documents as they come. It keeps one number per fill level: how
many windows are filled that far. A piece goes to the level that leaves the least sum of
squared numbers, which keeps few windows open. Windows left at the end are poured together
and cut anew, so a task pads nothing: its last tokens go to sequences of powers of two.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
PIECES = ("id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
_BATCH_BYTES = 1 << 22

Piece = tuple[int, int, int, np.ndarray]  # document id, start, tokens of the document, ids


class Packer:
    """Places pieces of one task into sequences of at most `size` tokens.

    `place` and `finish` return finished sequences as (length, pieces). At most
    `most_open` windows are open at once; beyond that, all are poured together.
    """

    def __init__(self, size: int, most_open: int = 2048):
        self.size, self.most_open, self.open = size, most_open, 0
        self.counts = np.zeros(size + 1, np.int64)  # windows by fill level; full ones leave
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        n, counts = len(piece[3]), self.counts
        if n == self.size:
            yield [piece]
            return
        rise = 2 * counts[n:] + 1  # the sum's change if a window comes to level n, n + 1, ...
        rise[-1] = 0
        rise -= np.maximum(2 * counts[:self.size + 1 - n] - 1, 0)
        rise[1:][counts[1:self.size + 1 - n] == 0] = np.iinfo(np.int64).max
        level = len(rise) - 1 - int(np.argmin(rise[::-1]))
        if level:
            window = self.windows[level].pop()
            counts[level] -= 1
            self.open -= 1
        else:
            window = []
        window.append(piece)
        if level + n == self.size:
            yield window
            return
        self.windows[level + n].append(window)
        counts[level + n] += 1
        self.open += 1
        if self.open > self.most_open:
            *full, rest = self.pour()
            yield from full
            length = sum(len(piece[3]) for piece in rest)
            if length:
                self.windows[length].append(rest)
                self.counts[length], self.open = 1, 1

    def pour(self) -> list[list[Piece]]:
        """Empties all open windows into full ones; the last has what remains, if only nothing."""
        poured: list[list[Piece]] = [[]]
        room = self.size
        for window in (window for level in self.windows for window in level):
            for doc, start, total, ids in window:
                while len(ids):
                    part = ids[:room]
                    poured[-1].append((doc, start, total, part))
                    ids, start, room = ids[room:], start + len(part), room - len(part)
                    if not room:
                        poured.append([])
                        room = self.size
        self.counts[:] = 0
        self.windows, self.open = [[] for _ in range(self.size + 1)], 0
        return poured

    def finish(self) -> Iterator[list[Piece]]:
        *full, rest = self.pour()
        yield from full
        left = sum(len(piece[3]) for piece in rest)
        while left:  # cut at the greatest power of two that is left
            room = 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                doc, start, total, ids = rest.pop(0)
                sequence.append((doc, start, total, ids[:room]))
                if len(ids) > room:
                    rest.insert(0, (doc, start + room, total, ids[room:]))
                room -= len(sequence[-1][3])
            yield sequence


def pack_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 1024, end_of_text: int = 0, special: dict[str, int] | None = None) -> DataFrame:
    """One row per piece of a document: (id, start, length, ids, doc_tokens, sequence_id, offset).

    `ranks` is the content of a byte-pair rank file, one token in base64 and its rank a
    line. Strings in `special` become the ids given there, wherever they stand in a text; by default that is
    the vocabulary's `<|endoftext|>`. A document is its text's tokens and then `end_of_text`; `start` counts them from 0,
    and `ids` holds the piece as little-endian 32-bit numbers. Pieces of a sequence have gapless
    offsets. Every sequence has `size` tokens but for the last few of a task, whose lengths
    are powers of two. A null text is an empty one. Rows that repeat an id are packed each.
    The packing follows the order of rows in each partition, so read `docs` from a stored
    table: a task that runs again then gives the same sequences.
    """
    ship_package(docs.sparkSession)
    marks = SPECIAL if special is None else special

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=marks)
        packer, sequence, rows, held = Packer(size), TaskContext.get().partitionId() << 33, [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*rows)
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                              names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def pieces() -> Iterator[list[Piece]]:
            for records in batches:
                for doc, text in zip(records.column(0).to_pylist(), records.column(1).to_pylist()):
                    ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_of_text], np.uint32)
                    for start in range(0, len(ids), size):
                        yield from packer.place((doc, start, len(ids), ids[start:start + size]))
            yield from packer.finish()

        for window in pieces():
            offset = 0
            for doc, start, total, ids in window:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence, held = sequence + 1, held + 4 * offset
            if held > _BATCH_BYTES:
                yield batch()
                rows, held = [], 0
        if rows:
            yield batch()

    packed = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(stage, PIECES)
    return packed.withColumnRenamed("id", id_col)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default the 50,000-token vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum per piece."""
    return pack_documents(read_table(spark, tables, "documents"), read_ranks()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
