"""Byte-pair encoding of whole texts by a rank file, and the way back to bytes.

A text is cut by the vocabulary's split pattern, and each piece is merged on its own. Pieces not
met before are merged together, end to end in one linked list. The neighbours that may merge
wait in a queue of one bucket per rank. Two levels of bit words show which buckets are in use,
so the lowest set bit is the next rank, and n bytes cost about n steps however long a piece is.
Most pieces are words that come again and again; a bounded memory keeps their tokens.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packing import SPLIT, read_ranks
from quarry.sources.tables import read_table

_BLOCK_TEXT, _LONG_TEXT = 1 << 20, 1 << 22  # characters
_PART_PIECES = 1 << 18
_KNOWN_BYTES, _ENTRY_BYTES = 1 << 27, 150


def vocabulary(ranks: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file's content: a token in base64 and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class RankQueue:
    """Positions in one bucket per rank, each a heap with the leftmost position first."""

    def __init__(self, ranks: int):
        self.shift = (ranks.bit_length() + 1) // 2
        self.mask = (1 << self.shift) - 1
        self.top = 0  # bit w: word w has a bit set
        self.words = [0] * ((ranks >> self.shift) + 1)  # bit r of word w: that rank has a bucket
        self.buckets: dict[int, list[int]] = {}

    def open(self, rank: int, positions: list[int]) -> None:
        """Gives a rank without a bucket one that holds `positions`, in ascending order."""
        self.buckets[rank] = positions
        word = rank >> self.shift
        self.words[word] |= 1 << (rank & self.mask)
        self.top |= 1 << word

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.open(rank, [position])
        else:
            heappush(bucket, position)

    def least(self) -> tuple[int, list[int]]:
        """The least rank in use and its bucket; buckets found empty are given up. No rank is -1."""
        while self.top:
            word = (self.top & -self.top).bit_length() - 1
            bits = self.words[word]
            lowest = bits & -bits
            rank = (word << self.shift) + lowest.bit_length() - 1
            if self.buckets[rank]:
                return rank, self.buckets[rank]
            del self.buckets[rank]
            self.words[word] = bits ^ lowest
            if bits == lowest:
                self.top ^= 1 << word
        return -1, []


class Merger:
    """Merges the bytes of pieces into tokens: the pair of least rank first, the leftmost on ties."""

    def __init__(self, table: dict[bytes, int]):
        self.table = table
        self.ranks = max(table.values())
        self.singles = np.array([table[bytes([b])] for b in range(256)])
        self.pairs = np.full(1 << 16, -1)
        for token, rank in table.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's tokens as 32-bit numbers. A piece must not be empty.

        A token is known by its first byte's position; `after` and `before` link the positions that
        still start one. An entry of the queue is stale when its position has another rank by now.
        """
        data, table, queue = b"".join(pieces), self.table, RankQueue(self.ranks)
        codes, end = np.frombuffer(data, np.uint8).astype(np.int64), len(data)
        starts = np.cumsum([0, *map(len, pieces)])
        border = np.zeros(end + 1, np.uint8)  # no pair reaches over the start of a piece
        border[starts] = 1
        ranks = np.append(self.pairs[codes[:-1] << 8 | codes[1:]], -1)
        ranks[border[1:] == 1] = -1
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0):]
        used, first_use = np.unique(ranks[order], return_index=True)
        for rank, positions in zip(used.tolist(), np.split(order, first_use[1:])):
            queue.open(rank, positions.tolist())

        border, after, before = border.tobytes(), array("q", range(1, end + 1)), array("q", range(-1, end))
        waiting, tokens = array("q", ranks.tobytes()), array("q", self.singles[codes].tobytes())
        find, push, unseen = table.get, queue.push, set(queue.buckets)
        while True:
            rank, bucket = queue.least()
            if rank < 0:
                break
            if rank in unseen:  # drops at once what lower ranks have made stale
                unseen.remove(rank)
                bucket[:] = [first for first in bucket if waiting[first] == rank]
            lowest = rank
            while bucket and lowest >= rank:  # a new pair may come before the rest of the bucket
                first = heappop(bucket)
                if waiting[first] != rank:
                    continue
                second = after[first]
                third = after[first] = after[second]
                tokens[first], tokens[second] = rank, -1
                waiting[first] = waiting[second] = -1
                before[third] = first
                if not border[third]:
                    lowest = find(data[first:after[third]], -1)
                    if lowest >= 0:
                        waiting[first] = lowest
                        push(lowest, first)
                    else:
                        lowest = rank
                if not border[first]:
                    left = before[first]
                    joint = waiting[left] = find(data[left:third], -1)
                    if joint >= 0:
                        push(joint, left)
                        lowest = min(lowest, joint)
        found = np.frombuffer(tokens, np.int64)
        ends = (4 * np.cumsum(np.append(0, found >= 0))[starts]).tolist()
        ids = found[found >= 0].astype(np.int32).tobytes()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


class TextEncoder:
    """Turns texts into token ids; every single byte must be in `table`."""

    def __init__(self, table: dict[bytes, int], split: str = SPLIT):
        import regex
        self.pattern, self.table, self.merger = regex.compile(split), table, Merger(table)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def learn(self, pieces: set[str]) -> None:
        """Makes `known` hold the tokens of all these pieces, if need be in place of others."""
        if self.held > _KNOWN_BYTES:
            self.known, self.held = {}, 0
        fresh = [(piece, piece.encode()) for piece in pieces.difference(self.known)]
        parts = [(piece, data) for piece, data in fresh if data not in self.table]
        self.known.update((piece, self.table[data].to_bytes(4, "little")) for piece, data in fresh if data in self.table)
        if parts:
            self.known.update(zip((piece for piece, _ in parts), self.merger.merge([data for _, data in parts])))
        self.held += sum(len(data) + _ENTRY_BYTES for _, data in fresh)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text. The texts' pieces are in memory together, those of a long text in parts."""
        long = [len(text) > _LONG_TEXT for text in texts]
        pieces = [[] if apart else self.pattern.findall(text) for text, apart in zip(texts, long)]
        self.learn(set().union(*pieces))
        ids = [b"".join(map(self.known.__getitem__, own)) for own in pieces]
        for at in (at for at, apart in enumerate(long) if apart):
            found, parts = (match[0] for match in self.pattern.finditer(texts[at])), []
            while part := list(islice(found, _PART_PIECES)):
                self.learn(set(part))
                parts.append(b"".join(map(self.known.__getitem__, part)))
            ids[at] = b"".join(parts)
        return [np.frombuffer(own, "<i4") for own in ids]


def encode_text(text: str | Column, ranks: bytes, split: str = SPLIT) -> Column:
    """Token ids of a text column, as an array of ints.

    `ranks` is a rank file's content. Strings of special tokens are ordinary text. A null or
    empty text has no tokens: the array is empty, not null.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(vocabulary(ranks), split)
        for batch in texts:
            ids, block, size = [], [], 0
            for text in batch:
                block.append(text.as_py() or "")
                size += len(block[-1])
                if size > _BLOCK_TEXT:
                    ids += encoder.encode(block)
                    block, size = [], 0
            ids += encoder.encode(block)
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()),
                pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return encoded(text)


def decode_tokens(ids: str | Column, ranks: bytes) -> Column:
    """The bytes that an array of token ids stands for.

    The ids of a text give its UTF-8 bytes; a part of them may end inside a character. The
    result is null where the array is null, holds a null, or holds an id that is no rank.
    """
    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = vocabulary(ranks)
        tokens = np.full(max(table.values()) + 1, None, object)
        for token, rank in table.items():
            tokens[rank] = token
        tokens = pa.array(tokens, pa.binary())
        for batch in batches:
            known = pc.and_(pc.greater_equal(batch.values, 0), pc.less(batch.values, len(tokens)))
            parts = tokens.take(pc.if_else(known, batch.values, None))
            lists = pa.ListArray.from_arrays(batch.offsets, parts, mask=batch.is_null() if batch.null_count else None)
            yield pc.binary_join(lists, pa.scalar(b"", pa.binary()))

    return decoded(ids)


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids, and digest of the bytes decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = read_table(spark, tables, "documents").select("doc_id", encode_text("text", ranks).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_tokens("ids", ranks), 256).alias("decoded_sha256"))
