"""Removal of long byte strings that occur more than once in a corpus.

All suffixes are ordered through `length` bytes only, by a radix sort from the most
significant digit, so that equal groups are just the repeated windows. The digits are
chosen so that most suffixes never travel one by one:

1. The first digit of a suffix is the least 40-byte string in its window. Neighbouring
   suffixes share it, so a run of them is one row. Runs whose digit occurs once are done.
2. The next digit is all that a run's windows cover. Runs that agree in it repeat whole.
3. One run of each kind that is left is cut into blocks of up to 16 suffixes, aligned at
   the shared string. A block has two digits: the part common to its windows, and all
   that they cover.
4. Blocks that agree in the first but not the second are sorted by single windows.

After each pass, groups of one leave and groups that are equal throughout are finished.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.word_hashes import mix, powers, utf8_chunks
from quarry.session import ship_package
from quarry.sources.tables import read_table, stored

BLOCK = 16
_ROWS = "id long, first int, stop int, anchor int, core long, hull long"

_random = np.random.default_rng(11)
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_BITS = np.uint64((1 << 28) - 1)
_LENGTH = 0x9FB21C651E98DF25


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which `hashes` takes the hash of any substring."""
    sums = np.zeros(len(data) + 1, np.uint64)
    values = _BYTE_VALUE[data]
    values *= powers(len(data))[0][:len(data)]
    np.cumsum(values, out=sums[1:])
    return sums


def hashes(sums: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """A hash of each substring, from its content and length alone."""
    found = sums[starts + length]
    found -= sums[starts]
    found *= powers(len(sums))[1][starts]
    if isinstance(length, int):
        found += np.uint64(length * _LENGTH % (1 << 64))
    else:
        found += length.astype(np.uint64) * np.uint64(_LENGTH)
    return mix(found)


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int
                ) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their least `gram`-byte string, the leftmost if it repeats.

    Returns first and last start + 1, the string's place, its hash, and the hash of all that
    the run's windows cover. Windows do not cross texts.
    """
    n, width = len(data), length - gram + 1
    none = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    if n < length:
        return none
    sums = prefix_sums(data)
    up = powers(n + 1)
    least = sums[gram:] - sums[:-gram]
    least *= up[1][:n - gram + 1]
    least = mix(least)
    grams = least.copy()
    least &= ~_PLACE_BITS
    least |= np.arange(len(least), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:-(width - span)], least[width - span:])
    valid = np.ones(n - length + 1, bool)
    for start, end in zip(offsets[:-1], offsets[1:]):
        valid[max(end - length + 1, start):end] = False
    at = np.flatnonzero(valid)
    if not len(at):
        return none
    place = (least[:len(valid)][valid] & _PLACE_BITS).astype(np.int64)
    turn = np.flatnonzero(place[1:] != place[:-1]) + 1
    first, last = at[np.concatenate([[0], turn])], at[np.concatenate([turn - 1, [len(at) - 1]])]
    anchor = place[np.concatenate([[0], turn])]
    return first, last + 1, anchor, grams[anchor], hashes(sums, first, last + length - first)


def _rows(ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    first, stop, anchor, core, hull = columns
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), *[pa.array(x.astype(np.int32)) for x in (first, stop, anchor)],
         pa.array(core.view(np.int64)), pa.array(hull.view(np.int64))],
        names=["id", "first", "stop", "anchor", "core", "hull"])


def _run_stage(length: int, gram: int):
    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in utf8_chunks(batch.column(1)):
                first, stop, anchor, core, hull = anchor_runs(data, offsets, length, gram)
                text = np.searchsorted(offsets, first, side="right") - 1
                begin = offsets[text]
                yield _rows(ids[row:end][text], first - begin, stop - begin, anchor - begin, core, hull)

    return stage


def _segments(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Hash sums over all segments of a batch, and per row: where it begins, id, first, stop, anchor."""
    column = batch.column(4).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    numbers = [batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)]
    return prefix_sums(data), offsets[:-1] - offsets[0], *numbers


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers repeated `counts` times, and the position within each repetition."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _block_stage(length: int):
    """Cuts runs into blocks of starts whose distance before the anchor is 0-15, 16-31, ..."""
    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 4096) for i in range(0, whole.num_rows, 4096)):
                sums, begin, ids, first, stop, anchor = _segments(batch)
                nearest = (anchor - stop + 1) // BLOCK
                row, i = _spread((anchor - first) // BLOCK - nearest + 1)
                near = anchor[row] - (nearest[row] + i) * BLOCK  # the block's last start, if the run has it
                start, end = np.maximum(near - BLOCK + 1, first[row]), np.minimum(near + 1, stop[row])
                shift = begin[row] - first[row]
                # What all windows of the full block have in common lies inside each of them.
                core = hashes(sums, near + shift, length - BLOCK + 1)
                core = mix(core + (nearest[row] + i).astype(np.uint64))
                hull = hashes(sums, start + shift, end - start + length - 1)
                yield _rows(ids[row], start, end, anchor[row], core, hull)

    return stage


def _window_stage(length: int):
    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 4096) for i in range(0, whole.num_rows, 4096)):
                sums, begin, ids, first, stop, anchor = _segments(batch)
                row, i = _spread(stop - first)
                window = hashes(sums, begin[row] + i, length)
                yield _rows(ids[row], first[row] + i, first[row] + i + 1, anchor[row], window, window)

    return stage


def _sorted_pass(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that repeat whole, and one run of each kind that shares its first digit with another kind."""
    groups = (rows.groupBy("core").agg(F.count("*").alias("n"), F.min("hull").alias("low"), F.max("hull").alias("high"))
              .where("n > 1").select("core", F.expr("low = high").alias("same")))
    shared = stored(rows.join(groups, "core"), "shared-runs")
    kinds = stored(shared.where("NOT same").groupBy("core", "hull").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "first", "stop", "anchor")).alias("run")), "run-kinds")
    again = shared.where("NOT same").join(kinds.where("n > 1"), ["core", "hull"], "left_semi")
    spans = shared.where("same").select("id", "first", "stop").union(again.select("id", "first", "stop"))
    return spans, kinds.select("run.*")


def repeated_spans(docs: DataFrame, length: int = 200, gram: int = 40) -> DataFrame:
    """(id, first, stop): ranges of starts whose `length`-byte string also starts elsewhere in (id, text)."""
    def segments(runs: DataFrame, sources: DataFrame, keys: list[str]) -> DataFrame:
        """`runs` with the bytes that their windows cover, cut from texts that begin at `from`."""
        size = F.col("stop") - F.col("first") + length - 1
        return runs.join(sources, keys).select("id", "first", "stop", "anchor", F.substring(
            F.col("text"), F.col("first") - F.col("from") + 1, size).alias("segment"))

    whole, left = _sorted_pass(docs.mapInArrow(_run_stage(length, gram), _ROWS))
    texts = docs.select("id", F.col("text").cast("binary").alias("text"), F.lit(0).alias("from"))
    runs = stored(segments(left, texts, ["id"]), "open-runs")
    blocks, left = _sorted_pass(runs.mapInArrow(_block_stage(length), _ROWS))
    sources = runs.select("id", "anchor", F.col("segment").alias("text"), F.col("first").alias("from"))
    cut = segments(left, sources, ["id", "anchor"])
    windows = stored(cut.mapInArrow(_window_stage(length), _ROWS).select("id", "first", "core"), "windows")
    often = windows.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    single = windows.join(often, "core", "left_semi").select("id", "first", (F.col("first") + 1).alias("stop"))
    return whole.union(blocks).union(single)


def _removal_stage(length: int):
    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2)):
                merged: list[list[int]] = []
                if spans.is_valid:
                    fields = spans.values
                    for first, stop in sorted(zip(fields.field(0).to_pylist(), fields.field(1).to_pylist())):
                        if merged and first <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], stop + length - 1)
                        else:
                            merged.append([first, stop + length - 1])
                kept, at = [], 0
                for first, end in merged:
                    kept.append(text[at:first])
                    at = end
                out.append((len(text), merged, b"".join([*kept, text[at:]])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in out], pa.int64()),
                 pa.array([[{"start": a, "end": b} for a, b in x[1]] for x in out],
                          pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array([x[2] for x in out], pa.binary())], names=["id", "n_bytes", "removed", "kept"])

    return stage


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """(id, n_bytes, removed, kept): each text's UTF-8 bytes without repeated strings.

    Every byte covered by a `length`-byte string that also starts anywhere else, in the same
    text or another, is removed; `removed` lists the maximal runs (start, end). The first
    occurrence goes as well, and strings are judged before anything is removed. A null text
    is an empty one; ids are integers and name one text each.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    spans = (repeated_spans(texts, length).groupBy("id")
             .agg(F.collect_list(F.struct("first", "stop")).alias("spans")))
    done = texts.select("id", F.col("text").cast("binary").alias("text")).join(spans, "id", "left").mapInArrow(
        _removal_stage(length), "id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary")
    return done.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur twice are removed."""
    removed = F.aggregate("removed", F.lit(0), lambda n, run: n + run["end"] - run["start"])
    return remove_repeated(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", removed.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
