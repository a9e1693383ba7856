"""Fill-in-the-middle training texts, and the way back to the plain ones.

A text is cut twice at random between words or other characters. The middle part moves to the
end behind markers, so that a left-to-right model learns to fill gaps. All texts of a
block are cut and moved at once: the bytes lie end to end, every part notes at its first byte by
how far its shift differs from that of the part before, and a running sum then gives each byte its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARK = len(PREFIX)
BLOCK_BYTES = 1 << 22

#: Parts in the order of the output, as (marker, part), for part 0 prefix, 1 middle, 2 suffix.
LAYOUTS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}


def blocks(batches: Iterator[pa.RecordBatch], column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that `column` (binary) holds at most `size` bytes, or one row."""
    for batch in batches:
        ends = np.cumsum([0] + [len(value) for value in batch.column(column).to_numpy(zero_copy_only=False)])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def joined(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and where each one starts, with the end as the last entry."""
    parts = values.to_pylist()
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0] + [len(part) for part in parts])


def parted(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The opposite of `joined`."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1,
                                 [None, pa.py_buffer(starts.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def displacements(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The shift of every byte, given where parts start (in ascending order) and how far each moves."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))  # empty parts share a start, and add up
    return np.cumsum(change[:-1])


def unit_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where units start: runs of ASCII letters, and all other characters one by one."""
    lower = data | 32
    letter = (lower >= 97) & (lower <= 122)
    first = (data & 0xC0) != 0x80  # not the later bytes of a character
    first[1:] &= ~(letter[1:] & letter[:-1])
    first[starts[:-1][starts[:-1] < len(data)]] = True
    return np.flatnonzero(first)


def rearranged(texts: pa.Array, forms: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of units per text, code points of (prefix, middle) per text, and the outputs.

    `draws` has two numbers per text; each, modulo the number of units plus one, is a cut.
    """
    data, starts = joined(texts)
    units = unit_starts(data, starts)
    base = np.searchsorted(units, starts)
    n = np.diff(base)
    cuts = np.sort(draws % (n + 1)[:, None], axis=1)
    places = np.append(units, len(data))[base[:-1, None] + cuts]
    places[cuts == n[:, None]] = np.repeat(starts[1:, None], 2, axis=1)[cuts == n[:, None]]
    bounds = np.column_stack([starts[:-1], places, starts[1:]])
    lengths = np.diff(bounds, axis=1)

    moved = forms != "plain"
    out_starts = np.cumsum(np.append(0, np.diff(starts) + 3 * _MARK * moved))
    shifts = np.repeat((out_starts - starts)[:-1, None], 3, axis=1)
    out = np.empty(out_starts[-1], np.uint8)
    for form, layout in LAYOUTS.items():
        rows = np.flatnonzero(forms == form)
        place = out_starts[rows]
        for marker, part in layout:
            out[place[:, None] + np.arange(_MARK)] = np.frombuffer(marker, np.uint8)
            shifts[rows, part] = place + _MARK - bounds[rows, part]
            place = place + _MARK + lengths[rows, part]
    out[np.arange(len(data)) + displacements(bounds[:, :3].ravel(), shifts.ravel(), len(data))] = data

    characters = np.cumsum(np.append(0, (data & 0xC0) != 0x80))
    return n, np.diff(characters[bounds[:, :3]], axis=1), parted(out, out_starts)


def put_back(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that `rearranged` made these outputs from, found by the outputs' own markers."""
    data, starts = joined(outputs)
    moved = forms != "plain"
    sizes = np.diff(starts) - 3 * _MARK * moved
    text_starts = np.cumsum(np.append(0, sizes))
    part_starts = np.repeat(text_starts[:-1, None], 3, axis=1)
    shifts = np.repeat((starts - text_starts)[:-1, None], 3, axis=1)
    mark = np.flatnonzero((data[:-2] == 60) & (data[2:] == 62) & np.isin(data[1:-1], list(b"PSM")))
    owner = np.searchsorted(starts, mark, "right") - 1
    mark = mark[moved[owner] & (mark + _MARK <= starts[owner + 1])].reshape(-1, 3)  # moved texts held none before
    for form, layout in LAYOUTS.items():
        rows = np.flatnonzero(forms == form)
        own = mark[np.searchsorted(np.flatnonzero(moved), rows)]
        ends = np.column_stack([own[:, 1:], starts[rows + 1]])
        lengths = np.zeros((len(rows), 3), np.int64)
        for place, (_, part) in enumerate(layout):
            lengths[:, part] = ends[:, place] - own[:, place] - _MARK
        part_starts[rows, 1:] += np.cumsum(lengths, axis=1)[:, :2]
        for place, (_, part) in enumerate(layout):
            shifts[rows, part] = own[:, place] + _MARK - part_starts[rows, part]
    size = int(text_starts[-1])
    return parted(data[np.arange(size) + displacements(part_starts.ravel(), shifts.ravel(), size)], text_starts)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row: id, n (units), form, prefix_chars, middle_chars and output.

    `form` is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or `plain`. Texts stay
    plain if they are empty or null, if they hold one of the markers, and in `plain_percent` of all
    other cases; the two numbers of characters are then null. Everything random follows from
    the seed and the id, so rows that repeat an id are cut by the same numbers. A null id counts as ''.
    Other columns are left out. A task holds `block_bytes` of texts at a time, or one longer text.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring("_digest", at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    form = (F.when((text == "") | text.rlike("<[PSM]>") | (drawn[2] % 100 >= 100 - plain_percent), "plain")
            .when(drawn[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = docs.select(F.col(id_col).alias("_id"), text_col, digest.alias("_digest")).select(
        "_id", text.cast("binary").alias("_text"), form.alias("_form"), drawn[0].alias("_a"), drawn[1].alias("_b"))

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1, block_bytes):
            forms = block.column(2).to_numpy(zero_copy_only=False)
            draws = np.column_stack([block.column(at).to_numpy() for at in (3, 4)])
            n, characters, outputs = rearranged(block.column(1), forms, draws)
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(n), block.column(2),
                 *(pa.array(part, mask=forms == "plain") for part in characters.T), outputs.cast(pa.string())],
                names=["_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(stage, f"_id {kind}, n long, form string, prefix_chars long, middle_chars long, "
                                  "output string").withColumnRenamed("_id", id_col)


def restore_text(output: str, form: str, block_bytes: int = BLOCK_BYTES) -> Column:
    """The text that `fill_in_middle` made `output` from, given its form. A null output gives ''."""
    @F.arrow_udf("string")
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([outputs.fill_null("").cast(pa.binary()), forms], names=["output", "form"])
        texts = [put_back(block.column(0), block.column(1).to_numpy(zero_copy_only=False))
                 for block in blocks([batch], 0, block_bytes)]
        return pa.concat_arrays([pa.array([], pa.binary()), *texts]).cast(pa.string())

    return restored(output, form)


def gapped_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Form and parts of every document, with digests of the output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, tables, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore_text("output", "form"), 256).alias("restored_sha256"))
