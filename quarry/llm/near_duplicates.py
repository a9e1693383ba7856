"""Near-duplicate documents: MinHash signatures, banding, verified links, components.

1. One pass over the texts takes many universal hash minima of each document's word
   shingles. Runs of minima form band keys; one bit of every minimum is kept as a
   sketch for a quick check of a candidate pair.
2. Documents with the same shingle set are one class from here on, so exact copies
   cost one row each, however many there are.
3. In every bucket of equal band keys, all members are first compared with a few central
   ones only: those that share the most band keys with others, as the source of many
   edited copies does. Sketches drop unlikely pairs; the full shingle sets decide.
   Connected components join what is linked.
4. Members of a bucket that are still in different components are compared by what sets
   them apart from the bucket's largest component. Two texts outside the threshold of its
   hub can only be similar enough if they share some of these differences, so they meet in
   the rarest ones. A bucket of thousands of near copies never yields all its pairs, and no
   pair that could join two components is left undecided.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.set_differences import crossing_pairs
from quarry.llm.word_hashes import mix, shingle_hashes, utf8_chunks, word_hashes
from quarry.session import ship_package
from quarry.sources.tables import read_table, stored

_STEP = np.uint64(0xA0761D6478BD642F)


def _document_sets(column: pa.Array, size: int) -> Iterator[tuple]:
    """Per chunk of texts: end row, shingle hashes, where each text's begin, sorted distinct sets."""
    for row, end, data, offsets in utf8_chunks(column):
        shingles, first = shingle_hashes(*word_hashes(data, offsets), size)
        yield end - row, shingles, first, [np.unique(shingles[a:b]) for a, b in zip(first, first[1:])]


def _minima(shingles: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """`count` hash minima (rows) of each non-empty shingle range (columns)."""
    random = np.random.default_rng(count)
    factors = random.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, count, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    hashed, minima = np.empty_like(short), np.empty((count, len(first)), np.uint32)
    for i in range(count):
        np.multiply(short, factors[i], out=hashed)
        hashed += shifts[i]
        np.minimum.reduceat(hashed, first, out=minima[i])
    return minima


def _signatures(size: int, bands: int, rows: int):
    """Arrow stage: (id, text) to (id, n_shingles, digest, bands, sketch)."""
    words = -(-bands * rows // 64)
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("bands", pa.list_(pa.int64())),
                        *[(f"sketch{i}", pa.int64()) for i in range(words)]])

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for n, shingles, first, sets in _document_sets(batch.column(1), size):
                ids = batch.column(0).slice(done, n)
                done += n
                filled = np.flatnonzero(np.diff(first))
                keys = np.zeros((n, bands), np.uint64)
                bits = np.zeros((n, 64 * words), bool)
                if len(filled):
                    minima = _minima(shingles, first[filled], bands * rows)
                    for band in range(bands):
                        key = np.full(len(filled), band + 1, np.uint64)
                        for minimum in minima[band * rows:(band + 1) * rows]:
                            key = mix(key * _STEP + minimum)
                        keys[filled, band] = key
                    bits[filled, :bands * rows] = ((minima >> np.uint32(7)) & np.uint32(1)).T
                sketch = np.packbits(bits, axis=1).view(np.int64)
                yield pa.record_batch([
                    ids, pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                              for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, n * bands + 1, bands, dtype=np.int32),
                                             keys.view(np.int64).ravel()),
                    *[pa.array(sketch[:, i]) for i in range(words)]], schema=schema)

    columns = "".join(f", sketch{i} long" for i in range(words))
    return stage, f"id long, n_shingles long, digest binary, bands array<long>{columns}"


def _shingle_sets(size: int):
    """Arrow stage: (id, text) to (id, shingles), the distinct shingle hashes."""
    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for n, _, _, sets in _document_sets(batch.column(1), size):
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, n), pa.ListArray.from_arrays(ends, values)],
                    names=["id", "shingles"])
                done += n

    return stage, "id long, shingles array<long>"


def sketch_tolerance(bits: int, similarity: float, loss: float = 1e-8) -> int:
    """The most differing sketch bits that a pair of this similarity has, but for a chance of `loss`.

    Two minima differ with chance 1 - similarity, and then their bits do half the time.
    """
    p, tail = (1 - similarity) / 2, 1.0
    for k in range(bits + 1):
        tail -= math.comb(bits, k) * p ** k * (1 - p) ** (bits - k)
        if tail < loss:
            return k
    return bits


def _linked(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int,
            bits: int) -> DataFrame:
    """Those of the pairs (a, b) whose sketches are close and whose full sets are similar enough."""
    sketches = [c for c in signatures.columns if c.startswith("sketch")]

    def side(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
        return df.select(F.col("id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    differing: Column = sum((F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in sketches),
                            F.lit(0))
    likely = (pairs.join(side(signatures, "a", sketches), "a").join(side(signatures, "b", sketches), "b")
              .where(differing <= sketch_tolerance(bits, percent / 100)).select("a", "b"))
    both = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return (likely.join(side(sets, "a", ["shingles"]), "a").join(side(sets, "b", ["shingles"]), "b")
            .where(100 * both >= percent * (F.size("a_shingles") + F.size("b_shingles") - both))
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, similarity_percent: int = 80,
                          bands: int = 40, rows: int = 6, leaders: int = 4) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of `docs`.

    Two documents are linked when the Jaccard similarity of their sets of
    `shingle_words`-word shingles reaches `similarity_percent`; words are compared
    with A-Z in lower case. `component_id` is the least id reachable over links, and
    `kept` marks the document that bears it. A pair at 80 % similarity shares no band
    with a chance of 5e-6 at the default `bands` and `rows`. `leaders` members of a bucket
    are compared with all others at first; the number changes the work, not the result.

    A shorter text has its whole word sequence as one shingle. A null, empty or blank
    text has no shingles and is linked with nothing. Ids are integers and name one
    document each: rows that repeat an id with the same text share a result. A row
    with a null id is linked with nothing, has a null component and is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    stage, schema = _signatures(shingle_words, bands, rows)
    documents = stored(texts.mapInArrow(stage, schema), "signatures")

    classes = (documents.where("digest IS NOT NULL AND id IS NOT NULL")
               .groupBy("digest").agg(F.min("id").alias("id")))
    sketches = [c for c in documents.columns if c.startswith("sketch")]
    members = documents.join(classes, ["digest", "id"], "left_semi").dropDuplicates(["id"])
    entries = members.select("id", F.explode("bands").alias("bucket"))
    several = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(entries.join(several, "bucket"), "buckets")

    candidates = shared.select("id").distinct()
    stage, schema = _shingle_sets(shingle_words)
    sets = stored(texts.join(candidates, "id", "left_semi").mapInArrow(stage, schema)
                  .dropDuplicates(["id"]), "shingle-sets")
    signatures = documents.select("id", *sketches).join(candidates, "id", "left_semi").dropDuplicates(["id"])

    def verified(pairs: DataFrame) -> DataFrame:
        return _linked(pairs, signatures, sets, similarity_percent, bands * rows)

    central = shared.groupBy("id").agg(F.sum("n").alias("weight"))
    varied = [F.col("weight") * (10 + F.pmod(F.xxhash64(F.lit(i), "id"), F.lit(1000)) / 1000) for i in range(leaders)]
    chosen = (shared.join(central, "id").groupBy("bucket")
              .agg(F.array(*[F.max_by("id", weight) for weight in varied]).alias("chosen")))
    compared = (shared.join(chosen, "bucket").select("id", F.explode(F.array_distinct("chosen")).alias("leader"))
                .where("id != leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")))
    stars = connected_components(verified(compared.distinct()))
    placed = (shared.select("bucket", "id").join(stars.withColumnRenamed("node", "id"), "id", "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                           F.count("*").alias("components"))
               .where("components > 1").select("bucket", "largest"))
    groups = (placed.join(largest, "bucket").select(F.col("largest").alias("hub"), "id", "component").distinct())
    crossing = stored(crossing_pairs(groups, sets, similarity_percent), "crossing-pairs")
    found = connected_components(stars.union(verified(crossing)))

    groups = (classes.join(found.withColumnRenamed("node", "id"), "id", "left")
              .select("digest", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (documents.select("id", "n_shingles", "digest").join(groups, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near duplicates among all documents, on sets of two-word shingles."""
    return near_duplicate_groups(read_table(spark, tables, "documents"), shingle_words=2)
