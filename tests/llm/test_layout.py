"""Sharding, mixing and packing on small made-up tables."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import mix_sources, take_mix
from quarry.llm.packing import pack_documents, read_ranks
from quarry.llm.sharding import communication_matrix, shuffle_into_shards


def test_matrix_has_exact_sums_and_the_right_mean():
    blocks = [7, 0, 130, 63]
    drawn = np.array([communication_matrix(blocks, 6, seed) for seed in range(300)])
    assert (drawn.sum(axis=2) == blocks).all() and set(drawn.sum(axis=1).ravel()) == {33, 34}
    assert np.allclose(drawn.mean(axis=0)[2], 130 / 6, atol=1)


def test_shards_are_even_and_gapless(spark):
    docs = spark.range(1003).select(F.when(F.col("id") > 2, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"))
    rows = shuffle_into_shards(docs, shards=7).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(rows) == 1003 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {143, 144} and len(slots) == 7
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def targets(sizes, most=3):
    """Shares by repeated resharing of what is cut off."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    fixed, free, left = {}, dict(weights), sum(sizes.values())
    while free:
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if share[s] >= most * sizes[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]
            del free[s]
    return fixed


def test_mix_meets_targets(spark):
    rows = [(i, source, "w " * (1 + i % 9)) for i, source in enumerate(
        ["a"] * 40 + ["b"] * 900 + ["c"] * 700 + [None] * 300 + [""] * 50)] + [(5000, "d", None), (5001, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes, taken, expected = Counter(), Counter(), {}
    source = {i: s for i, s, _ in rows}
    found = mix_sources(docs).collect()
    for row in found:
        sizes[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.size * row.copies
        expected[source[row.doc_id]] = row.target
    for name, target in targets(sizes).items():
        assert expected[name] == pytest.approx(target) and abs(taken[name] - target) <= 9
    assert max(row.copies for row in found) <= 3
    mix = Counter(r.doc_id for r in take_mix(docs).collect())
    assert mix == Counter({r.doc_id: r.copies for r in found if r.copies})


def test_packing_covers_every_token_once(spark):
    from tokenizers import Tokenizer
    words = "tokens and <|endoftext|> naïve façade 12345 \n\n  "
    texts = [None, "", " ", *[words * (n % 23) for n in range(60)], words * 400]
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), read_ranks(), size=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, sequences = defaultdict(list), defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(ids[piece.doc_id])
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for i, text in enumerate(texts):
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 64 or at & (at - 1) == 0
