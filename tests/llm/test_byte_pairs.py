"""Byte-pair encoding against the tiktoken library, and back to the texts."""

import os
import random
from heapq import heappop

import pytest
from pyspark.sql import functions as F

from quarry.llm.byte_pairs import RankQueue, TextEncoder, decode_tokens, encode_text, vocabulary
from quarry.llm.packing import SPLIT, read_ranks

ODD_TEXTS = [
    None, "", " ", "\n\n  \t x", "naïve façade 12345 don't DON'T we'll", "日本語のテキスト 😀😀 <|endoftext|>",
    "a" * 3000, " " * 500 + "x", "ab" * 900 + "!?" * 400, "\x00\x1c\x85  end", "é̂" * 50,
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocabulary(ranks), special_tokens={})


def test_queue_gives_the_least_rank_and_then_the_leftmost_position():
    draw, queue, found = random.Random(4), RankQueue(50_000), []
    entries = [(draw.choice([0, 7, 255, 256, 49_999, 50_000, draw.randrange(50_000)]), draw.randrange(99)) for _ in range(2000)]
    for entry in entries:
        queue.push(*entry)
    while (least := queue.least())[0] >= 0:
        found.append((least[0], heappop(least[1])))
    assert found == sorted(entries)


def test_tokens_equal_those_of_the_library(spark, ranks, library):
    draw = random.Random(9)
    texts = ODD_TEXTS + ["".join(draw.choices("aab eE'st\n.,1é漢", k=draw.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    found = (docs.select("*", encode_text("text", ranks).alias("tokens"))
             .select("*", decode_tokens("tokens", ranks).alias("bytes")).collect())
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text) and bytes(row.bytes) == text.encode()
    assert docs.limit(0).select(encode_text("text", ranks)).count() == 0


def test_overlapping_pairs_of_one_rank_merge_from_the_left():
    table = {bytes([b]): b for b in range(256)} | {b"aa": 300, b"aab": 299, b"ba": 301}
    found = [ids.tolist() for ids in TextEncoder(table).encode(["aaaaa", "aaab", "", "aab"])]
    assert found == [[300, 300, 97], [300, 97, 98], [], [299]]


def test_a_new_pair_of_lower_rank_merges_first():
    singles = {bytes([b]): b for b in range(256)}
    table = singles | {b"bc": 300, b"abc": 256, b"abcb": 299}
    assert TextEncoder(table).encode(["abcbc"])[0].tolist() == [299, 99]


def test_a_piece_of_a_million_letters(ranks, library):
    text = "".join(random.Random(1).choices("etaoin", k=1_000_000))
    assert TextEncoder(vocabulary(ranks)).encode([text])[0].tolist() == library.encode_ordinary(text)


def test_a_text_read_in_parts(ranks, library):
    text = "".join(random.Random(2).choices(["word ", "Wörter", " ", "\n", "12"], k=1_200_000))
    assert TextEncoder(vocabulary(ranks)).encode(["x", text, ""])[1].tolist() == library.encode_ordinary(text)


def test_decoding_unknown_ids_gives_null(spark, ranks):
    rows = spark.createDataFrame([([65, None],), ([10 ** 9],), ([-1],), (None,), ([],)], "ids array<int>")
    assert [row[0] for row in rows.select(decode_tokens("ids", ranks)).collect()] == [None, None, None, None, b""]
    assert rows.select(F.col("ids")).count() == 5
