"""Near duplicates and repeated passages against brute force over small made-up texts."""

import hashlib
import itertools
import random
import re
from collections import Counter

from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.repeated_passages import remove_repeated

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Edited copies of two texts, exact copies, short, blank, null and very long texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "One", "one", "Two words", "two  WORDS", "é ü", "a " * 3000]
    for base in ([rng.choice(words) for _ in range(120)], [rng.choice(words) for _ in range(60)]):
        for edits in [0, 0, *range(1, 16)]:
            copy = list(base)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def shingles(text, size):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def test_groups_match_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    for size in (2, 5):
        sets = {i: shingles(t, size) for i, t in rows}
        group = {i: i for i in sets}
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
        found = {r.doc_id: r for r in near_duplicate_groups(docs, shingle_words=size).collect()}
        assert {i: r.component_id for i, r in found.items()} == group
        assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
        assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_groups_of_an_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)}


def test_removal_matches_a_count_of_all_strings(spark):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdef é") for _ in range(260))
    rows = [None, "", "short", "z" * 700, passage, f"left {passage} right", f"{passage[30:]}x{passage[:235]}",
            "".join(rng.choice("abc ") for _ in range(900))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    length, texts = 200, [(t or "").encode() for t in rows]
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for row in remove_repeated(docs, length=length).collect():
        text = texts[row.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        assert row.n_bytes == len(text)
        assert [(s.start, s.end) for s in row.removed] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(
            bytes(b for b, g in zip(text, gone) if not g)).digest()
