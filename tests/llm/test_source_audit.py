"""The comparison of sources against a plain version that goes through all terms for every pair."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm.source_audit import TermTree, source_divergence


def expected(rows, least_docs=3, top_terms=200):
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term)
                 for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        uses[lang, source].update(terms)
        holders[lang].update(set(terms))
    found = []
    for lang in {lang for lang, _ in uses}:
        kept = [term for term, n in holders[lang].items() if n >= least_docs]
        own = {source: uses[lang, source] for l, source in uses if l == lang}

        def shares(counts):
            total = sum(counts[term] for term in kept)
            return {term: 1 + 10 ** 9 * (counts[term] + 1) // (total + len(kept)) for term in kept}

        p = {source: shares(counts) for source, counts in own.items()}
        whole = shares(sum(own.values(), Counter()))
        measure = lambda a, b: (a - b) ** 2 // b
        for source in own:
            pairs = [(-sum(measure(p[source][t], p[other][t]) for t in kept), other) for other in own if other != source]
            terms = [(-measure(p[source][t], whole[t]), t) for t in kept if own[source][t] and p[source][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top_terms])):
                found += [(lang, source, part, item, -value, rank) for rank, (value, item) in
                          enumerate(sorted(items, key=lambda x: (x[0], x[1].encode())), 1)]
    return found


@pytest.mark.parametrize("top_terms", [4, 200])
def test_equals_the_plain_comparison(spark, top_terms):
    draw = random.Random(5)
    words = ["the", "The", "a", "É", "é", "漢字", "x1y", "don't", "😀", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(draw.choice(["en", "en", "de", None]), draw.choice(["s1", "s2", "S3", "é", "", None, "hot", "hot", "hot"]),
             " ".join(draw.choices(words, weights=range(len(words), 0, -1), k=draw.randrange(40)))) for _ in range(300)]
    rows += [("fr", "only", "rare words"), ("fr", "other", None), ("it", "alone", "x x x"), ("en", "silent", "12 34")] * 2
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, text string, n int, term string")
    found = [tuple(row) for row in source_divergence(docs, top_terms=top_terms).collect()]
    assert sorted(found) == sorted(expected(rows, top_terms=top_terms))


def test_empty_and_single(spark):
    docs = spark.createDataFrame([("en", "a", "word")], "lang string, source string, text string")
    assert source_divergence(docs).count() == 0 == source_divergence(docs.limit(0)).count()


def test_rows_with_a_common_beginning_share_nodes():
    tree = TermTree()
    for row, terms in (([(1, 5, 1), (2, 6, 1)], 2), ([(1, 5, 1), (2, 6, 1), (4, 9, 1)], 1), ([(1, 5, 1), (3, 6, 1)], 7)):
        tree.insert(row, terms)
    assert len(tree.nodes) == 4 and tree.terms == [10, 3, 1, 7]
