"""How far the sources of a corpus differ in their words, and by which words.

Every source of a language gives each term a smoothed share. Comparing all pairs of sources
term by term would touch every term for every pair. Here each pair starts from the value it
would have if neither source used any term; terms that one of the two uses correct it, counted by
distinct share; terms that both use correct it once more. For these last corrections each term is
a row of the sources that use it, in a fixed order, with their shares. Rows with a common beginning share a
path in a tree, and each node meets each of its ancestors once, with the number of terms below it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import ship_package
from quarry.sources.tables import read_table, stored

SHARE_UNIT = 1_000_000_000
#: Bytes of terms (ASCII letters and everything beyond ASCII), A-Z in lower case; all else parts terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_HELD_TERMS, _HELD_NODES, _LONG_TEXT = 300_000, 1 << 20, 1 << 24


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial sums by (lang, source, term): occurrences `n` and documents `docs`, several rows a key.

    `docs` has lang, source and text without nulls. Each group also has rows with a null term and
    zeros, so that groups without terms are known too.
    """
    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        holders: dict[tuple, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in uses.items():
                n, having = [0, *terms.values()], holders[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                     pa.array([None, *terms], pa.binary()), pa.array(n, pa.int64()),
                     pa.array([0, *map(having.__getitem__, terms)], pa.int64())],
                    names=["lang", "source", "term", "n", "docs"])
            uses.clear()
            holders.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                text = text.translate(_TERM_BYTES)
                own = Counter(text.split() if len(text) < _LONG_TEXT else (m[0] for m in re.finditer(rb"[^ ]+", text)))
                terms = uses[lang, source]
                held -= len(terms)
                terms.update(own)
                held += len(terms)
                holders[lang, source].update(own.keys())
                if held > _HELD_TERMS:
                    yield from rows()
                    held = 0
        yield from rows()

    return (docs.select("lang", "source", F.col("text").cast("binary"))
            .mapInArrow(stage, "lang string, source string, term binary, n long, docs long")
            .withColumn("term", F.col("term").cast("string")))


def share(n: Column, total: Column) -> Column:
    """1 + floor(SHARE_UNIT * (n + 1) / total), exact for any long `n`."""
    return F.call_function("div", F.lit(SHARE_UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"),
                           F.greatest(total, F.lit(1)).cast("decimal(20,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q) for two shares."""
    return F.call_function("div", (p - q) * (p - q), q)


class TermTree:
    """A tree of term rows that arrive in order, as columns of nodes: source, share, base share, parent, terms."""

    def __init__(self):
        self.path: list[tuple] = []
        self.places: list[int] = []  # the path's node numbers
        self.nodes: list[tuple] = []
        self.terms: list[int] = []

    def insert(self, row: list[tuple], terms: int) -> None:
        """Adds `terms` terms with the same row of (source, share, base share)."""
        same = 0
        while same < len(row) and same < len(self.path) and row[same] == self.path[same]:
            same += 1
        del self.path[same:], self.places[same:]
        for item in row[same:]:
            self.nodes.append((*item, self.places[-1] if self.places else -1))
            self.terms.append(0)
            self.path.append(item)
            self.places.append(len(self.nodes) - 1)
        for place in self.places:
            self.terms[place] += terms

    def corrections(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(source, other source, sum) over all pairs of a node and an ancestor, in both directions."""
        if not self.nodes:
            return
        source, p, base, parent = np.array(self.nodes, np.int64).T
        terms, node = np.array(self.terms, np.int64), np.arange(len(source))
        width, sums = int(source.max()) + 1, defaultdict(int)
        above = parent
        while True:
            node, above = node[above >= 0], above[above >= 0]
            if not len(node):
                break
            for a, b in ((node, above), (above, node)):
                change = terms[node] * sum(sign * ((x - y) ** 2 // y) for sign, x, y in (
                    (1, p[a], p[b]), (-1, p[a], base[b]), (-1, base[a], p[b]), (1, base[a], base[b])))
                keys, at = np.unique(source[a] * width + source[b], return_inverse=True)
                total = np.zeros(len(keys), np.int64)
                np.add.at(total, at, change)
                for key, value in zip(keys.tolist(), total.tolist()):
                    sums[key] += value
            above = parent[above]
        keys = np.array(list(sums), np.int64)
        yield keys // width, keys % width, list(sums.values())


def shared_terms(rows: DataFrame) -> DataFrame:
    """Corrections (lang, place, other_place, value) for terms that both sources use, in partial sums.

    `rows` has lang, uses (array of place, p, base in ascending order of place) and terms, the
    number of terms with these uses. Sorted rows meet the tree one after another, so common beginnings adjoin.
    """
    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, current = TermTree(), None

        def done() -> Iterator[pa.RecordBatch]:
            for place, other, value in tree.corrections():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([current] * len(value), pa.string()), pa.array(place), pa.array(other),
                     pa.array([str(v) for v in value], pa.string())], names=["lang", "place", "other_place", "value"])

        for batch in batches:
            for lang, uses, terms in zip(*(column.to_pylist() for column in batch.columns)):
                if lang != current or len(tree.nodes) > _HELD_NODES:
                    yield from done()
                    tree, current = TermTree(), lang
                tree.insert([(use["place"], use["p"], use["base"]) for use in uses], terms)
        yield from done()

    return (rows.select("lang", "uses", "terms").orderBy("lang", "uses")
            .mapInArrow(stage, "lang string, place long, other_place long, value string")
            .withColumn("value", F.col("value").cast("decimal(38,0)")))


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) that compare each source of a language.

    Terms are runs of ASCII letters and characters beyond ASCII, with only A-Z in lower case. A language
    keeps the terms in at least `least_docs` of its documents. A source with N uses of the V kept terms
    gives a term that it uses n times the share 1 + floor(10^9 * (n + 1) / (N + V)), and so does the language.

    - part `pair`: `item` is another source of the language, `value` the sum of floor((p - q)^2 / q)
      over all kept terms, with this source's shares p and the other's q; 0 if no term is kept.
    - part `term`: `item` is a term that the source uses and gives a greater share than the language does,
      `value` the same measure against the language. Only the first `top_terms` are returned.

    Ranks count from 1 by falling value, then by item. A null text, language or source is an empty
    string. All numbers are exact. Other columns of `docs` are ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    kept = stored(
        term_counts(texts).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"),
                                     F.collect_list(F.struct("source", "n")).alias("uses"))
        .where((F.col("docs") >= least_docs) | F.col("term").isNull()).drop("docs"), "kept-terms")
    uses = kept.select("lang", "term", "lang_n", F.inline("uses"))

    totals = kept.groupBy("lang").agg(F.count("term").alias("kept"), F.sum("lang_n").alias("lang_uses"))
    order = Window.partitionBy("lang").orderBy(F.desc("terms"), "source")
    groups = stored(
        uses.groupBy("lang", "source").agg(F.sum("n").alias("uses"), F.count("term").alias("terms")).join(totals, "lang")
        .select("lang", "source", "kept", (F.col("uses") + F.col("kept")).alias("total"),
                (F.col("lang_uses") + F.col("kept")).alias("lang_total"), F.row_number().over(order).alias("place"))
        .withColumn("base", share(F.lit(0), F.col("total"))), "term-groups")
    shares = stored(
        uses.where("term IS NOT NULL").join(groups, ["lang", "source"])
        .select("lang", "source", "term", "place", "base", share(F.col("n"), F.col("total")).alias("p"),
                share(F.col("lang_n"), F.col("lang_total")).alias("q")), "term-shares")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                          distance(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))

    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other_place"),
                          F.col("base").alias("other_base"))
    pairs = groups.join(other, "lang").where("place <> other_place")
    exact = lambda value: value.cast("decimal(38,0)").alias("value")
    p, base, other_base = F.col("p"), F.col("base"), F.col("other_base")
    neither = pairs.select("lang", "place", "other_place", exact(F.col("kept") * distance(base, other_base)))
    own = shares.groupBy("lang", "place", "p").agg(F.count("*").alias("terms")).join(
        pairs.select("lang", "place", "base", "other_place", "other_base"), ["lang", "place"])
    one = own.select("lang", F.inline(F.array(
        F.struct("place", "other_place", exact(
            F.col("terms") * (distance(p, other_base) - distance(base, other_base)))),
        F.struct(F.col("other_place").alias("place"), F.col("place").alias("other_place"), exact(
            F.col("terms") * (distance(other_base, p) - distance(other_base, base)))))))
    both = shared_terms(shares.groupBy("lang", "term")
                        .agg(F.array_sort(F.collect_list(F.struct("place", "p", "base"))).alias("uses"))
                        .where(F.size("uses") > 1).groupBy("lang", "uses").agg(F.count("*").alias("terms")))
    values = (neither.unionByName(one).unionByName(both).groupBy("lang", "place", "other_place")
              .agg(F.sum("value").cast("long").alias("value")))
    compared = (pairs.select("lang", "source", "item", "place", "other_place")
                .join(values, ["lang", "place", "other_place"])
                .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
                .withColumn("rank", F.row_number().over(ranked)))
    return compared.unionByName(terms)


def document_source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The comparison over all documents."""
    return source_divergence(read_table(spark, tables, "documents"))
