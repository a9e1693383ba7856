"""Quality rules: repetition, and distance from the usual text of a language.

A document's histograms of character classes and of common words are compared with
those of all documents in its language by Jensen-Shannon distance. Shouting, symbol
noise and bare word lists lie far from any language; prose lies near.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.mixing import source_key
from quarry.sources.tables import read_table, stored

SPACE = r"[\x20\x09-\x0D]"

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "was", "for", "it", "with", "on",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist",
    "de", "la", "le", "et", "les", "en", "un", "du", "une", "que", "est", "pour",
    "el", "los", "las", "y", "por", "con", "se", "del", "para", "una", "su", "al",
)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)` with the value computed once per row, also where lambdas read it."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in the text.

    Windows are sorted by hash, so that equal ones are neighbours; texts without an equal
    pair skip the sort.
    """
    hashes = F.slice(F.transform(words, lambda word, i: F.xxhash64(
        word, F.get(words, i + 1), F.get(words, i + 2))), 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(windows: Column) -> Column:
        in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(in_order, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False)))))
        return F.size(F.array_distinct(F.flatten(F.transform(
            starts, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` without its text but with word, symbol and repetition counts and two histograms.

    `classes` counts white space, capitals, digits, other signs and the remaining
    characters; `common` counts each of COMMON_WORDS and all other words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*[c for c in docs.columns if c != text_col], text.alias("_text"),
                        F.array_remove(F.split(text, f"{SPACE}+"), "").alias("_words"), lines.alias("_lines"))
    counted = split.select(
        *[c for c in docs.columns if c != text_col],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length("_text").cast("long").alias("_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        *[F.regexp_count("_text", F.lit(p)).cast("long").alias(name) for name, p in (
            ("_capitals", r"\p{Lu}"), ("_digits", r"[0-9]"), ("_signs", r"[^\p{L}\p{M}0-9\s]"))],
        F.transform(F.filter("_words", lambda word: word.isin(*COMMON_WORDS)), lambda word: F.array_position(
            F.lit(list(COMMON_WORDS)), word).cast("int")).alias("_common"))
    hits = [F.size(F.filter("_common", lambda position: position == i + 1)).cast("long")
            for i in range(len(COMMON_WORDS))]
    spaces = F.col("_chars") - F.col("word_chars")
    return counted.select(
        "*", F.array(spaces, "_capitals", "_digits", "_signs",
                     F.col("word_chars") - F.col("_capitals") - F.col("_digits") - F.col("_signs")).alias("classes"),
        F.array(*hits, F.col("n_words") - F.size("_common")).alias("common")
    ).drop("_chars", "_capitals", "_digits", "_signs", "_common")


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance from 0 to 1 between two histograms of equal length, null if one is all zero."""
    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return _let(total, lambda t: F.transform(counts, lambda x: F.try_divide(x.cast("double"), t)))

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(shares(p), shares(q), lambda x, y: F.when(
        x.isNotNull() & y.isNotNull(), (part(x, y) + part(y, x)) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def quality_rules(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  least_words: int = 50, divergence: float = 0.1) -> DataFrame:
    """`docs` without its text, with statistics, `base_failed`, both distances and `kept`.

    A document fails the base rule with fewer than `least_words` words, or with more than
    half of its words in repeated three-word windows. Others are kept unless they diverge
    from their language, whose reference adds up all documents of that language that pass
    the base rule. The squared distances count, that of character classes twice, and
    short texts may diverge by 2 / n_words more, as their histograms are coarse. A null
    text has no words and fails; documents without a language are compared with each other.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(text_statistics(docs, text_col).withColumn("base_failed", failed)
                      .withColumn("_key", source_key(F.col(lang_col))), "text-statistics")
    widths = {"classes": 5, "common": len(COMMON_WORDS) + 1}
    sums = (measured.where("NOT base_failed").groupBy("_key")
            .agg(*[F.sum(F.col(h)[i]).alias(f"{h}{i}") for h, n in widths.items() for i in range(n)]))
    references = sums.select("_key", *[F.array(*[f"{h}{i}" for i in range(n)]).alias(f"_usual_{h}")
                                       for h, n in widths.items()])
    near = (F.pow("word_distance", F.lit(2)) + 2 * F.pow("class_distance", F.lit(2))
            <= divergence + F.try_divide(F.lit(2.0), F.col("n_words")))
    return (measured.join(references, "_key", "left")
            .withColumn("class_distance", jensen_shannon(F.col("classes"), F.col("_usual_classes")))
            .withColumn("word_distance", jensen_shannon(F.col("common"), F.col("_usual_common")))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True)))
            .drop("_key", "classes", "common", "_usual_classes", "_usual_common"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "lang", "text")
    return quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance")
