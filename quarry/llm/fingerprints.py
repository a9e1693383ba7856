"""SimHash fingerprints of texts, and the search for near ones by permuted block tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
_TWO_LANES = 0x0000000100000001
#: Of 128 bits. Texts that share 80 % or more of their five-word runs rarely differ in more.
NEAR_COPY_BITS = 20


def _terms(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words; of the single word if there is only one."""
    words = F.transform(F.array_remove(F.split(text, SPACE), ""), lambda word: F.xxhash64(word))
    return F.transform(F.array(words), lambda w: F.when(F.size(w) < 2, w).otherwise(
        F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.xxhash64(a, b))))[0]


def simhash(docs: DataFrame, keys: Sequence[str], text_col: str = "text", words: int = 2) -> DataFrame:
    """(keys..., fingerprint) with 64 * `words` bits as an array of longs.

    Every occurrence of a term votes on each bit with the bit of the term's hash; a bit is
    set if more than half of the votes are. So a term weighs as much as it is frequent.
    Votes are summed in two 32-bit lanes of a long, inside each task first. Equal texts
    have equal fingerprints; a null or blank text has all bits clear. Rows that agree in
    all `keys` vote together, so the keys should name one text each.
    """
    term = F.explode_outer(_terms(F.coalesce(F.col(text_col), F.lit("")))).alias("_h0")
    terms = docs.select(*keys, term)
    for i in range(1, words):
        terms = terms.withColumn(f"_h{i}", F.xxhash64(f"_h{i - 1}"))
    lanes = [F.expr(f"sum(shiftrightunsigned(_h{w}, {bit}) & {_TWO_LANES}L) AS _v{w}_{bit}")
             for w in range(words) for bit in range(32)]
    votes = terms.groupBy(*keys).agg(F.count("_h0").alias("_n"), *lanes)

    def bits(w: int) -> Column:
        ayes = [f"shiftrightunsigned(_v{w}_{bit}, 32)" for bit in reversed(range(32))]
        ayes += [f"_v{w}_{bit} & {0xFFFFFFFF}L" for bit in reversed(range(32))]
        return F.expr(f"if(_n = 0, 0L, aggregate(array({', '.join(ayes)}), 0L,"
                      " (value, ayes) -> shiftleft(value, 1) | cast(2 * ayes > _n AS long)))")

    return votes.select(*keys, F.array(*[bits(w) for w in range(words)]).alias("fingerprint"))


def differing_bits(a: Column, b: Column, words: int = 2) -> Column:
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, words)), F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column, words: int = 2) -> Column:
    """Estimated cosine of the two texts' term counts, from 0 to 1.

    Two bits differ with a chance of angle / pi.
    """
    return F.greatest(F.cos(differing_bits(a, b, words) * F.lit(3.141592653589793 / (64 * words))), F.lit(0.0))


def as_hex(fingerprint: Column, words: int = 2) -> Column:
    return F.concat(*[F.lower(F.lpad(F.hex(fingerprint[i]), 16, "0")) for i in range(words)])


def _compared(queries: DataFrame, fingerprints: DataFrame, radius: int, words: int) -> DataFrame:
    def flat(df: DataFrame, name: str) -> DataFrame:
        value = F.col(name)
        return df.select(F.col("fingerprint").alias(name)).distinct().select(
            name, *[value[i].alias(f"_{name}{i}") for i in range(words)])

    distance = sum((F.bit_count(F.col(f"_query{i}").bitwiseXOR(F.col(f"_fingerprint{i}"))) for i in range(1, words)),
                   F.bit_count(F.col("_query0").bitwiseXOR(F.col("_fingerprint0"))))
    # Fingerprints are few bytes but much work: by size alone they would all go to one task.
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (flat(fingerprints, "fingerprint").repartition(parts)
            .join(F.broadcast(flat(queries, "query")), distance <= radius)
            .select("query", "fingerprint", distance.alias("distance")))


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3,
                      blocks: int | None = 4, words: int = 2) -> DataFrame:
    """(query, fingerprint, distance) for all `fingerprints` within `radius` bits of a query.

    Both tables have a `fingerprint` column; each distinct value counts once. The bits are
    cut into equal blocks. Values that differ in at most `radius` bits agree in some
    `blocks - radius` blocks whole, so there is a table for every such choice, keyed by the
    chosen blocks, and no near pair is missed. More blocks than radius + 1 give longer keys,
    and so fewer pairs to test.

    A wide radius such as NEAR_COPY_BITS leaves no block long enough to sort out pairs.
    With `blocks` None every query is compared with every fingerprint instead, at a few
    machine instructions a pair; the distinct queries are sent to all tasks.
    """
    if blocks is None:
        return _compared(queries, fingerprints, radius, words)
    width = 64 * words // blocks

    def tables(df: DataFrame, name: str) -> DataFrame:
        value = F.col(name)
        parts = [F.shiftrightunsigned(value[at * width // 64], at * width % 64).bitwiseAND(F.lit((1 << width) - 1))
                 for at in range(blocks)]
        keys = [F.xxhash64(F.lit(i), *[parts[at] for at in chosen])
                for i, chosen in enumerate(combinations(range(blocks), blocks - radius))]
        return df.select(F.col("fingerprint").alias(name)).distinct().select(name, F.explode(F.array(*keys)).alias("key"))

    distance = differing_bits(F.col("query"), F.col("fingerprint"), words)
    return (tables(queries, "query").join(tables(fingerprints, "fingerprint"), "key")
            .withColumn("distance", distance).where(F.col("distance") <= radius)
            .select("query", "fingerprint", "distance").distinct())
