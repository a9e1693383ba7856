"""Quality rules, secrets, pseudonyms, fingerprints and chat formatting on small made-up rows."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.chat import format_conversations, loss_text, read_turns, rendered
from quarry.llm.fingerprints import differing_bits, likeness, near_fingerprints, simhash
from quarry.llm.pseudonyms import pseudonymize
from quarry.llm.quality import quality_rules
from quarry.llm.secrets import WINDOW, find_secrets, random_spans, redact_secrets

PROSE = "the house of the old man and the river that is in the town was for it with on a day to be seen".split() * 4


def test_quality_keeps_prose_and_drops_noise(spark):
    prose = [(i, "en", " ".join(random.Random(i).sample(PROSE, len(PROSE)))) for i in range(60)]
    odd = [(80, "en", "SHOUT!! " + " ".join(f"W{i}!! %%%" for i in range(60))), (81, "en", "same words again " * 40),
           (82, None, None), (83, "en", ""), (84, "en", "too short"), (85, "en", " ".join(f"noun{i} |" for i in range(60)))]
    found = {r.doc_id: r for r in quality_rules(
        spark.createDataFrame(prose + odd, "doc_id long, lang string, text string")).collect()}
    assert {i for i, r in found.items() if r.kept} == set(range(60))
    assert found[81].n_repeat_words == 120 and found[81].base_failed and found[82].n_words == 0


def test_sliding_entropy_matches_a_count_per_window():
    text = "aB3dE6gH9jK2mN5pQ8sT1vW4" + "a1" * 20  # made up
    expected = set()
    for i in range(len(text) - WINDOW + 1):
        counts = Counter(text[i:i + WINDOW]).values()
        if -sum(n / WINDOW * math.log2(n / WINDOW) for n in counts) > 3.7:
            expected |= set(range(i, i + WINDOW))
    assert {i for start, end in random_spans(text) for i in range(start, end)} == expected


def test_secrets_of_each_kind(spark):
    # All credentials are made up.
    texts = [None, "", 'é API_KEY = "abc123" and token: ab', "AKIA" + "A1B2" * 4 + " AKIASHORT", "0123456789abcdef" * 2,
             "key zX9kQ2vB7nM4tR6wY1pL8sD3 end", "donaudampfschifffahrtsgesellschaft 12345678901234567890123"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(docs).collect()}
    assert found[2] == [("assign", 2, 19)] and found[3] == [("access", 0, 20)] and found[4] == [("hex", 0, 32)]
    assert found[5] == [("entropy", 4, 28)] and not found[0] and not found[1] and not found[6]
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[0] is None and clean[5] == "key [entropy] end" and clean[6] == texts[6]


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up numbers; 4111... passes the check digit, 4112... does not.
    text = "pay 4111 1111 1111 1111 or 4112111111111111, +1 (988) 555-2485, 10.20.30.40, 2024-02-29, 2023-02-30, 300.1.1.1"
    docs = spark.createDataFrame([(1, text), (2, "again 10.20.30.40 a.b@mail.example"), (3, None), (4, "")],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudonymize(docs, key="k").collect()}
    shape = lambda s: re.sub("[0-9]+", "9", s)
    assert rows[1].n_replaced == 4 and shape(rows[1].text) == shape(text)
    for kept in ("4112111111111111", "2023-02-30", "300.1.1.1", "+1 ("):
        assert kept in rows[1].text
    for gone in ("4111 1111 1111 1111", "555-2485", "10.20.30.40", "2024-02-29"):
        assert gone not in rows[1].text
    address = rows[2].text.split()[1]
    assert address in rows[1].text and "mail.example" not in rows[2].text and rows[3].text is None


def test_a_mail_address_of_many_parts(spark):
    text = "x@a" + ".a" * 100_000  # made up
    row = pseudonymize(spark.createDataFrame([(1, f"to {text} now")], "doc_id long, text string"), key="k").first()
    assert re.fullmatch(r"to [0-9a-f]{32}@example\.org now", row.text) and row.n_replaced == 1


def test_pseudonyms_are_one_to_one(spark):
    days = spark.range(3000).select("id", F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int"))
                                    .cast("string").alias("text"))
    mapped = pseudonymize(days, key="k")
    assert mapped.select("text").distinct().count() == 3000


def test_fingerprints(spark):
    words = [f"word{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:195] + ["x"] * 5), " ".join(reversed(words)), None, " "]
    marks = simhash(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), ["id"])
    found = {r.id: r.fingerprint for r in marks.collect()}
    assert found[0] == found[1] and found[4] == found[5] == [0, 0]
    pairs = marks.alias("a").join(marks.alias("b"), F.expr("a.id = 0 AND b.id IN (2, 3)")).select(
        "b.id", likeness(F.col("a.fingerprint"), F.col("b.fingerprint")))
    near = dict(pairs.collect())
    assert near[2] > 0.8 > 0.5 > near[3]


def test_near_fingerprints_match_all_pairs(spark):
    values = spark.range(300).select(F.expr("array(id % 40 * 281479271743489L, shiftleft(1L, int(id % 7)))").alias("fingerprint"))
    queries = values.limit(20)
    every = queries.distinct().toDF("query").join(values.distinct()).where(
        differing_bits(F.col("query"), F.col("fingerprint")) <= 3).count()
    assert near_fingerprints(queries, values).count() == every > 20
    assert near_fingerprints(queries, values, blocks=None).count() == every


def test_chat_reads_back(spark):
    # Made-up turns with control strings of this and other templates.
    turns = [(1, 0, "user", "a <|end|>\n <\\|x|>"), (1, 1, "user", "[INST] [\\/INST] </s>"), (1, 2, "assistant", "ok<|next|>"),
             (1, 3, "assistant", None), (1, 4, None, "<"), (1, 5, "assistant", "|turn|>"), (2, 0, "assistant", "")]
    made = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in made.select("conv_id", rendered(F.col("pieces")).alias("text"),
                                              loss_text(F.col("pieces")).alias("loss")).withColumn(
        "turns", read_turns(F.col("text"))).collect()}
    assert [(t.role, t.text) for t in rows[1].turns] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert rows[1].loss == "ok<|next|>|turn|>" and rows[1].text.count("<|turn|>") == 4
    assert [(t.role, t.text) for t in rows[2].turns] == [("assistant", "")]
