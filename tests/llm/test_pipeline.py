"""All stages of the corpus pipeline over small made-up documents."""

import random

import pytest

from corpus_pipeline import STAGES
from quarry.sources.tables import stored

PROSE = "the house of the old man and the river that is in the town was for it with on a day to be seen".split() * 4
COLUMNS = "doc_id long, source string, lang string, text string, n_chars int, kept string, id string, size string"


def prose(seed):
    return " ".join(random.Random(seed).sample(PROSE, len(PROSE)))


def after_each_stage(spark, docs):
    results = []
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        results.append(docs)
    return results


@pytest.fixture(scope="module")
def stages(spark):
    texts = {i: prose(i) for i in range(40)}
    texts[5] += ' password = "abc123xyz"'  # made up
    texts |= {100: texts[0], 101: texts[1] + " again", 102: "too short", 103: None, 104: "", 105: "same words again " * 40}
    rows = [(i, ("a", "b", None)[i % 3], "en", text, len(text or ""), None, "x", "y") for i, text in texts.items()]
    rows.append((None, None, None, prose(200), None, None, None, None))
    return after_each_stage(spark, spark.createDataFrame(rows, COLUMNS))


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_bad_texts_go_and_one_of_each_group_stays(stages):
    good, single = stages[:2]
    assert ids(good) == {*range(40), 100, 101, None}
    assert ids(single) == {*range(40), None} and single.count() == 41


def test_secrets_are_replaced_and_no_document_is_lost(stages):
    single, clean = stages[1:3]
    assert ids(clean) == ids(single)
    rows = {row.doc_id: row for row in clean.collect()}
    assert rows[5].text == prose(5) + " [assign]\"" and all(row.n_chars == len(row.text) for row in rows.values())
    assert rows[6].text == prose(6)


def test_all_that_is_mixed_is_packed(stages):
    mixed, packed = stages[3:]
    assert mixed.count() and ids(packed) == ids(mixed) <= ids(stages[2])


def test_stages_keep_the_columns(stages):
    assert all(df.columns == [c.split()[0] for c in COLUMNS.split(", ")] for df in stages[:-1])
