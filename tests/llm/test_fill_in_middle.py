"""Fill-in-the-middle texts against a plain version that works text by text."""

import hashlib
import random
import re

import pytest

from quarry.llm.fill_in_middle import fill_in_middle, restore_text


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, third, fourth = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    n = len(units)
    low, high = sorted([first % (n + 1), second % (n + 1)])
    if not text or re.search("<[PSM]>", text) or third % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if fourth % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block_bytes", [1, 300, 1 << 22])
def test_outputs_and_restored_texts(spark, block_bytes):
    draw = random.Random(3)
    texts = [None, "", "a", "é", "<P>", "x<M>y", "<S", "漢字 and 😀 words", "word " * 20_000] + [
        "".join(draw.choices("abZ é漢\n<P>", k=draw.randrange(30))) for _ in range(500)] + [
        "".join(draw.choices("<P>a", k=draw.randrange(5))) for _ in range(500)]
    rows = [(None if i == 40 else i % 300, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "output long, text string")
    made = fill_in_middle(docs.withColumnRenamed("output", "doc_id").selectExpr("*", "1 AS n", "'x' AS form"), block_bytes=block_bytes)
    found = made.select("*", restore_text("output", "form", block_bytes).alias("restored")).collect()
    key = lambda row: tuple((value is None, value or 0) if not isinstance(value, str) else value for value in row)
    assert sorted((tuple(row) for row in found), key=key) == sorted(
        ((i, *expected(i, text), text or "") for i, text in rows), key=key)
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0), id_col="output").count() == 0
