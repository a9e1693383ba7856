"""Secrets in texts: known forms, and strings too random to be words.

Besides password assignments, access keys and long hexadecimal strings, a window slides
over every long unbroken string. Its Shannon entropy is kept up to date from the counts
of the character that enters and the one that leaves. Windows above the threshold of the
string's character class are joined to a span, unless an allow-list explains the string.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Character classes, least first, with the bits of entropy that a random window exceeds.
CLASSES = ((re.compile(r"[0-9a-fA-F-]+"), 3.2), (re.compile(r"[A-Za-z0-9]+"), 3.7), (re.compile(r".+"), 3.8))
#: Strings that look random but are no secrets: numbers, identifiers, dates, joined words.
ALLOWED = re.compile(r"[0-9-]+|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[A-Za-z/_=+-]+")
WINDOW = 20
_TERM = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]

SPANS = "array<struct<start: int, kind: string, end: int>>"
_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))


def random_spans(string: str) -> Iterator[tuple[int, int]]:
    """Joined windows of `string` whose entropy exceeds the threshold of its character class."""
    threshold = next(bits for form, bits in CLASSES if form.fullmatch(string))
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1  # total: the sum of n log n over the counts
    for i, char in enumerate(string):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _TERM[min(n + 1, WINDOW)] - _TERM[n] if n < WINDOW else 0.0
        if i >= WINDOW - 1:
            if math.log2(WINDOW) - total / WINDOW > threshold:
                if start < 0:
                    start = i - WINDOW + 1
                elif i - WINDOW + 1 > end:
                    yield start, end
                    start = i - WINDOW + 1
                end = i + 1
            gone = string[i - WINDOW + 1]
            n = counts[gone]
            counts[gone] = n - 1
            total += _TERM[n - 1] - _TERM[n]
    if start >= 0:
        yield start, end


def secret_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets in code points, by start and then by kind.

    Entropy spans that touch a span of another kind are left out.
    """
    known = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        known += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    known += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    more = []
    for match in _UNBROKEN.finditer(text):
        if not ALLOWED.fullmatch(match[0]):
            for start, end in random_spans(match[0]):
                start, end = start + match.start(), end + match.start()
                if not any(a < end and start < b for a, _, b in known):
                    more.append((start, 3, end))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(known + more)]


def _span_stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[{"start": s, "kind": k, "end": e} for s, k, e in secret_spans(text or "")]
                 for text in batch.column("text").to_pylist()]
        keep = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in keep], pa.array(spans, _SPAN)],
                                         names=[*keep, "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) with the secrets of each text; a null text has none."""
    ship_package(docs.sparkSession)
    named = docs.select(F.col(id_col), F.col(text_col).alias("text")) if id_col != "text" else docs
    kind = named.schema[id_col].dataType.simpleString()
    return named.mapInArrow(_span_stage, f"`{id_col}` {kind}, spans {SPANS}")


def redacted(text: str) -> str:
    """`text` with every secret replaced by `[kind]`; overlapping ones by the first one's kind."""
    parts, at = [], 0
    for start, kind, end in secret_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with secrets in the text replaced; null texts and all other columns stay."""
    ship_package(docs.sparkSession)

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [text if text is None else redacted(text) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, text_col, pa.array(texts, pa.string()))

    return docs.mapInArrow(stage, docs.schema)


def listed(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, tables, "documents"))
    count = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
             for kind in KINDS]
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *count[:3], F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count[3])
