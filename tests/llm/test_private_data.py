"""Personal data against plain regular expressions.  All of it is made up for these tests."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from pointsieve.llm import private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(d) for d in value if d.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    return [(k, m.start(), m.end()) for k in PLAIN for m in re.finditer(PLAIN[k], text) if is_valid(k, m[0])]


def spans_of(spark, texts: list[str], column) -> list:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select("doc_id", column.alias("found")).orderBy("doc_id").collect()
    return [r["found"] if isinstance(r["found"], str) else [tuple(s) for s in r["found"]] for r in found]


def random_texts(count: int, length: int) -> list[str]:
    chance = random.Random(8)
    parts = ["4111 1111 1111 1111", "10.0.0.1", "+1 (555) 010-9999", "a.b@c-d.org", "é", "\U0001f600", *"0123456789+@.-() ab\n"]
    return ["".join(chance.choices(parts, k=chance.randint(0, length))) for _ in range(count)]


def test_certain_spans_match_plain_expressions(spark):
    texts = [*random_texts(1500, 30), *random_texts(20, 3000)]
    assert spans_of(spark, texts, private_data.certain_spans(F.col("text"))) == [plain_spans(t) for t in texts]


def test_redaction_of_overlapping_spans_in_long_texts(spark):
    texts = random_texts(30, 3000)
    expected = []
    for text in texts:
        at, out = 0, []
        for start, end, kind in sorted((s, e, k) for k, s, e in plain_spans(text)):
            if start >= at:
                out += [text[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        expected.append("".join(out) + text[at:])
    spans = private_data.certain_spans(F.col("text"))
    assert spans_of(spark, texts, private_data.redacted(F.col("text"), spans)) == expected


def test_a_million_characters_of_numbers_take_seconds(spark):
    text = "12, " * 250_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begun = time.monotonic()
    found = private_data.find_private_data(docs)
    found = found.select(F.size("spans").alias("n"), private_data.redacted(F.col("text"), F.col("spans")).alias("clean")).first()
    assert found["n"] == 0 and found["clean"] == text
    assert time.monotonic() - begun < 60


def test_trees_add_other_spellings_and_leave_numbers_alone(spark):
    chance = random.Random(9)

    def number(digits: int) -> str:
        return "".join(chance.choices("0123456789", k=digits))

    def filler() -> str:
        return " ".join(chance.choices(["we", "met", "at", "the", "old", "mill", "and", "talked"], k=8))

    texts = [f"{filler()} +1 ({number(3)}) {number(3)}-{number(4)} {filler()} ann{number(2)}@mail.site{i}.com {filler()}" for i in range(400)]
    added = {
        "call (555) 010-9999 now": ["(555) 010-9999"],
        "write to ann (at) site (dot) com, please": ["ann (at) site (dot) com"],
        "bob[at]mail[dot]example[dot]org": ["bob[at]mail[dot]example[dot]org"],
        "order no. 5550109999 came": [],
        "on 2024-01-05 12.30 we met": [],
        "serial 12345-67890 broke": [],
        "version 1.234.567.890 is out": [],
        "": [],
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, *added])], "doc_id long, text string, spans string")
    found = private_data.find_private_data(docs).where(F.col("doc_id") >= len(texts)).orderBy("doc_id").collect()
    assert {r["text"]: [r["text"][s["start"] : s["end"]] for s in r["spans"]] for r in found} == added
    assert not any(r["certain"] for r in found)


def test_trees_learn_from_every_document(spark, monkeypatch):
    """Few documents out of many hold personal data, all of it made up: none may be missed."""
    text = F.when(F.col("id") % 4000 == 7, F.concat(F.lit("call +1 (555) 010-"), F.col("id") % 9000 + 1000, F.lit(" now"))).otherwise("nothing here")
    docs = spark.range(60_000).select("id", text.alias("text"))
    seen = []
    fit = private_data.GBTClassifier.fit
    monkeypatch.setattr(private_data.GBTClassifier, "fit", lambda self, rows: seen.append(rows) or fit(self, rows))
    private_data.fit_span_model(docs)
    folds = F.pmod(F.xxhash64("text"), F.lit(4)) != 0
    examples = docs.where(folds).select(F.explode(private_data._examples(F.col("text")))).count()
    assert examples > 0 and seen[0].agg(F.sum("weight")).first()[0] == examples
