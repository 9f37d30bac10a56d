"""Fingerprints against plain set differences, on texts made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from civicpulse.llm import fingerprints
from civicpulse.llm.neighbours import with_next_text

SCHEMA = "doc_id long, text string, part long, next_text string"


def _texts() -> list[str | None]:
    """Invented paragraphs with copies and edits, and odd texts."""
    rnd = random.Random(9)
    line = lambda: " ".join(rnd.choice(["ba", "tö", "ni", "lo."]) for _ in range(rnd.randint(1, 90)))
    texts: list[str | None] = ["\n".join(line() for _ in range(rnd.randint(1, 40))) for _ in range(40)]
    texts += [f"{t}\n{line()}" for t in texts[:20]]
    return [*texts, texts[1], None, "", " \n ", "a", "é" * 5000, "\n".join(line() for _ in range(1500))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, 1, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None), (6, "same id", 1, None)], SCHEMA).repartition(3)


def test_next_text(spark, docs):
    rows = sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect())
    texts = [text for _, text in rows]
    expected = sorted(zip([i for i, _ in rows], texts, [*texts[1:], texts[0]]))
    found = [(-1 if r.doc_id is None else r.doc_id, r.text, r.next_text) for r in with_next_text(docs).collect()]
    assert sorted(found) == expected
    assert with_next_text(docs.where("false")).count() == 0
    assert [r.next_text for r in with_next_text(docs.where("doc_id = 0")).collect()] == [texts[1]]


def test_peeling_recovers_every_difference(docs):
    edited = F.concat_ws("\n", F.expr("left(text, length(text) - 30)"), F.lit("added"))
    for other in ("next_text", "edited"):
        pairs = with_next_text(docs).withColumn("edited", edited)
        pairs = pairs.select(*[fingerprints.piece_digests(F.col(t)).alias(n) for t, n in (("text", "a"), (other, "b"))])
        pairs = pairs.select("a", "b", fingerprints.sketch(F.col("a")).alias("sa"), fingerprints.sketch(F.col("b")).alias("sb"))
        difference = fingerprints.differing_pieces(*map(F.col, ("a", "b", "sa", "sb"))).alias("difference")
        rows = pairs.select("a", "b", difference).select(
            "*", fingerprints.likeness(F.col("a"), F.col("b"), F.col("difference")).alias("likeness")
        )
        for row in rows.collect():
            a, b = set(row.a), set(row.b)
            assert sorted(row.difference.left) == sorted(a - b)
            assert sorted(row.difference.right) == sorted(b - a)
            assert row.likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1)


def test_equal_texts_have_equal_fingerprints(docs):
    text = fingerprints.as_text(fingerprints.sketch(fingerprints.piece_digests(F.col("text"))))
    rows = docs.select("doc_id", text.alias("fingerprint")).where("doc_id is not null and fingerprint is not null").collect()
    by_id = {r.doc_id: r.fingerprint for r in rows if r.doc_id != 6}
    assert by_id[3] == by_id[3 * 60]  # a copy
    assert by_id[3 * 61] == by_id[3 * 62]  # null and empty
    assert by_id[0] != by_id[3 * 40]  # an edit
