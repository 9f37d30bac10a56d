"""Periodic runs against a scan of all periods, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from civicpulse.llm.periodic_runs import periodic_runs, run_summary
from civicpulse.llm.shipping import ship_library

SCHEMA = "doc_id long, text string, runs string, period long"


def plain_runs(words, min_length=6, min_repeats=4):
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(min_length, min_repeats * period) and not smaller:
                runs.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def plain_text(words, runs):
    repeated = {place for start, length, period in runs for place in range(start + period, start + length)}
    return " ".join(word for place, word in enumerate(words) if place not in repeated)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(8)
    made = [None, "", " \n", "one", "a a a a a", " a a a a a a", "a\x0b" * 9, "é " * 7 + "é\xa0é", "a b " * 3, "a b " * 4]
    for _ in range(400):
        words = []
        for _ in range(rnd.randint(1, 5)):
            unit = rnd.choices("abcde"[: rnd.randint(1, 5)], k=rnd.randint(1, 8))
            words += unit * rnd.randint(1, 7) + unit[: rnd.randint(0, 3)]
        made.append(rnd.choice([" ", "  ", "\t\r\n"]).join(words))
    return made + made[:50]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (1, 3), (12, 5)])
def test_finds_all_runs(spark, texts, min_length, min_repeats):
    ship_library(spark)
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    found = periodic_runs(min_length, min_repeats)(F.col("text"))
    for row in docs.select("doc_id", found.alias("found")).collect():
        words = split(texts[row.doc_id])
        runs = plain_runs(words, min_length, min_repeats)
        assert [tuple(run) for run in row.found.runs] == runs
        assert row.found.collapsed == plain_text(words, runs)


def test_summary(spark, texts):
    ship_library(spark)
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in enumerate(texts)], SCHEMA)
    for row in run_summary(docs).collect():
        words = split(texts[row.doc_id])
        runs = plain_runs(words)
        best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2])) if runs else (None,) * 3
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (lines, plain_text(words, runs))]
        milli = 1000 * best[1] // best[2] if runs else None
        assert tuple(row) == (row.doc_id, len(runs), *best, milli, *digests)
    assert run_summary(docs.limit(0)).collect() == []


def test_one_text_that_is_a_single_long_run(spark):
    ship_library(spark)
    text = " ".join(f"w{k % 20_000}" for k in range(200_000))
    docs = spark.createDataFrame([(1, text, None, None)], SCHEMA)
    row = run_summary(docs).first()
    assert (row.n_runs, row.start, row.length, row.period) == (1, 0, 200_000, 20_000)


def test_needs_three_repeats():
    with pytest.raises(ValueError):
        periodic_runs(min_repeats=2)
