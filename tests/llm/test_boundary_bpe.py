"""Encoding between forced boundaries against the tokenizers library, on texts made up here."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicpulse.llm import boundary_bpe as bpe
from civicpulse.llm.shipping import ship_library

PARTS = [
    *["a", "B", "'s", "'", "!", " ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", "　", " ", "​", "﻿"],
    *["é", "日本", "語", "1", "٣", "½", "🙂", "́", "the", " the", "ing", "\x00", "Ⅷ", "<|endoftext|>", "<|endof", "text|>"],
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    made = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 25))) for _ in range(3_000)]
    return [*made, *made[:20], None, "", " ", "x" * 5_000, "ab" * 3_000, "<|endoftext|>" * 3, "no spaces" * 2_000]


def test_ids_and_text_equal_the_library(spark, path, tokenizer, texts):
    ship_library(spark)
    encode, decode = bpe.boundary_bpe(spark, path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = docs.select("doc_id", encode(F.col("text")).alias("ids")).select("doc_id", "ids", decode(F.col("ids")).alias("text"))
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.text == text


def test_any_ids_decode_as_in_the_library(path, tokenizer):
    codec = bpe.BoundaryCodec(open(path, encoding="utf-8").read())
    rnd = random.Random(3)
    runs = [[rnd.randrange(50_257) for _ in range(rnd.randint(0, 5))] for _ in range(2_000)]
    decoded = codec.decode(pa.array(runs, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [tokenizer.decode(run, skip_special_tokens=False) for run in runs]


def test_long_texts_without_spaces_leave_little_in_memory(path, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 100_000)
    codec = bpe.BoundaryCodec(open(path, encoding="utf-8").read())
    rnd = random.Random(6)
    for _ in range(5):
        words = ["".join(rnd.choices("abcdefgh", k=9)) for _ in range(2_000)]
        codec.encode(pa.array([" ".join(words), "".join(words)]))
    # One batch beyond the bound at most, and no long chunk.
    assert len(codec._known) < 3_000 and max(map(len, codec._known)) <= bpe.LONGEST_REMEMBERED
