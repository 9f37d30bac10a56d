"""The language model against direct counts and held-out text, on texts made up here."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicpulse.llm import pitman_yor
from civicpulse.llm.shipping import ship_library

SCHEMA = "doc_id long, text string, word string, block long"


def _texts() -> list[str | None]:
    """Invented sentences in which each word calls for certain others, and odd texts."""
    rnd = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    follow = {w: rnd.sample(words, 3) for w in words}
    texts: list[str | None] = []
    for _ in range(300):
        text = [rnd.choice(words)]
        while len(text) < 40:
            text.append(rnd.choice(follow[text[-1]]))
        texts.append(" ".join(text))
    return [*texts, texts[0], None, "", " \t\n", "W1 É w2", "never seen", "w3 " * 30_000]


@pytest.fixture(scope="module")
def scored(spark):
    ship_library(spark)
    rows = [(i, t, "x", 1) for i, t in enumerate(_texts())]
    docs = spark.createDataFrame([*rows, (None, "w1 w2", None, None)], SCHEMA).repartition(3)
    scores, model = pitman_yor.text_scores(docs, F.col("doc_id") % 4 != 1)
    return {row.doc_id: row for row in scores.collect()}, model


def _tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def test_counts_and_base_scores(scored):
    rows, model = scored
    texts = _texts()
    counts = Counter(t for i, text in enumerate(texts) if i % 4 != 1 for t in _tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    assert model.n_tokens == total and model.n_words == kinds
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        tokens = _tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert rows[i].base_score == pytest.approx(base, rel=1e-9)
        assert rows[i].learned == (i % 4 != 1)
        assert rows[i].score < 0


def test_contexts_help_on_held_out_texts(scored):
    rows, _ = scored
    held_out = [rows[i] for i in range(300) if i % 4 == 1]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_chances_of_all_words_add_up_to_one(scored):
    _, model = scored
    words = model.words.collect()
    for context in model.contexts.orderBy("context").limit(3).collect():
        fallback = np.array(context.fallback)
        total = float(np.mean(fallback * model.unknown))
        total += sum(float(np.mean(fallback * np.array(word.parent))) for word in words)
        total += model.pairs.where(F.col("context") == context.context).agg(F.sum("seated")).first()[0]
        assert total == pytest.approx(1, abs=1e-6)


def test_every_previous_word_is_a_context_of_its_own(spark, scored):
    # Invented texts: each of 3000 words is always followed by its own partner.
    texts = [" ".join(f"a{k} b{k}" for k in range(first, first + 100)) for first in range(0, 3000, 100)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts * 4)], SCHEMA)
    model = pitman_yor.text_scores(docs, F.lit(True))[1]
    assert model.contexts.count() == 6001
    assert model.pairs.groupBy("context").count().where("count > 2 and context <> 0").count() == 0


def test_nothing_to_learn_from(spark, scored):
    docs = spark.createDataFrame([(1, "a b", "x", 1)], SCHEMA)
    (row,) = pitman_yor.text_scores(docs, F.lit(False))[0].collect()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)
    assert pitman_yor.text_scores(docs.where("false"), F.lit(True))[0].count() == 0
