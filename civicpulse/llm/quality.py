"""Text quality from the perplexity of a word model trained on trusted text.

The model is a bigram model with interpolated modified Kneser-Ney smoothing. Tokens are lower-case words of any
script, single characters of scripts without spaces, and single marks, so that markup and real words in
random order are both unlikely. All counts are distributed tables that grow with the trusted text, joined to
the distinct pairs of words in blocks of documents.

No text is judged by a model that has seen it: texts are halved by a hash, and each half is scored by the
counts of the trusted texts in the other one. So the scores of trusted texts can serve as thresholds. The halves
are cut in the middle between the hashes of the trusted texts, so both have some if there are two different ones.

A text is kept if its perplexity does not exceed a high quantile of the trusted texts of its
language, so that languages the model finds harder are not penalised. Languages without
trusted text, and a null language, use the quantile of all trusted text. Empty and null texts
have no perplexity and are not kept. With fewer than two different trusted texts nothing can set a threshold, and
every other text is kept. Repeated rows have equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm import storage
from civicpulse.llm.pitman_yor import score_blocks, token_blocks

_SINGLE = r"([^\p{L}\p{N}\p{M}\s]|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _discount(counts: DataFrame, n: str) -> Column:
    """The discount of a count ``n``, estimated from the counts of counts."""
    row = counts.agg(*[F.count_if(F.col(n) == k) for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(value, 1) for value in row)
    y = n1 / (n1 + 2 * n2)
    one, two, more = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    one, two, more = (min(max(d, 0.05), most) for d, most in ((one, 1), (two, 2), (more, 3)))
    return F.when(F.col(n) == 0, 0.0).when(F.col(n) == 1, one).when(F.col(n) == 2, two).otherwise(more)


def kneser_ney(pairs: DataFrame, n: str) -> DataFrame:
    """``context``, ``word``, ``count`` and ``chance`` of all ``pairs``, from their counts in the column ``n``."""
    seen = pairs.where(F.col(n) > 0)
    words = storage.written(seen.groupBy("word").agg(F.count("*").alias("types")), "word-types")
    discount = _discount(words, "types")
    n_words, types, left = words.agg(F.count("*"), F.sum("types"), F.sum(discount)).first()
    if not n_words:
        return pairs.select("context", "word", F.lit(0).cast("long").alias("count"), F.lit(1.0).alias("chance"))
    # What the discounts leave is shared by all words and one that was never seen.
    words = words.select("word", ((F.col("types") - discount + left / (n_words + 1)) / types).alias("parent"))
    discount = _discount(seen, n)
    contexts = seen.groupBy("context").agg(F.sum(n).alias("total"), F.sum(discount).alias("left"))
    joined = pairs.join(contexts, "context", "left").join(words, "word", "left")
    parent = F.coalesce("parent", F.lit(left / (n_words + 1) / types))
    chance = F.coalesce((F.col(n) - discount + F.col("left") * parent) / F.col("total"), parent)
    return joined.select("context", "word", F.col(n).alias("count"), chance.alias("chance"))


def _middle(docs: DataFrame, good: DataFrame) -> int | None:
    """A hash with trusted texts on both sides of it; None without two different ones."""
    known = docs.where(F.col("text").rlike(r"\S")).join(good, "doc_id", "left_semi").select(F.xxhash64("text").alias("hash"))
    low, high = known.agg(F.min("hash"), F.max("hash")).first()
    return None if low == high else (low + high) // 2


def _perplexities(docs: DataFrame, good: DataFrame, middle: int) -> DataFrame:
    """``key`` and ``perplexity`` of all texts that have words."""
    trusted = docs.select("doc_id", "text").join(good.withColumn("trusted", F.lit(True)), "doc_id", "left")
    text = F.regexp_replace(F.lower("text"), _SINGLE, " $1 ")
    rows = trusted.select(_key().alias("doc_id"), text.alias("text"), "trusted", (F.xxhash64("text") > middle).cast("int").alias("half"))
    halves = [storage.written(token_blocks(rows.where(F.col("half") == k), F.col("trusted")), "quality-blocks") for k in (0, 1)]
    counts = [half.where("word is not null").select("context", "word", *columns) for half, columns in zip(
        halves, (["n", F.lit(0).cast("long").alias("other")], [F.lit(0).cast("long").alias("n"), F.col("n").alias("other")])
    )]
    pairs = counts[0].union(counts[1]).groupBy("context", "word").agg(F.sum("n").alias("n0"), F.sum("other").alias("n1"))
    pairs = storage.written(pairs, "quality-pairs")
    scores = [score_blocks(half, kneser_ney(pairs, n), 1, 1) for half, n in zip(halves, ("n1", "n0"))]
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")
    scored = scores[0].union(scores[1]).where("n_tokens > 1").select(F.col("doc_id").alias("key"), perplexity)
    return scored.groupBy("key").agg(F.min("perplexity").alias("perplexity"))  # equal rows have equal scores


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def text_quality(docs: DataFrame, labels: DataFrame, *, quantile: float = 0.998) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` per token, ``threshold`` and ``keep`` of every document.

    Trusted texts are those that ``labels`` (``doc_id``, ``quality``) marks with quality 1.
    """
    good = storage.written(labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct(), "trusted-ids")
    rows = docs.select("doc_id", "lang", _key().alias("key"))
    middle = _middle(docs, good)
    scored = storage.written(rows.join(_perplexities(docs, good, middle or 0), "key", "left").drop("key"), "perplexities")
    known = scored.join(good, "doc_id", "left_semi").where(F.lit(middle is not None))
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")
    # Written first, so that Spark knows the size and broadcasts the limits unless there are very many languages.
    limits = storage.written(known.where("lang is not null").groupBy("lang").agg(limit), "language-limits")
    overall = known.agg(F.coalesce(limit, F.lit(float("inf"))).alias("overall"))
    scored = scored.join(limits, "lang", "left").join(F.broadcast(overall))
    threshold = F.coalesce("threshold", "overall")
    keep = F.coalesce(F.col("perplexity") <= threshold, F.lit(False))
    return scored.select("doc_id", "lang", "perplexity", threshold.alias("threshold"), keep.alias("keep"))
