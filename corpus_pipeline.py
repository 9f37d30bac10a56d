"""Prepare a corpus of documents for training: filter, deduplicate, decontaminate, tokenize.

``STAGES`` names the stages in order. Each takes ``(spark, docs, folder)``, where ``folder`` holds the
tables ``labels`` and ``benchmark`` that some stages read, and returns the documents it keeps
with the columns of ``docs``; the last one adds the token ids. ``run`` applies them to the
``documents`` table of a folder, writing the result of each stage before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import byte_bpe, decontamination, jaccard_join, repeated_strings, storage, toxicity
from civicpulse.llm.shipping import ship_library


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity(spark, model)(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is connected by a similarity of 0.8 on five-word shingles.

    The one with the smallest id stays. Documents without an id stay.
    """
    groups = jaccard_join.similar_documents(docs, n=5, percent=80)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 100 bytes and more that an earlier document or place has.

    Documents of which nothing is left go; all others stay, with ``n_chars`` counted anew.
    """
    cut = repeated_strings.remove_repeated_strings(docs).where("size(spans) > 0").dropDuplicates(["doc_id"])
    cut = cut.select("doc_id", repeated_strings.as_text("kept").alias("_text_left"))
    joined = docs.join(cut, "doc_id", "left").where("_text_left is null or trim(_text_left) <> ''")
    text = F.coalesce("_text_left", "text")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_text_left").isNull(), F.col("n_chars")).otherwise(F.char_length(text).cast("long"))
    return joined.withColumns(changed).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item was found. Documents without an id stay."""
    leaks = decontamination.find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    ``decodes`` tells whether decoding the ids gave back the text.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = byte_bpe.checked_encoding(spark, ranks)
    columns = [c for c in docs.columns if c not in ("token_ids", "n_tokens", "decodes")]
    encoded = docs.select(*columns, encode(F.col("text")).alias("_tokens"))
    n_tokens = (F.octet_length("_tokens.ids") / 4).cast("long")
    return encoded.select(
        *columns, F.col("_tokens.ids").alias("token_ids"), n_tokens.alias("n_tokens"), F.col("_tokens.decodes").alias("decodes")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` of ``folder`` after all stages."""
    ship_library(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
