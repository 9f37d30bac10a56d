"""Named queries that apply the operators to the ``documents`` table of a folder.

Every query reads the whole table and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import (
    boundary_bpe,
    byte_bpe,
    decontamination,
    fingerprints,
    jaccard_join,
    license_scan,
    pitman_yor,
    quality,
    repeated_strings,
    source_divergence,
    storage,
    token_files,
    toxicity,
)
from civicpulse.llm.neighbours import with_next_text
from civicpulse.llm.shipping import ship_library


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents, write them as token files, and describe what is read back.

    ``start`` counts the ids of all documents before; every document ends with id 2;
    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    tokens = token_files.tokenize(_documents(spark, folder), _tokenizer_file("byte_bpe_50k.json"), end_id=2)
    path = storage.new_folder(spark, "token-files")
    token_files.write_token_files(storage.written(tokens, "token-ids"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again: sizes and digests of both."""
    _, _, round_trip = byte_bpe.bpe_functions(spark, _tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = _documents(spark, folder).select("doc_id", round_trip(F.col("text")).alias("both"))
    return encoded.select("doc_id", "both.ids", "both.decoded").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _fold(doc_id: str = "doc_id") -> Column:
    """A document's fold from 0 to 4, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 0."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_fold() != 0)
    score = toxicity.toxicity(spark, toxicity.fit_toxicity(docs, labels))
    scored = docs.select("doc_id", (_fold() == 0).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


# Phrases always reported by the licence scan, with their labels.
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the exact phrases;
    ``labels`` adds those of the signature rules, and ``score`` is the chance that at least
    one of the rules' detections is right, taking their weights as independent chances.
    """
    scan = license_scan.license_scan(LICENSE_PHRASES)
    found = _documents(spark, folder).select("doc_id", scan(F.col("text")).alias("found"))
    base = F.array_distinct("found.phrases.label")
    labels = F.array_union(base, F.col("found.detections.label"))
    missed = F.aggregate("found.detections.weight", F.lit(1.0), lambda chance, weight: chance * (1 - weight))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.phrases").cast("long").alias("n_base"),
        F.array_min("found.phrases.word").alias("first_word"),
        F.array_max("found.phrases.word").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        (1 - missed).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by a Jaccard similarity of at least 0.9 on distinct 3-word shingles."""
    groups = jaccard_join.similar_documents(_documents(spark, folder), n=3, percent=90)
    return groups.withColumnRenamed("n_ngrams", "n_shingles")


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred earlier."""
    cut = repeated_strings.remove_repeated_strings(_documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, whole or reworded in part."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.find_benchmark(_documents(spark, folder), benchmark)


def quality_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether to keep it."""
    return quality.text_quality(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness.

    The edit replaces the last quarter of the characters by the beginning of the next document.
    ``near_next`` is the likeness to that next document.
    """
    docs = with_next_text(_documents(spark, folder))
    n_chars, tail = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - tail), F.substring("next_text", F.lit(1), tail))
    rows = docs.select("doc_id", "text", "next_text", n_chars.cast("long").alias("n_chars"), edited.alias("edited"))
    versions = {"own": "text", "edit": "edited", "next": "next_text"}
    rows = rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *[fingerprints.piece_digests(F.col(text)).alias(name) for name, text in versions.items()],
    )
    rows = rows.select("*", *[fingerprints.sketch(F.col(name)).alias(f"{name}_sketch") for name in versions])

    def difference(other: str) -> Column:
        return fingerprints.differing_pieces(F.col("own"), F.col(other), F.col("own_sketch"), F.col(f"{other}_sketch"))

    rows = rows.select("*", difference("edit").alias("edit_difference"), difference("next").alias("next_difference"))
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("own_sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edit_sketch")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("edit"), F.col("edit_difference")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next"), F.col("next_difference")).alias("near_next"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model learned from the documents outside fold 1.

    ``train_tokens`` counts the tokens learned from; ``base_score`` is what single-word counts give.
    """
    scores, model = pitman_yor.text_scores(_documents(spark, folder), _fold() != 1)
    return scores.select(
        "doc_id",
        (_fold() == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sources ranked by how much their vocabulary differs, and the terms each source overuses."""
    return source_divergence.source_divergence(_documents(spark, folder))


def boundary_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document between forced boundaries and decode it again: sizes and digests of both."""
    encode, decode = boundary_bpe.boundary_bpe(spark, _tokenizer_file("byte_bpe_50k.json"))
    encoded = _documents(spark, folder).select("doc_id", encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )
