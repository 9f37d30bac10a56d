"""How far the vocabulary of each source departs from the other sources of its language.

Every language gets an exact vocabulary: all terms that occur in at least ``min_docs`` of its documents,
without a limit on their number. ``CountVectorizer`` finds it and turns each document into a sparse
vector of counts. The vectors are summed per source, sparsely, so that a source costs memory only
for the terms it uses. From the sums follow

- the distance between each two sources of a language: the difference of their term shares,
  summed over the vocabulary. Only terms that one of the two uses are looked at; all others differ
  by the same amount;
- the terms that a source uses more than its language does.

Shares are integers in billionths, smoothed by ``EXTRA`` occurrences of every term, and all arithmetic is exact.

Terms are runs of letters and of characters beyond ASCII; only A-Z are lower-cased. Missing texts,
languages and sources count as empty strings. A document counts as often as it occurs in the table. A language
without any such term has distances of 0 and no terms; an empty table gives no rows. Other
columns are ignored.

The vocabulary of one language at a time passes through the driver, as ``CountVectorizer`` keeps it there, and
so does the list of sources, whose pairs make up the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm import storage

MIN_DOCS = 30
TOP_TERMS = 50
EXTRA = 5
SCALE = 1_000_000_000

# Terms compared together, in a table of sources by terms; fewer where there are so many sources that it would
# hold more than TABLE_CELLS numbers. Both bound a task's share of the work and its memory, never the result.
BLOCK_TERMS = 1024
TABLE_CELLS = 4 << 20

# A-Z become a-z; all other ASCII characters but a-z separate terms.
_TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _spaced_terms(texts: pa.Array) -> pa.Array:
    return pa.array([b" " + text.as_py().encode().translate(_TO_TERMS) for text in texts], pa.binary()).cast(pa.string())


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1; null without any term."""
    above = (count + EXTRA).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", above, F.nullif(total + EXTRA * terms, F.lit(0)).cast("decimal(38,0)"))


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """``(groups, counts)`` of a table with ``text``, ``lang`` and ``source``.

    ``groups`` has ``lang``, ``source`` and ``terms``, the size of the language's vocabulary. ``counts`` has
    ``lang``, ``source``, ``term``, ``term_number`` and ``count`` for each term that a source uses.
    """
    spark = docs.sparkSession
    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "lang", "source"))
    texts = docs.select(lang.alias("lang"), source.alias("source"), text.alias("text"))
    groups = storage.written(texts.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("docs")), "source-groups")
    languages = {r["lang"]: r["docs"] for r in groups.groupBy("lang").agg(F.sum("docs").alias("docs")).collect()}

    # One folder per language, so that its passes read no other.
    number = F.array_position(F.array(*[F.lit(name) for name in languages]), F.col("lang")) if languages else F.lit(0)
    spaced = texts.select("source", F.arrow_udf(_spaced_terms, "string")("text").alias("spaced"), number.alias("language"))
    spaced = storage.written(spaced, "source-terms", partition_by="language")

    found, sizes = [], []
    for place, (name, n_docs) in enumerate(languages.items(), 1):
        vocabulary_size = 0
        if n_docs >= min_docs:
            counts, vocabulary_size = _count_language(spark, spaced.where(F.col("language") == place), min_docs)
            found.append(counts.withColumn("lang", F.lit(name)))
        sizes.append((name, vocabulary_size))
    schema = "source string, term string, term_number int, count bigint, lang string"
    counts = spark.createDataFrame([], schema)
    for part in found:
        counts = counts.unionByName(part)
    return groups.join(spark.createDataFrame(sizes, "lang string, terms bigint"), "lang").drop("docs"), counts


def _count_language(spark: SparkSession, spaced: DataFrame, min_docs: int) -> tuple[DataFrame, int]:
    """Counts of every kept term per source, and the number of kept terms.

    Each text starts with a space, so the empty string is a term of every document. It keeps the vocabulary from
    being empty, which ``CountVectorizer`` does not allow, and is left out of the result.
    """
    docs = spaced.select("source", F.split("spaced", " ").alias("words"))
    model = CountVectorizer(inputCol="words", outputCol="vector", minDF=min_docs, vocabSize=2**31 - 1).fit(docs)
    vocabulary = model.vocabulary
    numbers = pa.table({"term_number": pa.array(range(len(vocabulary)), pa.int32()), "term": pa.array(vocabulary, pa.string())})
    vector = F.unwrap_udt("vector")
    entries = F.explode(F.arrays_zip(vector["indices"].alias("place"), vector["values"].alias("count")))
    sums = (
        model.transform(docs)
        .select("source", entries.alias("entry"))
        .groupBy("source", F.col("entry.place").alias("term_number"))
        .agg(F.sum(F.col("entry.count").cast("long")).alias("count"))
    )
    named = sums.join(spark.createDataFrame(numbers), "term_number").where("term <> ''")
    return storage.written(named.select("source", "term", "term_number", "count"), "source-counts"), len(vocabulary) - 1


def _pair_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for each two sources of a language."""
    spark = groups.sparkSession
    sources: dict[str, list] = {}
    for row in groups.orderBy("lang", "source").collect():
        sources.setdefault(row["lang"], []).append((row["source"], row["unused"] or 0))
    shared = spark.sparkContext.broadcast(
        {lang: ({s: k for k, (s, _) in enumerate(rows)}, np.array([u for _, u in rows])) for lang, rows in sources.items()}
    )
    width = max(1, min(BLOCK_TERMS, TABLE_CELLS // max(map(len, sources.values()), default=1)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        lang = table["lang"][0].as_py()
        places, unused = shared.value[lang]
        source = np.array([places[s] for s in table["source"].to_pylist()])
        term = table["term_number"].to_numpy() % width
        share = np.repeat(unused[:, None], width, axis=1)
        share[source, term] = table["share"].to_numpy()
        used = np.zeros(share.shape, bool)
        used[source, term] = True
        # Twice the part of each distance that terms of the first source add to the constant part. A
        # term that both use is met from both sides, so each side takes half.
        doubled = np.zeros((len(unused), len(unused)), np.int64)
        for first in np.unique(source):
            own = used[first]
            more = np.abs(share[first, own] - share[:, own]) - np.abs(unused[first] - unused)[:, None]
            doubled[first] = (more * (2 - used[:, own])).sum(axis=1)
        doubled += doubled.T.copy()
        first, second = np.nonzero(doubled)
        names = pa.array(list(places), pa.string())
        columns = [pa.array([lang] * len(first), pa.string()), names.take(pa.array(first)), names.take(pa.array(second))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(doubled[first, second])], ["lang", "source", "item", "doubled"])

    block = F.floor(F.col("term_number") / width).alias("block")
    added = (
        counts.select("lang", "source", "term_number", "share", block)
        .groupBy("lang", "block")
        .applyInArrow(compare, "lang string, source string, item string, doubled bigint")
        .groupBy("lang", "source", "item")
        .agg((F.sum("doubled") / 2).cast("long").alias("added"))
    )
    others = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    pairs = groups.join(others, "lang").where("source <> item").join(added, ["lang", "source", "item"], "left")
    constant = F.coalesce(F.col("terms") * F.abs(F.col("unused") - F.col("other_unused")), F.lit(0))
    return pairs.select("lang", "source", "item", (constant + F.coalesce("added", F.lit(0))).alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for a table with ``text``, ``lang`` and ``source``.

    Part ``pair`` ranks all other sources of the language by their distance, part ``term`` the ``top_terms`` terms
    by how much larger their share is than in the language as a whole. Equal values rank by item.
    """
    groups, counts = term_counts(docs, min_docs)
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").withColumn("total", F.coalesce("total", F.lit(0)))
    unused = _share(F.lit(0), F.col("total"), F.col("terms"))
    groups = storage.written(groups.withColumn("unused", unused), "source-totals")

    in_language = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    rows = counts.join(groups.drop("unused"), ["lang", "source"]).join(in_language, "lang")
    rows = rows.withColumn("share", _share(F.col("count"), F.col("total"), F.col("terms")))
    same_term = Window.partitionBy("lang", "term")  # at most one row per source
    lang_share = _share(F.sum("count").over(same_term), F.col("lang_total"), F.col("terms"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = rows.select("lang", "source", F.col("term").alias("item"), (F.col("share") - lang_share).alias("value"))
    terms = terms.where("value > 0").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    pairs = _pair_distances(groups, rows).withColumn("rank", F.row_number().over(by_value))
    both = pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")
