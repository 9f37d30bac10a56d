"""The standard sentences in free text, and how often each group uses them."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.grouping import null_safe_join


def standard_sentences(text: str | Column) -> Column:
    """The distinct sentences of a text, in a form that ignores case, numbers and spacing.

    A sentence ends after ``.``, ``!`` or ``?`` before white space or the end of the text. A-Z are lower-cased, and
    each run of digits becomes ``#``.
    """
    text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    text = F.regexp_replace(F.regexp_replace(text, "[0-9]+", "#"), "[ \\t\\r\\n]+", " ")
    # White space is a single blank now, so a sentence can only end before a blank.
    return F.array_distinct(F.filter(F.split(F.trim(text), "(?<=[.!?]) "), lambda sentence: sentence != ""))


def sentence_use(
    df: DataFrame, text: str = "resolution_description", group: str = "agency_name", key: str = "unique_key"
) -> DataFrame:
    """``group, sentence, requests, share``: the requests whose ``text`` has the sentence, and their share of the group's.

    Rows without a text are left out; copies of a key count once. Equal texts of a group are counted
    before they are cut into sentences, as most of them are standard.
    """
    texts = df.where(F.col(text).isNotNull()).select(key, group, text).distinct()
    texts = texts.groupBy(group, text).agg(F.count(F.lit(1)).alias("n"))
    totals = texts.groupBy(group).agg(F.sum("n").alias("total"))
    found = texts.select(group, "n", F.explode(standard_sentences(text)).alias("sentence"))
    counts = found.groupBy(group, "sentence").agg(F.sum("n").alias("requests"))
    return null_safe_join(counts, totals, [group]).select(
        group, "sentence", "requests", (F.col("requests") / F.col("total")).alias("share")
    )
