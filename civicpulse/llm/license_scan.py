"""Find licence notices in texts by ordered signature rules.

A text is reduced to lower-case words (digits, letters and everything beyond ASCII). Exact
phrases are located word by word. Signature rules are regular expressions, each tried only
if its keyword occurs. Where detections overlap, the order of the rules decides: a detection
inside the interval of an earlier rule's detection is dropped, so "lesser general public
license" is not also reported as "general public license".

A null or empty text has no words and no detections. Repeated rows are scanned one by one, with equal results.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.llm.license_rules import Rule, default_rules
from civicpulse.llm.words import spaced_words

RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
        (
            "detections",
            pa.list_(
                pa.struct(
                    [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("weight", pa.float64())]
                )
            ),
        ),
    ]
)


def phrase_places(words: bytes, phrase: bytes) -> list[int]:
    """Word positions at which ``phrase`` starts in ``words`` (single spaces between words)."""
    padded, wanted, places = b" " + words + b" ", b" " + phrase + b" ", []
    at = word = counted = 0
    while (at := padded.find(wanted, at)) >= 0:
        word += padded.count(b" ", counted, at)
        counted = at
        places.append(word)
        at += 1
    return places


@lru_cache(maxsize=2)
def _compiled(rules: tuple[Rule, ...]) -> list[tuple[Rule, bytes, re.Pattern]]:
    return [(r, r.keyword.encode(), re.compile(rf"(?<!\S)(?:{r.pattern})(?!\S)".encode())) for r in rules]


def detect(words: bytes, rules: tuple[Rule, ...]) -> list[tuple[str, int, int, float]]:
    """Detections ``(label, first word, last word, weight)`` left after suppression, in text order."""
    kept: list[tuple[int, int, Rule]] = []
    starts: list[int] = []  # of the kept detections in text order
    reach: list[int] = []  # the furthest end of each and all before it
    for rule, keyword, pattern in _compiled(rules):
        if keyword not in words:
            continue
        new = []
        for match in pattern.finditer(words):
            before = bisect_right(starts, match.start())
            if not before or reach[before - 1] < match.end():
                new.append((*match.span(), rule))
        if new:
            kept = sorted(kept + new, key=lambda d: d[:2])
            starts = [start for start, _, _ in kept]
            reach = list(accumulate((end for _, end, _ in kept), max))
    found, word, counted = [], 0, 0
    for start, end, rule in kept:
        word += words.count(b" ", counted, start)
        counted = start
        found.append((rule.label, word, word + words.count(b" ", start, end), rule.weight))
    return found


def license_scan(phrases: dict[str, str], rules: list[Rule] | None = None):
    """A column function ``text -> struct<n_words, phrases, detections>``.

    ``phrases`` maps a phrase (lower-case words) to its label; every place where its words
    stand in a row is reported. ``rules`` defaults to the built-in signatures.
    """
    rules = tuple(default_rules() if rules is None else rules)
    wanted = [(phrase.encode(), label) for phrase, label in phrases.items()]

    keywords = list(dict.fromkeys(rule.keyword.split()[0].encode() for rule in rules))

    def scan_text(text: str | None) -> dict:
        spaced = spaced_words(text)
        found = spaced.split()
        possible = [(phrase, label) for phrase, label in wanted if all(word in spaced for word in phrase.split())]
        if not possible and not any(keyword in spaced for keyword in keywords):
            return {"n_words": len(found), "phrases": [], "detections": []}
        words = b" ".join(found)
        places = [{"label": label, "word": at} for phrase, label in possible for at in phrase_places(words, phrase)]
        names = ("label", "first_word", "last_word", "weight")
        return {
            "n_words": len(found),
            "phrases": places,
            "detections": [dict(zip(names, detection)) for detection in detect(words, rules)],
        }

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py()) for text in texts], RESULT)

    column = F.arrow_udf(
        scan,
        "n_words long, phrases array<struct<label string, word long>>, "
        "detections array<struct<label string, first_word long, last_word long, weight double>>",
    )

    def apply(text: Column) -> Column:
        return column(text)

    return apply
