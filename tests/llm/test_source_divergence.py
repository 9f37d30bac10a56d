"""The vocabulary audit of sources against plain Python, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from civicpulse.llm.shipping import ship_library
from civicpulse.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, count long, term string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top_terms):
    in_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        in_docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, docs in in_docs.items():
        kept = [term for term, n in docs.items() if n >= min_docs]
        sources = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 5) // total for term in kept}

        share, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, own in share.items():
            apart = {o: sum(abs(own[t] - share[o][t]) for t in kept) for o in sources if o != source}
            more = {t: own[t] - whole[t] for t in kept if sources[source][t] and own[t] > whole[t]}
            for part, values, limit in (("pair", apart, None), ("term", more, top_terms)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:limit]
                out += [(lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def test_matches_plain_python(spark):
    ship_library(spark)
    rnd = random.Random(4)
    terms = ["tree", "Tree", "ÉTÉ", "été", "x1y", "日本", "road-side", "ox", "zebra's", "\x00nul", "rare" + "e" * 40]
    rows = []
    for _ in range(400):
        source = rnd.choice(["hot", "hot", "hot", "a", "B", "b", None, ""])
        lang = rnd.choice(["en", "en", "fr", None])
        rows.append((" ".join(rnd.choices(terms[: rnd.randint(1, len(terms))], k=rnd.randint(0, 30))), lang, source))
    # A group without text, a language without frequent terms, and repeated rows.
    rows += [(None, "en", "silent"), ("  ", "fr", "silent"), ("lone words", "xx", "p"), ("other words", "xx", "q"), *rows[:40]]
    docs = spark.createDataFrame([(1, *row, 7, "clash") for row in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in source_divergence(docs, min_docs=12, top_terms=4).collect())
    assert got == expected(rows, 12, 4)
    assert ("xx", "p", "pair", "q", 0, 1) in got


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
