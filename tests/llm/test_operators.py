"""The text operators against brute-force versions and round trips, on rows made up here."""

from __future__ import annotations

import os
import random
import re
import struct
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicpulse.llm import (
    byte_bpe,
    chunks,
    decontamination,
    jaccard_join,
    license_rules,
    license_scan,
    quality,
    repeated_strings,
    storage,
    token_files,
    toxicity,
)
from civicpulse.llm.shipping import ship_library
from civicpulse.llm.words import spaced_words

SCHEMA = "doc_id long, text string, lang string, score double, n long"


def _texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages, and odd texts."""
    rnd = random.Random(5)
    syllables = ["ba", "to", "ré", "ni", "lo", "ka", "mu", "şe"]
    word = lambda: "".join(rnd.choices(syllables, k=rnd.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    texts: list[str | None] = [prose(rnd.randint(1, 150)) for _ in range(60)]
    passage = prose(60)
    texts += [f"{prose(20)} {passage} {prose(30)}" for _ in range(6)]
    near = prose(120).split()
    for k in range(6):
        texts.append(" ".join([*near[: k * 7], "edit", *near[k * 7 + 1 :]]))
    return [*texts, texts[3], texts[3], None, "", "   ", "a", "A  b\n", "x" * 500, "ab" * 400, prose(9000)]


@pytest.fixture(scope="module")
def docs(spark):
    ship_library(spark)
    rows = [(i, t, "en" if i % 3 else None, 0.5, 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id " * 40, "en", None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark, docs):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_public_tokenizer(spark, docs, nothing):
    import tiktoken

    path = _tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    expected = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode, decode, round_trip = byte_bpe.bpe_functions(spark, path)
    encoded = docs.select("text", encode(F.col("text")).alias("ids")).withColumn("back", decode(F.col("ids")))
    both = docs.select("text", round_trip(F.col("text")).alias("b")).select("text", "b.*")
    assert sorted(map(str, both.collect())) == sorted(map(str, encoded.toDF("text", "ids", "decoded").collect()))
    for row in encoded.collect():
        ids = expected.encode_ordinary(row.text or "")
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(row.back) == (row.text or "").encode()
    assert nothing.select(encode(F.col("text"))).count() == 0
    codec = byte_bpe.BytePairCodec(ranks)
    rnd = random.Random(1)
    for _ in range(3000):
        text = "".join(rnd.choice(" \n\t\x1c\x85　 aabcethes'sdré한🙂12#|.́ ") for _ in range(rnd.randrange(25)))
        ids = expected.encode_ordinary(text)
        assert codec.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_token_files_round_trip(spark, docs, nothing):
    tokens = storage.written(token_files.tokenize(docs, _tokenizer("byte_bpe_50k.json"), end_id=2), "test-ids")
    path = storage.new_folder(spark, "test-token-files")
    token_files.write_token_files(tokens, path)
    wanted = sorted(((r.doc_id, bytes(r.ids)) for r in tokens.collect()), key=lambda r: (r[0] is not None, r[0]))
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, bytes(r.ids)) for r in got] == wanted
    assert [r.start for r in got] == list(np.cumsum([0] + [len(ids) // 4 for _, ids in wanted])[:-1])
    assert all(zlib.crc32(ids) and ids.endswith(b"\2\0\0\0") for _, ids in wanted)
    path = storage.new_folder(spark, "test-token-files")
    token_files.write_token_files(storage.written(token_files.tokenize(nothing, _tokenizer("byte_bpe_50k.json"), 2), "none"), path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1 << k for k in range(30)] + [0, 5])
    lengths = token_files.code_lengths(counts, 16)
    assert lengths.max() <= 16 and lengths[30] == 0
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1
    # Without a binding limit the code is a plain Huffman code.
    assert token_files.code_lengths(np.array([5, 2, 1, 1])).tolist() == [1, 2, 3, 3]
    assert token_files.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def _components(sets: dict, percent: int) -> dict:
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: root(i) for i in sets}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(docs, n, percent):
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    wanted = _components(sets, percent)
    assert len(set(wanted.values())) < len(wanted) - 5
    got = {r.doc_id: (r.n_ngrams, r.component_id) for r in jaccard_join.similar_documents(docs, n=n, percent=percent).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(sets[i]), wanted[i]) for i in sets}


def test_similar_documents_of_nothing(nothing):
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_repeated_strings_match_a_scan(docs, nothing):
    seen, wanted = set(), {}
    for row in sorted(docs.where("doc_id is not null").collect(), key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - repeated_strings.LENGTH + 1):
            string = data[i : i + repeated_strings.LENGTH]
            if string in seen:
                covered[i : i + repeated_strings.LENGTH] = True
            seen.add(string)
        wanted[row.doc_id] = (len(data), int(covered.sum()), bytes(np.frombuffer(data, np.uint8)[~covered]))
    assert sum(w[1] for w in wanted.values()) > 5000
    got = repeated_strings.remove_repeated_strings(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.first for s in r.spans), bytes(r.kept)) for r in got} == wanted
    assert repeated_strings.remove_repeated_strings(nothing).count() == 0


def test_benchmark_items_are_found_also_reworded(spark, docs, nothing):
    texts = [t for t in _texts() if t and 40 < len(t.split()) < 60][:4]
    benchmark = spark.createDataFrame([*enumerate(texts), (8, None), (9, "")], "item_id long, text string")
    words = texts[0].split()
    reworded = " ".join(w if k % 4 else "other" for k, w in enumerate(words[:-5])) + " " + " ".join(words[-5:])
    more = docs.unionByName(spark.createDataFrame([(900, f"before {reworded} after", None, None, None)], SCHEMA))
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark(more, benchmark).collect()}
    wanted = {(r.doc_id, k) for r in docs.collect() for k, t in enumerate(texts) if r.text and t in r.text}
    assert found == wanted | {(900, 0)}
    assert decontamination.find_benchmark(nothing, benchmark).count() == 0
    assert decontamination.find_benchmark(docs, benchmark.where("item_id > 7")).count() == 0


def test_thousands_of_benchmark_items_match_brute_force(spark, docs):
    # Invented documents, and passages of them as items: every other one with a third of its words replaced.
    rnd = random.Random(4)
    kinds = [f"w{k}" for k in range(3000)]
    texts = [rnd.choices(kinds, weights=[1 / (k + 1) for k in range(3000)], k=220) for _ in range(20)]
    items = []
    for k in range(2000):
        words, n = rnd.choice(texts), rnd.randint(15, 59)
        first = rnd.randrange(len(words) - n)
        items.append([w if k % 2 or rnd.random() > 0.33 else rnd.choice(kinds) for w in words[first : first + n]])
    wanted, block, run = set(), decontamination.BLOCK, decontamination.MAX_RUN
    coded = [np.array([int(w[1:]) for w in words]) for words in texts]
    for i, item in enumerate(items):
        codes = np.array([int(w[1:]) for w in item])
        answer = f" {' '.join(item[-5:])} "
        for d, words in enumerate(texts):
            for first in range(0, len(words) - block * (run - 1), block):
                share = decontamination.common_subsequence(codes, coded[d][first : first + block * run]) / len(item)
                if share >= 0.7 or share >= 0.5 and answer in f" {' '.join(words[first : first + block * run])} ":
                    wanted.add((d, i))
    rows = spark.createDataFrame([(d, " ".join(words), None, None, None) for d, words in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark(rows, benchmark).collect()}
    assert len(wanted) > 1300 and found == wanted


def test_long_benchmark_items_are_found_wherever_they_start(spark, docs):
    # Invented words; the copies keep 80% of the item in order, but not its end.
    item = [f"w{k}" for k in range(96)]
    copy = [w if k % 6 and k < 95 else "other" for k, w in enumerate(item)]
    rows = [(k, " ".join(["before"] * k + copy + ["after"] * 40), None, None, None) for k in range(32)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_benchmark(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert sorted(r.doc_id for r in found) == list(range(32))
    assert {r.share for r in found} == {79 / 96}


def test_common_subsequence_of_words():
    rnd = np.random.default_rng(2)
    for _ in range(50):
        a, b = rnd.integers(1, 6, rnd.integers(1, 20)), rnd.integers(0, 6, rnd.integers(1, 30))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_subsequence(a, b) == table[-1, -1]


def test_toxicity_and_quality_on_held_out_texts(spark, docs, nothing):
    rnd = random.Random(3)
    rows, labels = [], []
    for i in range(300):
        words = rnd.choices("the town hall opens late today because staff are away near by".split(), k=30)
        toxic, junk = i % 5 == 0, i % 7 == 0
        if toxic:  # an insult made up for the test
            words[rnd.randrange(30)] = "snorkwit"
        rows.append((i, ("### ".join(words) if junk else " ".join(words)), "en", None, None))
        labels.append((i, int(toxic), int(not junk)))
    texts = spark.createDataFrame([*rows, (None, None, None, None, None), (301, "", None, None, None)], SCHEMA)
    known = spark.createDataFrame([*labels[:200], labels[0], (None, 1, 1), (5, None, None)], "doc_id long, toxic int, quality int")
    score = toxicity.toxicity(spark, toxicity.fit_toxicity(texts, known))
    got = {r[0]: r[1] for r in texts.select("doc_id", score(F.col("text"))).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, toxic, _ in labels[200:])
    assert 0 <= got[None] == got[301] < 0.5
    kept = {r.doc_id: r.keep for r in quality.text_quality(texts, known).collect()}
    assert np.mean([kept[i] == bool(good) for i, _, good in labels[200:]]) > 0.95
    assert kept[301] is False
    assert quality.text_quality(nothing, known).count() == 0
    none = toxicity.toxicity(spark, toxicity.fit_toxicity(docs, known.where("false")))
    assert docs.where(none(F.col("text")) > 0).count() == 0


def test_quality_thresholds_cover_all_trusted_texts(spark, docs):
    rnd = random.Random(8)
    words = "the town hall opens late today because staff are away near by".split()
    # Invented texts; one in forty is in a rarer language.
    rows = [(i, " ".join(rnd.choices(words, k=30)), "en" if i % 40 else "xx", None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 10 != 5)) for i in range(400)], "doc_id long, quality int")
    decisions = quality.text_quality(spark.createDataFrame(rows, SCHEMA), labels).collect()
    for lang in ("en", "xx"):
        trusted = [r.perplexity for r in decisions if r.lang == lang and r.doc_id % 10 != 5]
        assert {r.threshold for r in decisions if r.lang == lang} == {max(trusted)}


@pytest.mark.parametrize("trusted", [0, 1])
def test_quality_keeps_all_without_a_threshold(spark, docs, trusted):
    rnd = random.Random(9)
    rows = [(i, " ".join(rnd.choices(["sun", "sea", "sand", "sky", "salt"], k=40)), "en", 1) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < trusted)) for i in range(60)], "doc_id long, quality int")
    # The column ``trusted`` only has a clashing name.
    texts = spark.createDataFrame([*rows, (60, " ", "en", 1)], "doc_id long, text string, lang string, trusted int")
    kept = {r.doc_id: r.keep for r in quality.text_quality(texts, labels).collect()}
    assert kept == {i: i < 60 for i in range(61)}


@pytest.mark.parametrize("letters", ["abcdefghijkl", "абвгдежзиклм"])
def test_quality_rejects_real_words_in_random_order(spark, docs, letters):
    # Invented language in which each word is followed by one of two others.
    rnd = random.Random(9)
    words = ["".join(rnd.choices(letters, k=5)) for _ in range(200)]
    rows = []
    for i in range(400):
        at, text = rnd.randrange(200), []
        for _ in range(60):
            text.append(words[at])
            at = (at * 2 + rnd.randrange(2)) % 200
        if i % 8 == 0:
            rnd.shuffle(text)
        rows.append((i, " ".join(text), "en", None, None))
    labels = spark.createDataFrame([(i, int(i % 8 > 0)) for i in range(300)], "doc_id long, quality int")
    kept = {r.doc_id: r.keep for r in quality.text_quality(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert np.mean([kept[i] == (i % 8 > 0) for i in range(300, 400)]) > 0.95


def _matches(pattern, rnd: random.Random) -> str:
    """A random text that a parsed regular expression matches."""
    text = ""
    for kind, value in pattern:
        match str(kind):
            case "LITERAL":
                text += chr(value)
            case "IN":
                text += _matches([rnd.choice(value)], rnd)
            case "RANGE":
                text += chr(rnd.randint(*value))
            case "NEGATE" | "NOT_LITERAL":
                text += "x"
            case "BRANCH":
                text += _matches(rnd.choice(value[1]), rnd)
            case "SUBPATTERN":
                text += _matches(value[-1], rnd)
            case "MAX_REPEAT":
                least, most, inner = value
                text += "".join(_matches(inner, rnd) for _ in range(rnd.randint(least, min(most, least + 3))))
            case _:
                raise ValueError(kind)
    return text


def test_license_keywords_occur_in_all_that_their_patterns_match():
    rnd = random.Random(6)
    for rule in license_rules.default_rules():
        parsed = re._parser.parse(rule.pattern)
        for _ in range(100):
            text = _matches(parsed, rnd)
            assert re.fullmatch(rule.pattern, text) and rule.keyword in text, (rule, text)


@pytest.mark.parametrize(
    ("notice", "label"),
    [("© Exemple. Tous droits réservés.", "all-rights-reserved"), ("TOUS DROITS RÉSERVÉS", "all-rights-reserved"), ("PSF license", "psf")],
)
def test_license_notices_without_other_keywords(notice, label):
    words = b" ".join(spaced_words(notice).split())
    assert [d[0] for d in license_scan.detect(words, tuple(license_rules.default_rules()))] == [label]


def test_license_detections_and_suppression(spark, docs):
    scan = license_scan.license_scan({"cc by": "cc-by"})
    rows = ["Under CC-BY 4.0, cc by cc by.", "GNU Lesser General Public License, version 2.1", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, text string")
    first, second, *empty = [r[0] for r in df.orderBy("i").select(scan(F.col("text"))).collect()]
    assert [p.word for p in first.phrases] == [1, 5, 7] and first.n_words == 9
    assert {d.label for d in second.detections} == {"lgpl-2.1"}
    assert all(e.n_words == 0 and not e.phrases and not e.detections for e in empty)


def test_license_detections_match_brute_force():
    rules = tuple(license_rules.default_rules())
    rnd = random.Random(4)
    for _ in range(30):
        notices = [_matches(re._parser.parse(rnd.choice(rules).pattern), rnd) for _ in range(12)]
        words = b" ".join(f"{notice} word".encode() for notice in notices)
        kept = []
        for rule in rules:
            for match in re.finditer(rf"(?<!\S)(?:{rule.pattern})(?!\S)".encode(), words):
                if not any(a <= match.start() and match.end() <= b for a, b, _ in kept):
                    kept.append((*match.span(), rule))
        kept.sort(key=lambda d: d[:2])
        wanted = [(r.label, words.count(b" ", 0, a), words.count(b" ", 0, b), r.weight) for a, b, r in kept]
        assert wanted and license_scan.detect(words, rules) == wanted


def test_license_scan_takes_a_text_of_very_many_notices():
    words = b" ".join([b"licensed under the mit license"] * 100_000)
    began = time.perf_counter()
    assert len(license_scan.detect(words, tuple(license_rules.default_rules()))) >= 100_000
    assert time.perf_counter() - began < 30


def test_chunks_in_use_stay_remembered(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 4000)
    encoded = []
    memory = chunks.ChunkMemory(lambda text: encoded.append(text) or text.encode())
    long = "y" * 100
    for k in range(100):
        text = f"start often {k} {long} {long}  end"
        assert memory.encode_text(text) == text.encode()
    assert encoded.count(" often") == 1
    assert encoded.count(" " + long) == 100  # once per text


def test_workers_forget_the_words_of_a_similarity_join(spark, docs):
    def remembered(batches):
        for _ in batches:
            yield pa.record_batch([pa.array([len(vars(jaccard_join)["_word_hashes"])])], names=["words"])

    jaccard_join.similar_documents(docs, n=3, percent=90).collect()
    held = spark.range(0, 64, 1, 16).mapInArrow(remembered, "words long").collect()
    assert {row.words for row in held} == {0}


def test_checked_encoding_gives_the_ids_and_whether_they_decode(spark, docs):
    path = _tokenizer("byte_bpe_50k.tiktoken")
    encode, _, _ = byte_bpe.bpe_functions(spark, path)
    both = docs.select(encode(F.col("text")).alias("ids"), byte_bpe.checked_encoding(spark, path)(F.col("text")).alias("checked"))
    assert both.where("ids = checked.ids and checked.decodes").count() == docs.count()


def test_each_distinct_chunk_of_many_texts_is_encoded_once(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 4000)
    encoded = []
    memory = chunks.ChunkMemory(lambda text: encoded.append(text) or text.encode())
    # Far more made-up words than are remembered, in changing order.
    words = [f"w{k}" for k in range(3000)]
    texts = ["", None, " ", "a  b ", *[" ".join(["", *words[k:], *words[:k]]) for k in range(0, 3000, 300)], "x"]
    assert memory.encode_texts(pa.array(texts)).to_pylist() == [(text or "").encode() for text in texts]
    assert all(encoded.count(f" {word}") == 1 for word in words[::100])
    assert memory.encode_texts(pa.array(texts)[2:4]).to_pylist() == [b" ", b"a  b "]
    assert memory.encode_texts(pa.array([], pa.string())).to_pylist() == []


def test_tokens_of_odd_texts_equal_the_public_tokenizer():
    from tokenizers import Tokenizer

    with open(_tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    public = Tokenizer.from_str(content)
    public.encode_special_tokens = True
    encode = token_files._tokenizer(content)
    rnd = random.Random(2)
    parts = [*" \n\t\x1c\x85　 aabcethes'sdré한🙂12#|.,́ ", " the", "<|endoftext|>", "x" * 70]
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(25)))
        ids = public.encode(text, add_special_tokens=False).ids
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_token_files_code_each_document_once(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 500)
    coded = spark.sparkContext.accumulator(0)
    pack = token_files.pack

    def counted(*arguments):
        coded.add(1)
        return pack(*arguments)

    rows = [(None if k == 7 else (k * 37) % 200 - 50, struct.pack("<20I", *range(k, k + 20))) for k in range(200)]
    tokens = storage.written(spark.createDataFrame(rows, "doc_id long, ids binary").repartition(3), "test-ids")
    monkeypatch.setattr(token_files, "pack", counted)
    path = storage.new_folder(spark, "test-token-files")
    token_files.write_token_files(tokens, path)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, bytes(r.ids)) for r in got] == sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    assert [r.start for r in got] == [20 * k for k in range(200)]
    assert coded.value == len(rows)
    assert spark.read.parquet(f"{path}/blocks").select("file_no").distinct().count() > 1


def test_repeated_anchors_are_moved_in_few_bits():
    text = "".join(random.Random(3).choices("abcdefgh ", k=400))
    batch = pa.record_batch([pa.array(range(50)), pa.array([text] * 50)], names=["doc_id", "text"])
    (rows,) = repeated_strings._anchor_rows([batch])
    gram, salt = (rows.column(name).to_numpy() for name in ("gram", "salt"))
    assert salt.max() == 49 and not (gram & 0xFFFF).any()
    assert len(set(zip(gram, salt))) == len(gram) and all(rows.column("repeated").to_pylist())
