"""Language profiles, the filter audit and the lexical search against brute-force versions.

All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from skein.llm import filter_audit, language_profiles, lexical_search

SCHEMA = "doc_id long, text string, lang string, score string, place long"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t ", "12 34 !", "a", "Ä ß ǅ", "x" * 5000, "漢字 かな", "😀 😀 a", "$", "A" * 40, "\x00\x7f é"]


def made_up_text(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    alphabets = {"aa": "aaabcdeef", "bb": "eefghiijk", "cc": "абвгдее"}
    found = []
    for i in range(240):
        lang = rng.choice(list(alphabets))
        text = made_up_text(rng, alphabets[lang], rng.choice([1, 5, 60, 250]))
        if i % 7 == 0:
            text = text.upper()
        if i % 5 == 0:
            text += rng.choice(["|", " # ", "%", " same same same" * 90])
        found.append((text, lang if i % 11 else None))
    found += [found[i] for i in (3, 3, 3, 8, 9)] + [(t, rng.choice(["aa", None, ""])) for t in ODD * 2]
    rng.shuffle(found)
    return [(i * 3, text, lang, "x", i) for i, (text, lang) in enumerate(found)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_languages(spark, docs, rows):
    held_out = docs.where("doc_id % 2 = 1")
    found = {r.doc_id: r for r in language_profiles.identify_languages(held_out, docs.where("doc_id % 2 = 0")).collect()}
    assert found.keys() == {r[0] for r in rows if r[0] % 2}
    long = [(r[2], found[r[0]].lang_pred) for r in rows if r[0] in found and r[2] and r[1] and len(r[1].split()) >= 5 and r[1].isascii() is (r[2] != "cc")]
    assert len(long) > 50 and sum(a == b for a, b in long) / len(long) > 0.97
    for i, text, *_ in rows:
        if i in found:
            assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
            assert 0 <= found[i].score <= 1


def test_ranks_and_distances_of_language_profiles(spark):
    training = spark.createDataFrame([("ab ab b", "one"), ("ba", "two"), (None, "two"), ("zz", None)], "text string, lang string")
    counts = defaultdict(Counter)
    for lang, text in (("one", " ab  ab  b "), ("two", " ba ")):
        for word in text.split():
            w = f" {word} "
            counts[lang].update(w[i : i + n] for n in (1, 2, 3) for i in range(len(w) - n + 1) if w[i : i + n] != " ")
    learnt = language_profiles.learn_profiles(training).collect()
    assert Counter(r.lang for r in learnt) == {lang: len(c) for lang, c in counts.items()}
    texts = spark.createDataFrame([(1, "ab ab b"), (2, "ba"), (3, "qq"), (1, "ab ab b")], "doc_id long, text string")
    found = [tuple(r) for r in language_profiles.identify_languages(texts, training).collect()]
    assert found == [(1, "one", 1.0), (2, "two", 1.0), (3, "one", 0.0), (1, "one", 1.0)]
    assert {(r.lang_pred, r.score) for r in language_profiles.identify_languages(texts, training.limit(0)).collect()} == {("und", 0.0)}
    assert language_profiles.identify_languages(texts.limit(0), training).count() == 0


def audit(rows, labels):
    """Every order of the filters, document by document."""
    first = {}
    for i, text, *_ in sorted(rows):
        first.setdefault(text or "", i)
    parts = defaultdict(list)
    for i, text, lang, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        }
        parts[lang or ""].append(({f for f in fails if fails[f]}, *labels.get(i, (0, 0))))
    expected, totals = {}, Counter()
    for part, documents in parts.items():
        for order in permutations("ABCDE"):
            left = documents
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                failing = sum(f in d[0] for d in documents)
                only = sum(d[0] == {f} for d in documents)
                expected[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), only, sum(d[1] for d in gone), sum(d[2] for d in gone))
                totals[part, f] += len(gone)
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_filter_audit(spark, docs, rows):
    labels = {i: (int(i % 2 == 0), int(i % 5 == 0)) for i, *_ in rows if i % 4}
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(-1, None, None)], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(docs, table.union(table)).collect()}
    assert found == audit(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), table).count() == 0


def test_repeated_and_missing_ids_in_the_filter_audit(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (1, "c")], "doc_id long, text string").selectExpr("*", "'x' AS lang")
    assert sorted((r.doc_id or 0, r.failed >= 16) for r in filter_audit.failed_filters(docs).collect()) == [(0, False), (0, True), (1, False), (1, False), (1, False)]


def test_matrix_shards_share_one_dictionary(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 4000)
    matrix, dictionary = filter_audit.document_terms(docs, ["doc_id"])
    words, found, shards = {r.code: r.word for r in dictionary.collect()}, {}, matrix.collect()
    assert len(shards) > 10 and len(set(words.values())) == len(words)
    for shard in shards:
        ends, counts, terms = np.frombuffer(shard.ends, "<i4"), np.frombuffer(shard.counts, "<i4"), np.frombuffer(shard.terms, "<i8")
        for row, start, end in zip(shard.rows, [0, *ends], ends):
            found[row.doc_id] = {words[t]: n for t, n in zip(terms[start:end], counts[start:end])}
    assert found == {i: Counter(WORD.findall(text or "")) for i, text, *_ in rows}


def search(documents, items, k):
    terms = [(i, TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in documents]
    n_docs, n_terms = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    holders = Counter(x for _, t in terms for x in set(t))
    found = []
    for item, text in items:
        wanted = Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        scores = []
        for i, own in terms:
            tf, m = Counter(own), 25 + 75 * len(own) * n_docs // max(n_terms, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[x] + 1))) * (10**9 * tf[x] // (1000 * tf[x] + 8 * m)) for x, n in wanted.items() if tf[x])
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("items_at_once, width, cells, most", [(1024, 4096, 1 << 21, lexical_search.MOST_WEIGHT), (5, 3, 40, 9000)])
def test_lexical_search(spark, docs, rows, monkeypatch, items_at_once, width, cells, most):
    """Also with tiles so small that items, terms, documents and single weights are divided."""
    for name, value in (("ITEMS", items_at_once), ("WIDTH", width), ("CELLS", cells), ("MOST_WEIGHT", most), ("TASKS", 2)):
        monkeypatch.setattr(lexical_search, name, value)
    texts = [r[1] for r in rows if r[1]][::20] + [None, "", "A a a a", "nowhere", "é 漢字 12", "same " * 50]
    items = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "item_id long, text string, doc_id string")
    found = sorted(tuple(r) for r in lexical_search.rank_documents(docs, items, 4).collect())
    assert found == search([r[:2] for r in rows], list(enumerate(texts)), 4)


def test_lexical_search_on_ties_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "a b"), (2, "a b"), (9, "A,B"), (None, "a b"), (2, "a b"), (7, None), (8, "c"), (11, "d")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "b"), (None, "c"), ("q", None)], "item_id string, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.rank_documents(docs, items, 3).orderBy("item_id", "rank").collect()]
    assert found == [(None, 1, 8), ("q", 1, 2), ("q", 2, 2), ("q", 3, 5)]
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
