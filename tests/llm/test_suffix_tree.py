"""Suffix tree scores against a plain tree over dictionaries."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.llm import suffix_tree
from skein.llm.suffix_tree import DISCOUNT, PRIOR

SCHEMA = "doc_id long, text string, learn boolean, chunk string, n int"


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lower = lower.replace(space, " ")
    return [*filter(None, lower.split(" ")), None]


class PlainTree:
    """The same model by its definition: counts of all n-grams in one dictionary."""

    def __init__(self, texts, depth):
        self.depth, texts = depth, [words_of(t) for t in texts]
        self.counts = Counter(tuple(t[i : i + n]) for t in texts for n in range(1, depth + 2) for i in range(len(t) - n + 1))
        self.total, self.different = sum(map(len, texts)), sum(len(g) == 1 for g in self.counts)
        gains = Counter()
        for t in texts:
            for i in range(len(t)):
                for n in range(1, min(i, depth) + 1):
                    context = tuple(t[i - n : i])
                    gains[context] += round(256 * math.log(self.p(context, t[i], 1) / self.p(context[1:], t[i], 1)))
        self.states = {c for c, gain in gains.items() if gain > 0 and self.counts[c] > 1}

    def p(self, context, word, left_out=0):
        if not context:
            seen = self.counts[(word,)] - left_out
            return (seen - DISCOUNT if seen > 0 else DISCOUNT * self.different) / self.total if self.total else 1
        seen, whole = self.counts[(*context, word)] - left_out, self.counts[context] - left_out
        # A context outside the training text leaves everything to its suffix.
        return (max(seen, 0) + PRIOR * self.p(context[1:], word, left_out)) / (whole + PRIOR)

    def score(self, text):
        t, found = words_of(text), 0
        for i, word in enumerate(t):
            contexts = [tuple(t[i - n : i]) for n in range(min(i, self.depth), 0, -1)]
            found += math.log10(self.p(next((c for c in contexts if c in self.states), ()), word))
        return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    phrases = [[f"W{rng.randrange(30)}" for _ in range(4)] for _ in range(12)]
    made = [" ".join(w for _ in range(rng.randrange(40)) for w in rng.choice(phrases)[: rng.randrange(1, 5)]) for _ in range(150)]
    made += [None, "", " \t\n", "one", "One one ONE", "\u00c9t\u00e9 \u00e9t\u00e9\u00a0x", made[0], made[0], "long " * 3000 + "end"]
    rows = [(i, t, i % 3 != 1, "x", i) for i, t in enumerate(made)]
    return [*rows, (3, "repeated id", True, None, None), (None, "no id w1", None, None, None), (None, None, False, None, None)]


@pytest.mark.parametrize("depth, chunk", [(1, 6 << 20), (2, 2000), (3, 2000)])
def test_scores_equal_those_of_a_plain_tree(spark, rows, monkeypatch, depth, chunk):
    monkeypatch.setattr(suffix_tree, "CHUNK_BYTES", chunk)  # many chunks and hash ranges on little text
    monkeypatch.setattr(suffix_tree, "RANGE_BYTES", 5 * chunk)
    tree = PlainTree([t for _, t, learn, *_ in rows if learn], depth)
    assert any(len(s) == depth for s in tree.states)
    found = suffix_tree.score_documents(spark.createDataFrame(rows, SCHEMA), F.col("learn"), depth).collect()
    expected = []
    for i, text, *_ in rows:
        seen = [tree.counts[(w,)] for w in words_of(text)]
        base = sum(math.log10((c + 1) / (tree.total + tree.different + 1)) for c in seen)
        expected.append((-1 if i is None else i, len(seen), sum(c > 0 for c in seen), tree.total, base, tree.score(text)))
    found = [(-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found]
    for got, want in zip(sorted(found), sorted(expected), strict=True):
        assert got == pytest.approx(want, rel=1e-9)


def test_probabilities_add_up():
    tree = PlainTree(["a b c a b d", "a b c", "b a"], 2)
    for context in [(), ("a",), ("a", "b"), ("b", "a")]:
        known = sum(tree.p(context, w) for (w,) in [g for g in tree.counts if len(g) == 1])
        assert known + tree.p(context, "never seen") == pytest.approx(1)


def test_without_rows_or_training_text(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert suffix_tree.score_documents(docs.limit(0), F.col("learn")).count() == 0
    assert {r.score for r in suffix_tree.score_documents(docs, F.lit(False)).collect()} == {0.0}


def test_rare_contexts_of_a_large_corpus_are_learnt(spark):
    # "b" follows "a" in three texts, among four million other words.
    texts = [(i, t, True) for i, t in enumerate(["a b"] * 3 + ["filler " * 100_000] * 40)]
    docs = spark.createDataFrame([*texts, (100, "a b", False), (101, "b a", False)], "doc_id long, text string, learn boolean")
    scores = {r.doc_id: r.score for r in suffix_tree.score_documents(docs, F.col("learn")).collect()}
    # After "a" and "a b" the next token is known; only the first word is as rare as its count says.
    after_a = 3 / (3 + PRIOR)
    after_ab = (3 + PRIOR * after_a) / (3 + PRIOR)
    assert scores[100] == pytest.approx(math.log10(2.4 / 4_000_049) + math.log10(after_a) + math.log10(after_ab), abs=1e-4)
    assert scores[101] < scores[100] - 3
