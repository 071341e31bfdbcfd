"""Operators against plain versions of what they compute."""

import random

import pytest

from skein.llm import mixing, token_counts
from skein.llm.jobs import tokenizer_file


def shared_out(sizes, weights, most):
    """Targets by the rule as it reads: share by weight, stop full sources, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, whole = {}, sum(sizes.values())
    while len(full) < len(sizes):
        left, open_weight = whole - sum(full.values()), sum(weight[s] for s in sizes if s not in full)
        share = {s: left * weight[s] / open_weight for s in sizes if s not in full}
        above = [s for s in share if share[s] > most * sizes[s]]
        if not above:
            return full | share
        full |= {s: most * sizes[s] for s in above}
    return full


def test_mix_targets_equal_sharing_step_by_step(spark):
    rng = random.Random(8)
    for case in range(6):
        sizes = {s: rng.choice([0, 1, 7, 40, 900, 20_000]) for s in [None, "", "B", "a", "é", "z"][: case + 1]}
        sizes[None] = 500  # some words at all
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(table, (5, 2, 1), 3).collect()}
        assert found == pytest.approx(shared_out(sizes, (5, 2, 1), 3))


def test_long_pieces_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_KNOWN_CHARS", 1000)
    counter = token_counts.PieceCounter(tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(9)
    for _ in range(20):
        texts = ["".join(rng.choices("abcdefg日本語", k=400)) for _ in range(3)]
        assert counter.count(texts) == [len(ids) for ids in counter.library.encode(texts)]
        assert len(counter.known) <= len(counter.proven) + 3
