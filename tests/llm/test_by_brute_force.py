"""Sharding, preference fits, repeated passages and groups of near duplicates against their plain definitions. All texts are made up."""

from __future__ import annotations

import math
import random
import struct
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from wardline.llm import quality_rank, sharding, simhash, substring


def test_the_highest_score_takes_a_record(spark):
    weights = [1.0, 2.5, 0.5, 1.0]

    def score(key, shard):
        seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        u = ((xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 12) + 0.5) / 2 ** 52
        return weights[shard] / -math.log(u)

    keys = [*range(-50, 300), 1 << 40]
    rows = spark.createDataFrame([(k,) for k in keys], "id long").select("id", sharding.rendezvous_shard(F.col("id"), weights).alias("shard"))
    assert {r.id: r.shard for r in rows.collect()} == {k: max(range(4), key=lambda s: score(k, s)) for k in keys}


def test_preference_weights_have_the_lowest_loss():
    draw = np.random.default_rng(1)
    better, worse = draw.normal(0.4, 1, (300, 3)), draw.normal(0, 1, (300, 3))

    def loss(weights):
        return np.log1p(np.exp(-(better - worse) @ weights)).mean() + 0.5e-3 * weights @ weights

    found = quality_rank.fit_preferences(better, worse)
    assert all(loss(found) <= loss(found + step * direction) for step in (1e-3, -1e-3, 0.1, -0.1) for direction in np.eye(3))


def test_quality_is_learned_from_every_pair_of_labelled_documents(spark):
    """12,000 good texts and 40 poor ones. Weights and threshold agree with a fit to all pairs, each written out."""
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choice(["plain", "Words", "and", "more", "12", "x$"[:1 + (draw.random() < (0.2 if i < 12_000 else 0.7))]])
                         for _ in range(12)), int(i < 12_000)) for i in range(12_040)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(5)
    model = quality_rank.fit_quality(made, made)
    x = quality_rank.surface_features(pa.array([r[1] for r in rows]))
    assert np.allclose(model.mean, x.mean(axis=0)) and np.allclose(model.scale, x.std(axis=0) + 1e-3, atol=1e-6)
    z = (x - x.mean(axis=0)) / (x.std(axis=0) + 1e-3)
    want = quality_rank.fit_preferences(np.repeat(z[:12_000], 40, axis=0), np.tile(z[12_000:], (12_000, 1)))
    assert np.abs(z @ model.weights - z @ want).max() < 0.02
    assert abs((z @ model.weights < model.threshold).sum() - 40) <= 1


def test_sentences_in_any_later_copy_of_a_run_go(spark):
    draw = random.Random(6)
    pool = [" ".join("".join(draw.choices("abcdefghijk", k=6)) for _ in range(14)) + "." for _ in range(25)]
    texts = [draw.sample(pool, draw.randint(2, 9)) for _ in range(80)]
    seen, want = set(), {}
    for i, sentences in enumerate(texts):
        runs = list(zip(sentences, sentences[1:], strict=False))
        gone = {at + k for at, run in enumerate(runs) if run in seen for k in (0, 1)}
        seen.update(runs)
        want[i] = [s for at, s in enumerate(sentences) if at not in gone]
    assert sum(len(texts[i]) - len(kept) for i, kept in want.items()) > 50
    docs = spark.createDataFrame([(i, " ".join(s)) for i, s in enumerate(texts)], "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text.split(".") for r in substring.remove_repeats(docs, sentences=2).collect()}
    assert {i: [s.strip() + "." for s in parts if s.strip()] for i, parts in got.items()} == want


def test_groups_follow_chains_of_close_fingerprints(spark):
    draw = random.Random(9)
    base = [draw.choices("abcdefghijklmnop", k=120) for _ in range(12)]
    texts = []
    for words in base:
        for _ in range(5):
            words = words.copy()
            words[draw.randrange(len(words))] = draw.choice("qrs")  # each copy is changed a little more
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs, distance=4).collect()}
    group = {i: i for i in rows}
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    for _ in rows:
        for a, b in combinations(rows, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in rows.items()} == group
    assert 12 <= len(set(group.values())) < 60
