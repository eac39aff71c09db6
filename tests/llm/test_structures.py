"""The filter audit, the nearest-neighbour forests and the prefix trie against brute force. All rows are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wardline.llm import filter_audit, forest, prefix_trie


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def failures(text, copied):
    """The letters of the filters that a text fails, one test after another."""
    found = words(text)
    tests = {
        "A": len(found) < 100, "B": 100 * len(set(found)) < 80 * len(found),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(set(text) & set("#$%&*|")), "E": copied,
    }
    return {name for name, failed in tests.items() if failed}


def test_filters_audited_in_every_order(spark):
    long = " ".join(f"word{i}" for i in range(150))
    texts = [None, "", long, long, long + " #", "SHOUT " * 120, "été " * 101, long.upper(), "x", "a | b", long, "　", long + " $"]
    rows = [(i, text, ("en", None, "")[i % 3], "row") for i, text in enumerate(texts)]
    rows += [rows[4], (None, long, "en", "row"), (None, "only here", None, "row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string").repartition(3)
    labels = [(2, 1, 0), (3, 1, 1), (3, 0, None), (5, None, 1), (7, 0, 1), (99, 1, 1), (None, 1, 1)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    groups = defaultdict(list)
    for i, text, lang, _ in rows:
        copied = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, *_ in rows)
        good, toxic = (any(row[0] == i and i is not None and row[c] == 1 for row in labels) for c in (1, 2))
        groups[lang or ""].append((failures(text or "", copied), good, toxic))
    want = {}
    for part, members in groups.items():
        share = Counter()
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                share[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in m[0] for m in members) - len(gone), sum(m[0] == {name} for m in members),
                    sum(m[1] for m in gone), sum(m[2] for m in gone)]
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(share[order[step - 1]])

    result = filter_audit.audit_filters(filter_audit.count_failures(docs, table), "ABCDE")
    got = {tuple(row)[:3]: list(row)[3:] for row in result.collect()}
    assert len(got) == 2 * 600
    assert got == want
    empty = filter_audit.count_failures(docs.limit(0), table.limit(0))
    assert filter_audit.audit_filters(empty, "ABCDE").count() == 0


def nearest_by_hand(vectors, query, k):
    scores = [(-sum(a * b for a, b in zip(vectors[query], x, strict=False)), i) for i, x in vectors.items() if i != query]
    return sorted(scores)[:k]


def test_small_forests_give_exact_neighbours_with_ties(spark):
    chance = random.Random(3)
    vectors = {i: [float(chance.randint(-2, 2)) for _ in range(4)] for i in range(200)}
    vectors |= {i: [1.0, 2.0, -1.0, 1.0] for i in range(200, 260)} | {260: [2.0, 1.0]}  # copies, and a short vector
    odd = [(300, None), (301, [0.0] * 4), (302, [1.0, None, 1.0, 1.0]), (303, [float("nan")] * 4), (304, [float("inf")] * 4),
           (305, []), (None, [1.0] * 4)]
    vectors = {i: x for i, x in vectors.items() if any(x)}
    rows = [(i, x, 0) for i, x in [*vectors.items(), *odd, (7, vectors.get(7, [1.0] * 4))]]
    stored = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int").repartition(3)
    clean = forest.clean_vectors(stored, "vec_id", "embedding")
    got = defaultdict(list)
    for row in forest.nearest(clean.filter("id % 20 = 0"), clean, 20).orderBy("query_id", "rank").collect():
        got[row.query_id].append((-row.score, row.vec_id))
    assert set(got) == {i for i in vectors if i % 20 == 0}
    assert all(found == nearest_by_hand(vectors, query, 20) for query, found in got.items())
    few = clean.filter("id < 3")
    assert forest.nearest(few, few, 20).count() == few.count() * (few.count() - 1)
    assert forest.nearest(clean.limit(0), clean, 5).count() == forest.nearest(clean, clean.limit(0), 5).count() == 0


def test_forests_recall_nine_tenths_where_they_skip_leaves(spark):
    chance = np.random.default_rng(5)
    x = chance.standard_normal((9000, 48)) * chance.uniform(0.5, 2, (9000, 1))  # no structure: the hardest case
    stored = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    clean = forest.clean_vectors(stored, "vec_id", "embedding").coalesce(1)
    found = defaultdict(set)
    for row in forest.nearest(clean.filter("id % 90 = 0"), clean, 20).collect():
        found[row.query_id].add(row.vec_id)
    scores = x[::90] @ x.T
    scores[np.arange(100), np.arange(0, 9000, 90)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(found[90 * i] & set(b.tolist())) / 20 for i, b in enumerate(best)]) >= 0.9


def test_queue_gives_leaves_of_all_trees_by_margin():
    margins = [[0.5, 9.0, -0.1], [-2.0, 0.3, 9.0]]  # two trees of four leaves
    assert sorted(forest.best_leaves(margins, 8)) == list(range(8))
    assert forest.best_leaves(margins, 3) == [5, 2, 3]


def trie_by_hand(conversations):
    """Every beginning with its members, and totals over all nodes that start with it."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(words(node[-1][1])) if node else 0
    return {
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if conversations[c] == node).encode()).hexdigest())
        for node, convs in members.items()}


@pytest.mark.parametrize("shards", [2, 30, 1 << 40])
def test_trie_of_shared_beginnings(spark, monkeypatch, shards):
    """With two shards nearly all nodes lie below the root alone; with very many, every node lies above."""
    monkeypatch.setattr(prefix_trie, "SHARDS", shards)
    monkeypatch.setattr(prefix_trie, "TURNS_TOGETHER", 2)
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 3)
    chance = random.Random(11)
    talks = {c: tuple((chance.choice(["user", ""]), chance.choice(["", "a b", "c\td  e"])) for _ in range(chance.randint(1, 4)))
             for c in range(-5, 120)}
    talks |= {c: (("user", "same"), ("bot", "long same answer")) for c in range(500, 560)}  # a third begins and ends alike
    talks[900] = tuple(("user", f"turn {i}") for i in range(40))
    rows = [(c, None if i == 0 else i, role or None, text or None, 0) for c, turns in talks.items()
            for i, (role, text) in enumerate(turns)]
    stored = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 0)],
                                   "conv_id long, turn int, role string, text string, depth int").repartition(4)
    talks[1000] = ()
    everyone = spark.createDataFrame([(c,) for c in [*talks, 1000, None]], "conv_id long")
    result = prefix_trie.prefix_trie(prefix_trie.number_turns(stored), everyone)
    got = [tuple(row) for row in result.collect()]
    want = trie_by_hand(talks)
    assert len(got) == len(want)
    assert set(got) == want
    assert prefix_trie.prefix_trie(prefix_trie.number_turns(stored.limit(0)), everyone.limit(0)).count() == 0


def test_queue_keeps_its_order_when_it_spills():
    chance = random.Random(2)
    queue, left, out = prefix_trie.SpillingQueue(10), [], []
    for i in range(500):
        entry = (chance.randint(0, 99), i)
        queue.push(entry)
        left.append(entry)
        if i % 3 == 0:
            assert queue.first() == min(left)
            left.remove(queue.pop())
    while queue.first():
        out.append(queue.pop())
    assert out == sorted(left)
