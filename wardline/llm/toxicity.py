"""Toxic passages found as the highest-scoring segments of a text.

Every word has a log-odds score between toxic and clean texts, under a Dirichlet prior that a word shares with all
words of the same stem. One pass over a text finds every maximal segment, whose scores sum higher than any part or
extension of it. An extreme-value fit to clean texts says how likely such a segment is by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardline.llm._text import SPACE, blocks, labelled_sample, map_texts, recoded, runs
from wardline.session import checkpoint_dir

STEM = 4  # leading letters that words of one stem share
PRIOR_DOCS = 2.0  # documents that the prior of a word counts for
MIN_Z = 3.0  # standard errors from which a log-odds score counts
SIGNIFICANT = 0.05  # segments this unlikely by chance, or less, are reported and speak for a toxic text
TOXIC_FROM = 0.7
REPEAT = 200  # words within which a word that comes again is no new evidence


@dataclass
class ToxicityModel:
    """Scores of words and of stems, the score of any other word, and the fit to clean texts."""

    words: dict[str, float]
    stems: dict[str, float]
    other: float
    prior: float  # the share of toxic documents
    location: float = 0.0
    spread: float = 1.0


NOTHING_LEARNED = ToxicityModel({}, {}, 0.0, 0.0)


def _letters(texts: pa.Array) -> tuple:
    """The words of all texts as lower-case letters, without other signs."""
    words = runs(texts, SPACE)
    return (*recoded(words, pc.replace_substring_regex(pc.utf8_lower(words.values), r"[^\p{L}]+", "")), words.rows)


def maximal_segments(place: list[int], before: list[float], after: list[float]) -> list[tuple]:
    """All maximal segments (score, first, last) of a sequence, given at its positive entries.

    ``before`` and ``after`` are the sums of all scores up to each positive entry, without it and with it. Each
    segment remembers the last one that began lower, so the search for it takes linear time in all.
    """
    found: list[tuple] = []  # (sum before, sum after, first, last, index of the last segment that began lower)
    for at, low, high in zip(place, before, after, strict=True):
        first, lower = at, len(found) - 1
        while True:
            while lower >= 0 and found[lower][0] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= high:
                found.append((low, high, first, at, lower))
                break
            low, _, first, _, below = found[lower]
            del found[lower:]
            lower = below
    return [(high - low, first, last) for low, high, first, last, _ in found]


def _segments(texts: pa.Array, model: ToxicityModel) -> tuple[list[list[tuple]], np.ndarray]:
    """The maximal segments and the number of words of each text."""
    codes, values, rows = _letters(texts)
    score = np.array([model.words.get(w, model.stems.get(w[:STEM], model.other)) if w else 0.0
                      for w in values.to_pylist()])
    scores = score[codes] if len(codes) else np.zeros(0)
    positive = np.flatnonzero(scores > 0)
    owner = np.searchsorted(rows, positive, side="right")
    order = np.lexsort([positive, codes[positive], owner])
    one, two = order[:-1], order[1:]
    again = (codes[positive[one]] == codes[positive[two]]) & (owner[one] == owner[two]) & (
        positive[two] - positive[one] < REPEAT)
    scores[positive[two[again]]] = model.other
    positive = np.flatnonzero(scores > 0)
    total = np.cumsum(scores)
    bounds = np.searchsorted(positive, rows)
    after, before = total[positive].tolist(), (total[positive] - scores[positive]).tolist()
    place = (positive - np.repeat(rows[:-1], np.diff(bounds))).tolist()
    return [maximal_segments(place[a:b], before[a:b], after[a:b]) if b > a else []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], np.diff(rows)


def _with_lowest_run(sample: DataFrame) -> DataFrame:
    """Adds ``run``, the lowest hash of any five words in a row: near copies mostly share it, other texts don't."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [t.lower().split() for t in batch.column("text").to_pylist()]
            lowest = [min(xxh64_intdigest(" ".join(w[i:i + 5])) >> 1 for i in range(max(1, len(w) - 4))) for w in words]
            yield batch.append_column("run", pa.array(lowest, pa.int64()))

    return sample.select("label", "text").filter("text is not null").mapInArrow(add, "label int, text string, run long")


def _log_odds(counts: DataFrame, prior: Column, share: float) -> DataFrame:
    """``odds`` of ``toxic`` against ``clean`` documents relative to all, with a prior toxic share, and its z-score."""
    toxic, clean = F.col("toxic") + PRIOR_DOCS * prior, F.col("clean") + PRIOR_DOCS * (1 - prior)
    odds = F.log(toxic / clean) - float(np.log(share / (1 - share)))
    return counts.withColumns({"share": toxic / (toxic + clean), "odds": odds, "z": odds / F.sqrt(1 / toxic + 1 / clean)})


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 docs_per_class: int = 10_000) -> ToxicityModel:
    """Learn from about ``docs_per_class`` toxic (1) and as many clean (0) documents.

    A word counts once for each document that has it, and near copies are one document. Four fifths of the documents give the log-odds, of which only
    those clearly off zero reach the driver; the clean ones among the rest give the extreme-value fit. Without words of
    both kinds nothing is learned, and the model finds every text clean with score 0.
    """
    checkpoint_dir(docs.sparkSession)
    kinds = {r["label"]: r["count"] for r in labels.filter(F.col(label).isin(0, 1)).groupBy(
        F.col(label).cast("int").alias("label")).count().collect()}
    if len(kinds) < 2:
        return NOTHING_LEARNED
    sample = _with_lowest_run(labelled_sample(docs, labels, key, text, label, docs_per_class)).dropDuplicates(
        ["label", "run"]).withColumn(
        "fit", F.pmod(F.xxhash64(F.lit(1), "run"), F.lit(5)) > 0).checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            codes, values, rows = _letters(texts)
            size = max(len(values), 1)
            pairs = np.unique(np.repeat(np.arange(len(texts)), np.diff(rows)) * np.int64(size) + codes)
            toxic = batch.column("label").to_numpy()[pairs // size]
            n = np.bincount(pairs % size, minlength=len(values))
            t = np.bincount(pairs % size, toxic, minlength=len(values)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([values, pa.array(t), pa.array(n - t)], ["word", "toxic", "clean"])

    words = sample.filter("fit").select("text", "label").mapInArrow(
        count, "word string, toxic long, clean long").filter("word != ''").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint()
    toxic, clean = words.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return NOTHING_LEARNED
    share = toxic / (toxic + clean)
    stems = _log_odds(words.groupBy(F.substring("word", 1, STEM).alias("stem")).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), F.lit(share), share)
    by_word = _log_odds(words.withColumn("stem", F.substring("word", 1, STEM)).join(
        stems.select("stem", F.col("share").alias("stem_share")), "stem"), F.col("stem_share"), share)
    telling = F.abs("z") >= MIN_Z
    known = by_word.filter(telling).select("word", "odds", "toxic", "clean").collect()
    rest = [1 - sum(r[c] for r in known) / n for c, n in (("toxic", toxic), ("clean", clean))]
    model = ToxicityModel(
        {r["word"]: r["odds"] for r in known},
        {r["stem"]: r["odds"] for r in stems.filter(telling & (F.col("odds") > 0)).select("stem", "odds").collect()},
        min(-0.01, float(np.log(max(rest[0], 0.01) / max(rest[1], 0.01)))), kinds[1] / (kinds[0] + kinds[1]))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks(batches, "text"):
            segments, words = _segments(texts, model)
            top = np.array([max((s[0] for s in found), default=0.0) for found in segments])
            yield pa.RecordBatch.from_pydict({"excess": top - np.log(np.maximum(words, 1))})

    clean_best = sample.filter("not fit and label = 0").select("text").mapInArrow(best, "excess double")
    quantiles = clean_best.agg(F.percentile("excess", F.array(F.lit(0.5), F.lit(0.9)))).first()[0]
    if quantiles:
        middle, high = (-float(np.log(-np.log(p))) for p in (0.5, 0.9))  # of the standard Gumbel distribution
        model.spread = max(1.0, (quantiles[1] - quantiles[0]) / (high - middle))
        model.location = quantiles[0] - middle * model.spread
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the toxic passages of every whole text.

    Returns the key, ``score`` (the probability that the text is toxic, from 0 to 1), ``predicted`` (1 from 0.7)
    and ``passages``: first and last word, score and how many such segments a clean text has by chance. A null or
    empty text has no passage and a low score. Equal texts get equal results; repeated rows each get a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            segments, words = _segments(texts, model)
            length = np.log(np.maximum(words, 1))
            scores, passages = np.empty(len(segments)), []
            for i, found in enumerate(segments):
                rarity = [(s - length[i] - model.location) / model.spread for s, _, _ in found]
                strong = [k for k, r in enumerate(rarity) if np.exp(-r) <= SIGNIFICANT]
                evidence = sum(rarity[k] for k in strong) if strong else max(
                    rarity, default=(-length[i] - model.location) / model.spread)
                chance = np.exp(np.clip(-evidence, -50, 50))
                scores[i] = model.prior / (model.prior + (1 - model.prior) * chance / SIGNIFICANT)
                passages.append([{"first_word": found[k][1], "last_word": found[k][2], "score": found[k][0],
                                  "by_chance": float(np.exp(-rarity[k]))} for k in strong])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32)),
                 pa.array(passages, pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()),
                                                        ("score", pa.float64()), ("by_chance", pa.float64())])))],
                ["id", "score", "predicted", "passages"])

    return map_texts(docs, key, text, run, "score double, predicted int, passages array<struct<first_word: int, "
                                           "last_word: int, score: double, by_chance: double>>")
