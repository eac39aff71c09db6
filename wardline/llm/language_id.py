"""Language identification with unigram pieces, summed over every way to segment a word.

The pieces come from a public SentencePiece vocabulary. Each language has a probability for every piece,
learned from labelled texts. A word's probability in a language is the sum over all its segmentations into
pieces, which a forward pass gives in one sweep; a text's is the product over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardline.llm._text import SPACE, blocks, class_shares, map_texts, row_sums, runs, sampled

WORD_MARK = "▁"  # stands before the first letter of a word in the vocabulary
LONGEST_WORD = 31  # letters; a longer run is scored in parts of this length
LONGEST_PIECE = 16
BASE = np.uint64(0x9E3779B97F4A7C15)
UNDETERMINED = "und"
TOGETHER = 8  # languages scored at once, which bounds the memory for any number of them


@dataclass
class LanguageModel:
    """``probability[piece, language]``; the last row is the probability of a letter outside the vocabulary."""

    languages: list[str]
    probability: np.ndarray
    vocabulary: str


def _prefix_hashes(words: list[str], width: int) -> np.ndarray:
    letters = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    hashes = np.zeros((width + 1, len(words)), dtype=np.uint64)
    for i in range(width):
        hashes[i + 1] = hashes[i] * BASE + letters[:, i] + np.uint64(1)
    return hashes


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[SentencePieceProcessor, np.ndarray, np.ndarray]:
    """The processor, the sorted hashes of its pieces and the piece behind each hash."""
    processor = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(processor.vocab_size())
           if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))
           and len(processor.id_to_piece(i)) <= LONGEST_PIECE]
    pieces = [processor.id_to_piece(i) for i in ids]
    hashes = _prefix_hashes(pieces, LONGEST_PIECE)[[len(p) for p in pieces], np.arange(len(pieces))]
    order = np.argsort(hashes)
    return processor, hashes[order], np.array(ids)[order]


def word_log_likelihoods(words: list[str], model: LanguageModel) -> np.ndarray:
    """For each word and language, the log of the summed probability of all segmentations."""
    _, known, piece_of = _vocabulary(model.vocabulary)
    lengths = np.array([len(w) + 1 for w in words])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    width = int(lengths[0])
    hashes = _prefix_hashes([WORD_MARK + words[i] for i in order], width)
    power = np.cumprod(np.concatenate([np.ones(1, dtype=np.uint64), np.full(width, BASE)]))
    # Divided at every letter by its largest value, whose logarithm adds up in ``size``: long words would vanish otherwise.
    forward = np.zeros((width + 1, len(words), len(model.languages)))
    forward[0] = 1.0
    size = np.zeros((width + 1, len(words)))
    for end in range(1, width + 1):
        live = int(np.searchsorted(-lengths, -end, side="right"))
        for start in range(max(0, end - LONGEST_PIECE), end):
            wanted = hashes[end, :live] - hashes[start, :live] * power[end - start]
            place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = np.flatnonzero(known[place] == wanted)
            reached = forward[start, :live] * np.exp(size[start, :live] - size[end - 1, :live])[:, None]
            forward[end, hit] += model.probability[piece_of[place[hit]]] * reached[hit]
            if start == end - 1 and len(hit) < live:
                missing = np.ones(live, dtype=bool)
                missing[hit] = False
                forward[end, :live][missing] += model.probability[-1] * reached[missing]
        largest = forward[end, :live].max(axis=1)
        forward[end, :live] /= largest[:, None]
        size[end, :live] = size[end - 1, :live] + np.log(largest)
    result = np.empty((len(words), len(model.languages)))
    result[order] = np.log(forward[lengths, np.arange(len(words))]) + size[lengths, np.arange(len(words))][:, None]
    return result


def _letter_runs(texts: pa.Array) -> tuple:
    """The words of the texts, and for the distinct ones their lower-case runs of letters."""
    words = runs(texts, SPACE)
    lower = pc.utf8_lower(words.values)
    if len(lower) and pc.max(pc.utf8_length(lower)).as_py() > LONGEST_WORD:
        lower = pc.replace_substring_regex(lower, r"(\p{L}{%d})" % LONGEST_WORD, r"\1 ")
    parts = pc.split_pattern_regex(lower, r"[^\p{L}]+")
    flat = parts.flatten().dictionary_encode()
    return words, flat.indices.to_numpy(), parts.offsets.to_numpy().astype(np.int64), flat.dictionary.to_pylist()


def fit_languages(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  docs_per_language: int = 2000) -> LanguageModel:
    """Learn piece probabilities from texts with a known language.

    Reads about ``docs_per_language`` documents of every label that occurs, chosen by a hash of the key. Pieces are counted
    as the vocabulary's own tokenizer cuts the words; a piece that a language lacks keeps a share of its frequency over all
    languages. Rows without a label are not used; without any label no language is known.
    """
    shares = class_shares(docs, F.col(lang), docs_per_language)
    if not shares:
        return LanguageModel([], np.zeros((1, 0)), vocabulary)
    names = sorted(shares)
    number = {name: k for k, name in enumerate(names)}
    chosen = docs.filter(sampled(F.col(lang), F.col(key), shares)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _vocabulary(vocabulary)[0]
        for batch, texts in blocks(batches, "text"):
            label = np.array([number[x] for x in batch.column("lang").to_pylist()])
            words, flat, offsets, letters = _letter_runs(texts)
            pieces = processor.encode(letters, num_threads=1)
            for k in np.unique(label):
                uses = np.bincount(words.codes[(label == k)[words.owner]], minlength=len(words.values))
                weight = np.bincount(flat, np.repeat(uses, np.diff(offsets)), minlength=len(letters))
                total = np.bincount([p for ids in pieces for p in ids],
                                    np.repeat(weight, [len(ids) for ids in pieces]), minlength=processor.vocab_size())
                found = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"lang": np.full(len(found), k), "piece": found, "n": total[found]})

    counts = chosen.mapInArrow(count, "lang long, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    size = _vocabulary(vocabulary)[0].vocab_size()
    seen = np.zeros((size + 1, len(names)))
    for row in counts.toLocalIterator():
        seen[row["piece"], row["lang"]] = row["n"]
    overall = seen.sum(axis=1, keepdims=True) + 0.1
    prior = 1000.0 * overall / overall.sum()
    return LanguageModel(names, (seen + prior) / (seen.sum(axis=0) + 1000.0), vocabulary)


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the key, ``lang_pred`` and ``score``, the language's share of the summed likelihoods. Case,
    digits and punctuation do not count. A null text or one without a letter gets ``und`` with score 0;
    a tie goes to the first language in alphabetical order. Repeated rows each get a result. A model without languages
    finds every text undetermined.
    """
    if not model.languages:
        return docs.select(key, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            words, flat, offsets, letters = _letter_runs(texts)
            real = [i for i, w in enumerate(letters) if w]
            total = np.zeros((len(texts), len(model.languages)))
            for k in range(0, len(model.languages), TOGETHER):
                few = LanguageModel(model.languages[k:k + TOGETHER], model.probability[:, k:k + TOGETHER], model.vocabulary)
                scores = np.zeros((len(letters), len(few.languages)))
                for first in range(0, len(real), 20_000):
                    part = real[first:first + 20_000]
                    scores[part] = word_log_likelihoods([letters[i] for i in part], few)
                total[:, k:k + TOGETHER] = row_sums(row_sums(scores[flat], offsets)[words.codes], words.rows)
            lettered = np.zeros(len(letters), dtype=np.int64)
            lettered[real] = 1
            some = row_sums(row_sums(lettered[flat], offsets)[words.codes], words.rows) > 0
            best = total.argmax(axis=1)
            share = 1.0 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names = np.array([*model.languages, UNDETERMINED], dtype=object)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names[np.where(some, best, -1)], pa.string()),
                 pa.array(np.where(some, share, 0.0))], ["id", "lang_pred", "score"])

    return map_texts(docs, key, text, predict, "lang_pred string, score double")
