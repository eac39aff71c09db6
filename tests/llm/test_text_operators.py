"""Text operators against brute force, public tokenizers and exact round trips. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardline.llm import _text, bpe, language_id, packing, quality_rank, quality_rules, search, sharding, simhash, substring, toxicity
from wardline.llm._surface import surface_counts
from wardline.llm.queries import judge_documents

ODD_TEXTS = [
    None, "", " \n\t ", "a", "Hello  World\n\n x", "É é — a　b  c   ", "a" * 3000, "it's we'll 123 ### $$$\t\tx \n",
    "日本語 テキスト  です。 ", "ΑΣ Σ İstanbul ½ ² <|endoftext|> don't", "same same same same same same", "x y z\nx y z\nx y z",
    "\x1c \x1d a\x85 b", "word " * 20_000,
]


def documents(spark, texts):
    """Documents with a repeated row, a null id and columns whose names the operators use themselves."""
    rows = [(i, t, "row", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here at all", "row", 1)],
                                 "doc_id long, text string, id string, at int")


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD_TEXTS).repartition(3).checkpoint()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_take_only_what_a_new_one_wins(spark, odd):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    placed = sharding.shard_records(many, "doc_id", "text", [1.0, 1.0, 2.0], [1.0, 1.0, 2.0, 1.0]).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in placed)
    sizes = Counter(r.shard for r in placed)
    assert 0.4 < sizes[2] / 4000 < 0.6
    for shard, n in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(n))
    got = sharding.shard_records(odd, "doc_id", "text", [1.0] * 4).collect()
    texts = {i: (t or "").encode() for i, t in enumerate(ODD_TEXTS)} | {None: b"no id here at all"}
    assert len(got) == len(ODD_TEXTS) + 2
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id])) for r in got)
    assert sharding.shard_records(odd.limit(0), "doc_id", "text", [1.0]).count() == 0


def test_byte_pairs_match_the_public_library_and_decode_to_the_text(odd):
    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(odd, path), path).collect()
    assert len(rows) == odd.count()
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or "" if row.doc_id is not None else "no id here at all"
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_packing_keeps_every_token_once_and_in_order(odd):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    library.encode_special_tokens = True
    pieces = packing.pack_documents(odd.dropDuplicates(["doc_id"]), tokenizer("word_bpe_49k.json"), window=256).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for key, own in by_document.items():
        own.sort(key=lambda p: p.start)
        text = ODD_TEXTS[key] or "" if key is not None else "no id here at all"
        ids = library.encode(text, add_special_tokens=False).ids + [1]
        assert [i for p in own for i in np.frombuffer(p.ids, "<u4").tolist()] == ids
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
        assert sum(p.length for p in own) <= 256


def test_windows_go_on_from_one_batch_to_the_next():
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    texts = [f"One sentence, number {i}. " * (i % 7) + "word " * (900 if i == 20 else 0) for i in range(60)]
    batches = [pa.record_batch({"id": list(range(i, i + 4)), "text": texts[i:i + 4]}) for i in range(0, 60, 4)]
    table, pattern = packing.load_word_merges(tokenizer("word_bpe_49k.json"))
    pieces = [p for b in packing.pack_batches(iter(batches), table, pattern, 256, 1, 7) for p in b.to_pylist()]
    by_document, sizes = defaultdict(list), Counter()
    for p in pieces:
        assert p["start"] == sum(map(len, by_document[p["id"]])) and p["offset"] == sizes[p["sequence_id"]]
        by_document[p["id"]].append(np.frombuffer(p["ids"], "<u4").tolist())
        sizes[p["sequence_id"]] += p["length"]
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids + [1]
        assert [t for part in by_document[i] for t in part] == ids
        assert {p["doc_tokens"] for p in pieces if p["id"] == i} == {len(ids)}
    assert list(sizes) == list(range(7, 7 + len(sizes))) and max(sizes.values()) <= 256
    assert min(list(sizes.values())[:-8]) > 128  # only the last window is cut into powers of two


def test_cuts_are_the_cheapest():
    draw = random.Random(1)
    for _ in range(200):
        positions = np.cumsum([0, *[draw.randint(1, 6) for _ in range(9)]]).tolist()
        costs = [0, *[draw.choice([0, 3, 9]) for _ in range(9)]]
        best = [0.0, *[math.inf] * 9]
        for j in range(1, 10):
            best[j] = min(best[i] + 10 + costs[j] for i in range(j) if positions[j] - positions[i] <= 10)
        cuts = packing.choose_cuts(positions, costs, 10)
        assert sum(10 + costs[c] for c in cuts[1:]) == best[9]
        cuts = packing.choose_cuts(positions, costs, 10, more=True)
        assert sum(10 + costs[c] for c in cuts[1:-1]) - positions[cuts[-2]] == min(
            best[i] - positions[i] for i in range(9) if positions[9] - positions[i] <= 10)


def test_languages_sum_over_all_segmentations(spark, odd):
    made = [(i, f"{w} " * 30, lang) for i, (w, lang) in enumerate(
        [("the house and water", "en"), ("das haus und wasser", "de")] * 20)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, tokenizer("piece_bpe_32k.model"))
    processor = language_id._vocabulary(model.vocabulary)[0]

    def brute(word, language):
        total = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - language_id.LONGEST_PIECE), end):
                piece = processor.piece_to_id(word[start:end])
                if piece or end - start == 1:
                    total[end] += total[start] * model.probability[piece or -1, language]
        return math.log(total[-1])

    words = ["water", "haus", "x", "unbelievable"]
    got = language_id.word_log_likelihoods(words, model)
    assert np.allclose(got, [[brute("▁" + w, k) for k in range(2)] for w in words])
    found = {r.doc_id: r for r in language_id.identify_language(odd, model).collect()}
    assert all(found[i].lang_pred == "und" for i in (0, 1, 2)) and found[3].lang_pred in ("en", "de")
    fresh = spark.createDataFrame([(1, "Water AND the house!"), (2, "wasser, UND das haus")], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.identify_language(fresh, model).orderBy("doc_id").collect()] == ["en", "de"]
    for letters in ("ႠႡႢႣႤႥႦႧႨႩ" * 4, "ꦲꦤꦕꦫꦏ" * 200):  # the vocabulary has none of these letters
        mixed = docs.limit(1).select("doc_id", F.lit(f"the house and {letters}").alias("text"))
        row = language_id.identify_language(mixed, model).first()
        assert row.lang_pred == "en" and 0.5 < row.score <= 1


def test_models_of_nothing_have_defined_results(spark, odd):
    docs = spark.createDataFrame([(1, "a few words", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    for known, labelled in ((docs.limit(0), labels), (docs, labels.limit(0)), (docs, labels)):
        tongues = language_id.fit_languages(known.filter("lang is null"), tokenizer("piece_bpe_32k.model"))
        found = language_id.identify_language(docs, tongues).collect()
        assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 2
        clean = toxicity.score_toxicity(docs, toxicity.fit_toxicity(known, labelled)).collect()
        assert [(r.score, r.predicted) for r in clean] == [(0.0, 0)] * 2
        good = quality_rank.score_quality(docs, quality_rank.fit_quality(known, labelled)).collect()
        assert [(round(r.score, 9), r.predicted) for r in good] == [(0.7, 1)] * 2
        assert judge_documents(known, labelled).count() == known.count()


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_documents_among_given_keys(spark, monkeypatch, limit):
    """By bitmaps, and by a join where they would be too large."""
    monkeypatch.setattr(_text, "BITMAPS_TOGETHER", limit)
    keys = [-70_000, -32_768, -1, 0, 1, 7, 8, 32_767, 32_768, 32_769, 99_999, 1 << 40, None]
    docs = spark.createDataFrame([(k, "t", 0) for k in [*keys, 7, *range(2, 7), 65_536]], "doc_id long, bits string, bucket int")
    picked = [-70_000, -1, 1, 7, 7, 32_768, 1 << 40, None, 55]
    found = _text.among(docs, spark.createDataFrame([(k,) for k in picked], "doc_id long"), "doc_id")
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == sorted([-70_000, -1, 1, 7, 7, 32_768, 1 << 40])


def test_rare_languages_are_learned_too(spark):
    draw = random.Random(8)
    own = [" ".join("".join(draw.choices("abcdefghijklmnop", k=7)) for _ in range(12)) for _ in range(210)]
    made = spark.createDataFrame([(2 * i + j, t, f"x{i:03}") for i, t in enumerate(own) for j in range(1 + (i < 200))],
                                 "doc_id long, text string, lang string")
    model = language_id.fit_languages(made, tokenizer("piece_bpe_32k.model"))
    rows = language_id.identify_language(made, model).join(made, "doc_id").collect()
    assert len(rows) == 410 and all(r.lang_pred == r.lang for r in rows)


def brute_segments(scores):
    """Maximal segments by definition: the best segment, then the same left and right of it."""
    best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return [*brute_segments(scores[:a]), (best[0], a, b - 1),
            *[(s, x + b, y + b) for s, x, y in brute_segments(scores[b:])]]


def test_segments_match_their_definition():
    draw = random.Random(2)
    for _ in range(300):
        scores = [draw.choice([-7, -4, -2, -1, 1, 3, 5]) + draw.random() / 100 for _ in range(12)]
        total = np.cumsum(scores)
        at = [i for i, s in enumerate(scores) if s > 0]
        got = toxicity.maximal_segments(at, [total[i] - scores[i] for i in at], [total[i] for i in at])
        want = brute_segments(scores)
        assert [(a, b) for _, a, b in got] == [(a, b) for _, a, b in want]
        assert np.allclose([s for s, *_ in got], [s for s, *_ in want])


def test_toxic_texts_are_found_among_new_ones(spark, odd):
    draw = random.Random(3)
    plain = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(300)]

    def text(toxic):
        words = [draw.choice(plain) for _ in range(60)]
        if toxic:
            words[20:26:2] = ["vileword", "nastyword", "vileword"]
        return " ".join(words)

    made = spark.createDataFrame([(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)],
                                 "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(made, made.filter("doc_id < 400"))
    rows = toxicity.score_toxicity(made.filter("doc_id >= 400"), model).join(made, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.97 * len(rows)
    passage = next(r for r in rows if r.toxic).passages[0]
    assert 15 <= passage.first_word <= 22 and 22 <= passage.last_word <= 30
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())


def test_surface_counts_match_a_plain_reading():
    texts = [t or "" for t in ODD_TEXTS if len(t or "") < 5000]
    got = surface_counts(pa.array(texts))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert [got[c][i] for c in ("words", "word_chars", "symbols", "dup_lines", "repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_quality_rules_and_ranks_tell_junk_from_prose(spark, odd):
    draw = random.Random(4)
    plain = ["".join(draw.choice("aeioulmnrst") for _ in range(6)) for _ in range(500)]
    made = spark.createDataFrame(
        [(i, " ".join(draw.choice(plain) + ("$$$" if i % 4 == 0 else "") for _ in range(50)), int(i % 4 != 0))
         for i in range(800)], "doc_id long, text string, quality int")
    ratio = quality_rules.trusted_ratio(made.filter("quality = 1 and doc_id < 400"), made)
    rules = quality_rules.apply_quality_rules(made, ratio).join(made, "doc_id").collect()
    assert all(r.kept == bool(r.quality) for r in rules)
    model = quality_rank.fit_quality(made, made.filter("doc_id < 400"))
    ranks = quality_rank.score_quality(made, model).join(made, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in ranks) >= 0.98 * len(ranks)
    assert [r.base_failed for r in quality_rules.apply_quality_rules(odd, ratio).filter("doc_id < 4").collect()] == [True] * 5
    assert quality_rank.score_quality(odd, model).filter("score between 0 and 1").count() == odd.count()


def test_the_quality_threshold_does_not_depend_on_the_sample(spark):
    draw = random.Random(7)

    def text(good):
        symbols = draw.gauss(8 if good else 12, 4)
        return " ".join(f"word{'$' * (i < symbols)}" for i in range(40))

    made = spark.createDataFrame([(i, text(i % 5 > 0), int(i % 5 > 0)) for i in range(4000)],
                                 "doc_id long, text string, quality int")
    for size in (5000, 400):
        model = quality_rank.fit_quality(made, made, docs_per_class=size)
        poor = quality_rank.score_quality(made, model).filter("predicted = 0").count()
        assert 0.12 < poor / 4000 < 0.28


def test_every_good_document_is_trusted(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 > 0, 1).otherwise(0).alias("quality"))
    ratio = quality_rules.trusted_ratio(docs.filter("doc_id % 10 > 0"), docs)
    want = quality_rules.apply_quality_rules(docs.limit(50), ratio).collect()
    got = {r.doc_id: r for r in judge_documents(docs, labels.union(labels.limit(100))).collect()}
    assert len(got) == 30_000 and all(got[r.doc_id] == r for r in want)


def brute_fingerprint(text, size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, odd):
    rows = simhash.near_duplicates(odd, shingle=3, distance=2).filter("doc_id is not null").collect()
    assert all(r.fingerprint == f"{brute_fingerprint(ODD_TEXTS[r.doc_id]):016x}" for r in rows)
    assert {r.component_id for r in rows if r.doc_id in (0, 1, 2)} == {0}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_no_close_pair_is_lost(spark, distance):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(300)}
    for p in list(prints):
        for _ in range(3):
            for _ in range(draw.randint(1, 4)):
                p ^= 1 << draw.randrange(64)
            prints.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance).collect()
    want = {frozenset((a, b)) for a in signed for b in signed if a < b and bin((a ^ b) & ((1 << 64) - 1)).count("1") <= distance}
    assert len(got) == len(want) and {frozenset(r) for r in got} == want


def test_repeated_passages_go_but_their_first_copy_stays(spark, odd):
    shared = ("One two three four five six. Seven eight nine ten eleven. Twelve thirteen fourteen fifteen sixteen. "
              "Seventeen eighteen nineteen twenty, then five more words follow.")
    made = spark.createDataFrame(
        [(1, f"Its own start here. {shared} And its own end.", "x"), (2, f"Another one begins.\n{shared} It ends too.", "x"),
         (3, "Nothing is shared here. Not at all. No.", "x"), (4, shared, "x"), (5, f"{shared} Between. {shared}", "x")],
        "doc_id long, text string, removed string")
    got = {r.doc_id: r for r in substring.remove_repeats(made).collect()}
    assert got[1].text.startswith("Its own start here. One two") and got[1].removed_sentences == 0
    assert (got[2].text, got[3].text, got[4].text) == ("Another one begins.\nIt ends too.", "Nothing is shared here. Not at all. No.", "")
    assert got[5].text == "Between. " and got[5].removed == "x"
    same = {r.doc_id: r.text for r in substring.remove_repeats(odd).collect()}
    assert all(same[i] == ODD_TEXTS[i] for i in range(len(ODD_TEXTS)))


def test_a_passage_inside_long_sentences_goes_and_a_short_notice_stays(spark):
    draw = random.Random(3)

    def words(n):
        return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))

    passage = ", ".join(words(9) for _ in range(7))
    notice = f"{words(8)}. {words(6)}."
    texts = [f"{words(20)} {passage} {words(20)}. {notice}" for _ in range(3)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in substring.remove_repeats(made).collect()}
    assert got[0] == texts[0]
    for i in (1, 2):
        assert got[i].endswith(notice) and got[i].startswith(texts[i][:140])
        assert len(got[i].split()) == len(texts[i].split()) - 45  # five whole clauses of nine words


@pytest.mark.parametrize("gap", [" ", ""])
def test_a_passage_within_one_sentence_goes(spark, gap):
    draw = random.Random(6)

    def words(n):
        letters = "abcdefghij" if gap else [chr(c) for c in range(0x4E00, 0x5E00)]
        return gap.join("".join(draw.choices(letters, k=6 if gap else 1)) for _ in range(n)) + gap

    copied, short, passage = words(101), words(30), words(50)
    texts = [copied, copied, short, short, *[words(40) + passage + words(40) for _ in range(20)], words(30) + passage * 2]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in substring.remove_repeats(made).collect()}
    assert [got[i].text for i in range(5)] == [copied, "", short, "", texts[4]]
    size = len(words(1))
    for i in range(5, len(texts)):
        assert got[i].removed_sentences == 1
        assert got[i].text.startswith(texts[i][:30 * size])
        assert len(texts[i]) - len(got[i].text) >= 25 * size
        assert i == 24 or (got[i].text.endswith(texts[i][-40 * size:]) and got[i].text.startswith(texts[i][:40 * size]))


def test_top_k_matches_brute_force_with_ties(spark):
    draw = np.random.default_rng(5)
    x = np.floor(256 * draw.normal(size=(400, 8)) * 0.2)
    x[100:250] = x[100]
    rows = [(i, [float(v) / 256 for v in row]) for i, row in enumerate(x)]
    rows += [(1000, None), (1001, [None] * 8), (1002, [math.nan] * 8), rows[7]]
    vectors = search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", 256)
    got = search.top_k(vectors.filter(F.col("id") % 50 == 0), vectors, 5)
    want = []
    for q in range(0, 400, 50):
        scores = x @ x[q]
        order = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(order)]
    assert sorted(map(tuple, got.collect())) == want
    assert search.top_k(vectors.limit(0), vectors, 5).count() == 0


def test_checksums_of_ids_are_of_little_endian_words(odd):
    path = tokenizer("byte_bpe_50k.tiktoken")
    row = bpe.encode(odd.filter("doc_id = 4"), path).select("ids", F.sha2("ids", 256).alias("digest")).first()
    assert row.digest == hashlib.sha256(np.frombuffer(row.ids, "<u4").astype("<u4").tobytes()).hexdigest()
