"""Tokenizer alignment, class-based scores and whitening on small made-up rows, against plain versions."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import class_model, token_alignment, whitening

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "  two  spaces \t\n tab ", "café naïve 中文 \U0001f600\U0001f600",
    "<|endoftext|> <s> </s> <unk>", "space mark ▁ inside", "12345 don't It's x", "word " * 3000, "x" * 20000, "The cat sat",
]


@pytest.fixture
def docs(spark):
    rows = [(i % 12, t, "s", 1, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, links int, text_key string")


def aligned_by_hand(texts):
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        names = token_alignment.byte_level_tokens(a.read()), token_alignment.sentence_piece_tokens(b.read())
    counts, found = Counter(), []
    for text in texts:
        ids = [a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)] if text else [[], []]
        if text and any(b"".join(n[i] for i in side) != (" " + text).encode() for n, side in zip(names, ids)):
            ids = [[], []]
        ends = [dict(zip(np.cumsum([len(n[i]) for i in side]).tolist(), range(1, len(side) + 1))) for n, side in zip(names, ids)]
        groups, last = [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            here = ends[0][end], ends[1][end]
            groups.append([side[p:q] for side, p, q in zip(ids, last, here)])
            last = here
        links = [(a[-1], b[-1]) for a, b in groups]
        counts.update(links)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found.append((len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if written else ""))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(na, nb, g, len(k), sum(counts[p] == best[p[1]] for p in k), sum(counts[p] for p in k), h) for na, nb, g, k, h in found]


def test_alignment_equals_aligning_each_text(docs):
    got = Counter(tuple(r) for r in token_alignment.align_tokenizers(docs, *FILES).collect())
    assert got == Counter((i % 12, *row) for i, row in enumerate(aligned_by_hand(TEXTS)))
    assert token_alignment.align_tokenizers(docs.limit(0), *FILES).count() == 0


def test_base_scores_and_counts_equal_counting_by_hand(docs):
    rows = docs.withColumn("learn", F.col("doc_id") % 4 != 1).withColumn("block", F.lit("clash"))
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "end"] for t in TEXTS]
    known = Counter(w for i, text in enumerate(words) if i % 12 % 4 != 1 for w in text)
    n = sum(known.values())
    expected = sorted(
        (i % 12, len(text), sum(w in known for w in text), n, round(sum(math.log10((known[w] + 1) / (n + len(known) + 1)) for w in text), 6))
        for i, text in enumerate(words)
    )
    found = class_model.score_texts(rows).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found)
    assert class_model.score_texts(rows.limit(0)).count() == 0
    unlearnt = class_model.score_texts(rows.withColumn("learn", F.lit(False))).collect()
    assert len(unlearnt) == len(TEXTS) and {(r["base_score"], r["n_known"]) for r in unlearnt} == {(0.0, 0)}


def test_a_word_moves_to_the_class_that_makes_the_text_likeliest():
    random = np.random.default_rng(1)
    text, classes = random.integers(0, 12, 400), random.integers(0, 4, 12)

    def between(classes):
        counts = np.zeros((class_model.BANDS, class_model.BANDS), np.int64)
        np.add.at(counts, (classes[text[:-1]], classes[text[1:]]), 1)
        return counts

    def likelihood(counts):
        return sum(class_model.information(c).sum() * sign for c, sign in ((counts, 1), (counts.sum(0), -1), (counts.sum(1), -1)))

    for word in range(12):
        moved = [np.where(np.arange(12) == word, k, classes) for k in range(class_model.N_CLASSES)]
        after = np.bincount(classes[text[1:][text[:-1] == word]], minlength=class_model.BANDS)
        before = np.bincount(classes[text[:-1][text[1:] == word]], minlength=class_model.BANDS)
        itself = int(((text[:-1] == word) & (text[1:] == word)).sum())
        got = class_model.best_class(int(classes[word]), after, before, itself, between(classes))
        scores = [likelihood(between(m)) for m in moved]
        assert scores[got] == pytest.approx(max(scores), abs=1e-6)


def test_neighbours_of_a_word_come_together_from_small_batches():
    random = np.random.default_rng(7)
    rows = pa.record_batch({
        "word": np.sort(random.integers(0, 9, 60)), "ahead": random.random(60) < 0.5,
        "other": pa.array(random.integers(0, 9, 60), pa.int32()), "n": random.integers(1, 5, 60),
    })
    expected = {}
    for r in rows.to_pylist():
        sides = expected.setdefault(r["word"], ([], []))
        sides[0 if r["ahead"] else 1].append((r["other"], r["n"]))
    for size in (1, 7, 60):
        batches = class_model.neighbour_lists(rows.slice(k, size) for k in range(0, 60, size))
        got = [r for batch in batches for r in batch.to_pylist()]
        assert [r["word"] for r in got] == sorted(expected)
        assert {r["word"]: tuple(list(zip(r[c], r[f"{c}_n"])) for c in ("next", "before")) for r in got} == expected


def test_long_texts_are_read_in_bounded_parts():
    codes = np.zeros(class_model.PART_SIZE // 4, "<i4").tobytes()
    parts = list(class_model.text_parts(iter([pa.record_batch({"codes": [codes] * 40})])))
    assert sum(part.num_rows for part in parts) == 40
    assert max(part.num_rows for part in parts) <= 5


def test_classes_foretell_the_next_word(spark):
    """Made-up sentences: an animal, a verb, a food. Held-out ones pair words that never met in training."""
    animals, verbs, foods = (["cat", "dog", "cow", "hen"], ["eats", "likes", "wants"], ["corn", "fish", "rice", "hay"])
    every = [f"{a} {v} {f}" for a in animals for v in verbs for f in foods]
    rows = [(i, " ".join(every[(i * 7 + k * 5) % 48] for k in range(6)), i % 5 != 0) for i in range(60)]
    scores = class_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).filter("not learn").collect()
    assert all(r["score"] > 0.7 * r["base_score"] for r in scores)


def test_rare_words_go_where_they_make_the_text_likeliest():
    random = np.random.default_rng(3)
    between = random.integers(0, 50, (class_model.BANDS, class_model.BANDS))
    group = np.sort(np.append(np.arange(20), random.integers(0, 20, 60)))
    before, after = random.integers(0, class_model.BANDS, (2, 80))
    found = class_model.fitting_classes(group, before, after, between)
    for word in range(20):
        scores = []
        for k in range(class_model.N_CLASSES):
            nexts, lasts = between.copy(), between.copy()
            np.add.at(nexts, (k, after[group == word]), 1)
            np.add.at(lasts, (before[group == word], k), 1)
            scores.append(sum(class_model.information(c).sum() for c in (nexts, lasts)) - class_model.information(nexts.sum(1)).sum() - class_model.information(lasts.sum(0)).sum())
        assert scores[found[word]] == pytest.approx(max(scores), abs=1e-6)


def test_rare_words_have_classes_by_their_neighbours(spark, monkeypatch):
    """Made-up sentences, as above, with an animal and a food that are equally rare."""
    monkeypatch.setattr(class_model, "EXCHANGE_SHARE", 0.03)
    animals, verbs, foods = (["cat", "dog", "cow", "hen"], ["eats", "likes", "wants"], ["corn", "fish", "rice", "hay"])
    every = [f"{a} {v} {f}" for a in animals for v in verbs for f in foods]
    texts = [" ".join(every[(i * 7 + k * 5) % 48] for k in range(6)) for i in range(60)] + ["newt eats corn cow likes figs"] * 8
    rows = [*((i, t, True) for i, t in enumerate(texts)), (100, "hen wants figs", False), (101, "hen wants newt", False)]
    scores = {r["doc_id"]: r for r in class_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    assert scores[100]["base_score"] == pytest.approx(scores[101]["base_score"])
    assert scores[100]["score"] > scores[101]["score"] + 0.5


def whitened_by_hand(vectors):
    x = np.floor(64 * np.array(vectors, dtype=float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    some = variances[::-1] > 1e-9
    return ((n * x - sums) / n) @ components[:, ::-1][:, some] / np.sqrt(variances[::-1][some]), ((n * x - sums) ** 2).sum(1), variances[::-1][some] / variances.sum()


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, x string")


def whitened(rows):
    vectors = whitening.whole_vectors(rows)
    return whitening.whiten(vectors, whitening.fit_whitening(vectors)).orderBy("vec_id", "component").toPandas()


def test_whitening_equals_a_dense_solver_and_leaves_out_broken_vectors(spark):
    random = np.random.default_rng(2)
    good = (random.normal(size=(40, 6)) @ random.normal(size=(6, 6))).astype("f4").tolist()
    good = good + good[:1] * 20
    broken = [None, [None] * 6, [1.0] * 5 + [math.nan], [math.inf] + [0.0] * 5, [1.0, 2.0], []]
    got = whitened(embeddings(spark, good + broken))
    white, deviation, explained = whitened_by_hand(good)
    assert len(got) == len(good) * 6 and set(got["n"]) == {40}
    assert np.abs(got["whitened"].to_numpy().reshape(-1, 6)) == pytest.approx(np.abs(white), abs=1e-9)
    assert got["deviation"].to_numpy()[::6].tolist() == deviation.tolist()
    assert got["explained"].to_numpy()[:6] == pytest.approx(explained) and got["identity_error"].max() < 1e-9


def test_whitening_of_equal_variances_and_of_flat_or_no_data(spark):
    corners = [[float(i == k) * sign for i in range(5)] + [3.0] for k in range(5) for sign in (1, -1)]
    got = whitened(embeddings(spark, corners))
    assert got["component"].max() == 5 and got["identity_error"].max() < 1e-9
    assert got["explained"].to_numpy() == pytest.approx(0.2)
    for rows in ([[1.0, 2.0]] * 3, [None], []):
        assert len(whitened(embeddings(spark, rows))) == 0
