"""Document operators against brute force on small made-up rows: nulls, empty and long texts,
repeated rows, clashing column names and empty tables."""

import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import simhash
from quarry.llm.decontamination import _candidates, benchmark_overlap, item_windows
from quarry.llm.mixing import mix_sources
from quarry.llm.quality_classifier import classify_quality, quality_scores
from quarry.llm.quality_rules import RULES, cheapest_first, judge, text_counts
from quarry.llm.token_store import SLICE_BYTES, PieceEncoder, id_checksums, read_tokens, slices, write_tokens
from quarry.llm.toxicity import classify_toxicity, toxicity_scores
from quarry.session import read_table
from tests.oracle import data_dir

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, source string, size int, words string, fp string, score string"


def _text(*numbers):
    return " ".join(WORDS[n % 400] for n in numbers)


BASE = _text(*range(0, 380))
ROWS = [
    (1, BASE, "a"),
    (2, BASE, "a"),
    (2, BASE, "a"),
    (3, BASE + " extra", None),
    (4, None, "b"),
    (5, "", "b"),
    (6, " \t\n", None),
    (None, "One two\nthree four\nOne two\n" * 8, "b"),
    (7, _text(*range(50, 75), *range(3)), "ä"),
    (7, "Naïve ÉCOLE ### $$ <b>   “x” <|endoftext|>  end", "ä"),
    (8, _text(*(i * i for i in range(9000))), "Z"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1, "x", "y", "z") for r in ROWS], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_counts(docs):
    def counts(text):
        words, lines = _words(text), [x for x in (text or "").split("\n") if _words(x)]
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)

    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = Counter(tuple(r) for r in text_counts(docs).select(columns).collect())
    assert got == Counter((i, *counts(t)) for i, t, _ in ROWS)


def test_rule_order_never_changes_the_verdict(docs):
    counts = text_counts(docs)
    verdicts = [
        Counter((r.doc_id, r.n_words, r.rejected_by is None) for r in judge(counts, order).collect())
        for order in (list(RULES), list(RULES)[::-1], cheapest_first(counts))
    ]
    assert verdicts[0] == verdicts[1] == verdicts[2]
    assert len(cheapest_first(counts.limit(0))) == len(RULES)


def _fingerprint(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in _words(text)]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    prints = [_fingerprint(t) for _, t, _ in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    first = {g: min((r[0] for r, h in zip(ROWS, group) if h == g and r[0] is not None), default=None) for g in group}
    got = Counter((r.doc_id, r.fp % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == Counter((r[0], p, first[g]) for r, p, g in zip(ROWS, prints, group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_trie_nodes_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIR_ROWS", 40)
    random = np.random.default_rng(1)
    seeds = random.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = seeds[random.integers(0, 4, 200)] ^ (np.uint64(1) << random.integers(0, 12, 200).astype(np.uint64))
    keys = np.unique(np.concatenate([seeds, near, near ^ np.uint64(1 << 62)]))
    label = list(range(len(keys)))
    for _ in range(20):
        for i, k in enumerate(keys):
            close = np.flatnonzero(np.bitwise_count(keys ^ k) <= 2)
            label[i] = min(label[j] for j in close)
    frame = spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "fp long")
    roots = simhash.smallest_linked(simhash._links(simhash._deal_node_pairs(frame, 2))).collect()
    found = {r.node: r.root for r in roots}
    groups = {}
    for k, g in zip(keys.view(np.int64).tolist(), label):
        groups.setdefault(g, set()).add(found.get(k, k))
    assert all(len(g) == 1 for g in groups.values()) and len({*map(min, groups.values())}) == len(groups)


def test_smallest_linked_follows_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 200), (100, 200), (300, 300)], "a long, b long")
    got = {r.node: r.root for r in simhash.smallest_linked(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 200: 100}


def test_benchmark_overlap(spark, docs):
    items = [("x1", _text(*range(55, 70))), ("x10", _text(*range(55, 66))), ("s", "One, TWO three"), ("n", None), ("e", " ")]
    items += [("é", "naïve École"), ("none", _text(*range(399, 370, -1)))]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    windows = {}
    for name, text in items:
        words = pattern.findall((text or "").translate(lower))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(name)

    def overlap(text):
        words, hit, names = pattern.findall((text or "").translate(lower)), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= of
        return len(words), len(hit), tuple(sorted(names))

    bench = spark.createDataFrame(items, "item_id string, text string")
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in benchmark_overlap(docs, bench).collect())
    assert got == Counter((i, *overlap(t)) for i, t, _ in ROWS)
    assert sum(r.n_hit for r in benchmark_overlap(docs, bench.limit(0)).collect()) == 0


def test_windows_that_would_pass_the_end_are_no_candidates(spark):
    window = _text(*range(10))
    texts = [(1, f"x {window}"), (2, _text(*range(9))), (3, _text(*range(1, 10))), (4, _text(*range(1, 10), 50))]
    rows = spark.createDataFrame(texts, "doc_id long, text string").withColumn("text_key", F.xxhash64("text"))
    found = _candidates(rows, item_windows(spark.createDataFrame([("i", window)], "item_id string, text string"))).collect()
    assert [(r.of_id, [f.start for f in r.found]) for r in found] == [(1, [1])]


def test_mixing(spark, docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == len(ROWS) and all(0 <= r.copies <= 3 for r in rows)
    assert Counter(r["size"] for r in rows) == Counter(len(_words(t)) for _, t, _ in ROWS)
    many = spark.createDataFrame([(i, "w " * (i % 7 + 1), "abc"[min(i % 10, 2)]) for i in range(3000)], "doc_id long, text string, source string")
    mixed = mix_sources(many).toPandas()
    taken = (mixed["size"] * mixed.copies).groupby(mixed.target).sum()
    assert np.allclose(taken, taken.index, rtol=0.01)
    again = mix_sources(many.repartition(7)).toPandas()
    assert mixed.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_targets_equal_repeated_sharing(spark):
    sizes = {"a": 10, "b": 5000, "c": 300, "d": 40, None: 2000}
    rows = [(i, "w " * 10, s) for s, n in sizes.items() for i in range(n // 10)]
    weights = dict(zip(sizes, (5, 2, 1, 5, 2)))
    want, spare, open_sources = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while spare > 1e-6:
        share = spare / sum(weights[s] for s in open_sources)
        for s in open_sources:
            want[s] += share * weights[s]
        spare = sum(max(want[s] - 3 * sizes[s], 0) for s in open_sources)
        full = {s for s in open_sources if want[s] >= 3 * sizes[s]}
        want |= {s: 3.0 * sizes[s] for s in full}
        open_sources -= full
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = {r.source_size: r.target for r in mixed.select("source_size", "target").distinct().collect()}
    assert got == pytest.approx({sizes[s]: want[s] for s in sizes})


def test_mix_fills_what_a_long_document_leaves(spark):
    # One document of 500 words and many short ones: whichever comes first, the target is met to half a short one.
    rows = [(i, "w " * (500 if i < 5 else 2), s) for s in "ab" for i in range(400)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(3.0, 2.0)).toPandas()
    taken = (mixed["size"] * mixed.copies).groupby(mixed.target).sum()
    assert (abs(taken - taken.index) <= 1.01).all()


def test_token_files(spark, docs, tmp_root):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(docs, f"{tmp_root}/tokens", file)
    tokens = read_tokens(spark, f"{tmp_root}/tokens")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    want = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, _ in ROWS]
    rows = sorted(tokens.collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((i, tuple(ids)) for i, ids in want)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in want), key=lambda i: (i is not None, i))
    sums = Counter(r.ids_crc32 for r in id_checksums(tokens).collect())
    assert sums == Counter(zlib.crc32(np.array(ids, dtype="<u4").tobytes()) for _, ids in want)


def test_pieces_encode_as_in_their_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True
    atoms = [" ", "  ", "\n", "\n\n", "\t", "a", "Bc's", "'ll", "'", "!", "12", "\x1c", "\u3000", "\x85", "ß!", "×", "é", "日本", "\U000f0000"]
    texts = [None, "", *("".join(t) for t in itertools.product(atoms, repeat=3))]
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]
    assert PieceEncoder(spec).encode(pa.array(texts), 7).to_pylist() == want


def test_encoder_forgets_pieces_not_met_again(monkeypatch):
    monkeypatch.setitem(PieceEncoder.piece_ids.__globals__, "MEMO_PIECES", 100)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    want = [encoder.tokenizer.encode(f"often w{i}é.\nNew", add_special_tokens=False).ids for i in range(2000)]
    for i, ids in enumerate(want):
        assert encoder.encode(pa.array([f"often w{i}é.\nNew"]), 7).to_pylist() == [[*ids, 7]]
        assert len(encoder.known) + len(encoder.older) < 300 and " often" not in encoder.known and "often" in encoder.known


def test_slices_keep_every_row():
    texts = ["a" * (SLICE_BYTES // 3)] * 7 + [None, "", "b" * (3 * SLICE_BYTES), "c"]
    parts = list(slices(pa.record_batch([pa.array(texts)], ["text"])))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert len(parts) > 3 and all(part.num_rows for part in parts)


@pytest.mark.parametrize("classify, label", [(classify_quality, "quality"), (classify_toxicity, "toxic")])
def test_classifiers_score_every_odd_row(spark, docs, classify, label):
    long = spark.createDataFrame([(20, "Long " * 400_000, "a", 1, "x", "y", "z")], SCHEMA)
    rows = docs.unionByName(long).withColumns({label: F.lit("clash"), "x": F.lit("clash"), "label": F.lit("clash")})
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, 1), (5, 0), (8, None), (None, 1), (99, 1)], f"doc_id long, {label} int")
    scores = classify(rows, labels).collect()
    assert Counter(r["doc_id"] for r in scores) == Counter([*(r[0] for r in ROWS), 20])
    assert all(0 <= r["score"] <= 1 for r in scores)
    assert len({r["score"] for r in scores if r["doc_id"] in (4, 5)}) == 1
    assert classify(rows.limit(0), labels).count() == 0
    assert classify(rows, labels.limit(0)).count() == len(ROWS) + 1


@pytest.mark.parametrize("scores, label, fold", [(quality_scores, "quality", (4, 2)), (toxicity_scores, "toxic", (3, 1))])
def test_held_out_accuracy(spark, scores, label, fold):
    folder = data_dir("sf0.1")
    got = scores(spark, folder).toPandas()
    assert got.score.between(0, 1).all()
    assert (got.held_out == got.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % fold[0] == fold[1])).all()
    known = got[got.held_out].merge(read_table(spark, folder, "labels").toPandas(), on="doc_id")
    assert (known.predicted == known[label]).mean() > 0.97
