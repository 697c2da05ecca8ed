"""Probability of texts under a class-based bigram model.

Exchange clustering gives each frequent word the class that makes the training text likeliest. The
model multiplies the probability that a class follows another with that of the word in its class.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import id_remainder, row_parts, summed
from quarry.llm.token_store import slices
from quarry.operators.lineage import saved
from quarry.session import read_table

N_CLASSES, ROUNDS = 64, 10
# Words that make up at least this share of all tokens move in turn, rarer ones follow. There can't be more than 200,000 of the former.
EXCHANGE_SHARE = 5e-6
# Stands for the end of a text; no word holds white space.
END = "\n"
# Classes after the exchanged ones: the end, and words not seen in training.
END_CLASS, NEW_CLASS = N_CLASSES, N_CLASSES + 1
# The number of classes. Words seen once in training are written in a band of their own, with numbers higher by this.
BANDS = N_CLASSES + 2
# Tokens that the frequencies of all classes weigh in the choice of the next class.
PRIOR_TOKENS = 50.0
# Tokens, or neighbours of words, that a task works on at once.
PART_SIZE = 500_000


def lowered(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with A to Z in lower case; Arrow does this rightly only before a column is sliced."""
    return batch.set_column(batch.schema.get_field_index("text"), "text", pc.ascii_lower(batch.column("text")))


def split_words(part: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and how many each text has; a null text has none."""
    words = pc.ascii_split_whitespace(part.column("text").cast(pa.large_string()).fill_null(""))
    flat = words.flatten()
    filled = pc.not_equal(flat, "")
    before = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
    return flat.filter(filled), np.diff(before[np.append(0, np.cumsum(words.value_lengths().to_numpy()))])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: every token of the texts to learn from, the end included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(lowered(batch)) if part.num_rows):
            counts = split_words(part)[0].value_counts()
            yield pa.record_batch([counts.field("values").cast(pa.string()), counts.field("counts")], ["word", "n"])
            yield pa.record_batch([pa.array([END]), pa.array([part.num_rows])], ["word", "n"])

    return docs.filter("learn").select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def coded(docs: DataFrame, frequent: list[str]) -> DataFrame:
    """``block, start, doc_id, learn, codes, rare``: the tokens of each text, numbered as in ``frequent``.

    The first of ``frequent`` is the end, which closes each text. All other words share the next number
    and stand in ``rare``, in text order. A few megabytes of texts make a block, in which ``start`` tokens
    precede the text.
    """
    known, names = pa.array(frequent, pa.string()), ["block", "start", "doc_id", "learn", "codes", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in slices(lowered(batch)) if part.num_rows):
            words, lengths = split_words(part)
            words, ends = words.cast(pa.string()), np.cumsum(lengths)
            numbers = pc.index_in(words, known).fill_null(len(frequent)).to_numpy()
            codes, last = np.insert(numbers, ends, 0).astype("<i4"), np.cumsum(lengths + 1)
            rare = np.append(0, np.cumsum(numbers == len(frequent)))[np.append(0, ends)]
            starts, written = last - lengths - 1, codes.tobytes()
            yield pa.record_batch([
                pa.array(np.full(len(last), block)), pa.array(starts), part.column("doc_id"), part.column("learn"),
                pa.array([written[4 * a : 4 * b] for a, b in zip(starts.tolist(), last.tolist())], pa.binary()),
                pa.ListArray.from_arrays(pa.array(rare, pa.int32()), words.filter(pa.array(numbers == len(frequent)))),
            ], names)
            block += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"block long, start long, doc_id {kind}, learn boolean, codes binary, rare array<string>"
    return saved(docs.select("doc_id", "text", "learn").mapInArrow(run, columns), "coded-texts", "zstd")


def read_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all texts in a row, and how many each text has."""
    texts = batch.column("codes")
    return np.frombuffer(b"".join(texts.to_pylist()), "<i4"), pc.binary_length(texts).to_numpy() // 4


def text_parts(batches: Iterator[pa.RecordBatch], column: str = "codes", width: int = 4) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``PART_SIZE`` tokens, which take ``width`` bytes each in ``column``."""
    for batch in batches:
        yield from row_parts(batch, pc.binary_length(batch.column(column)).to_numpy() // width, PART_SIZE)


def neighbour_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word from rows ``word, ahead, other, n`` in the order of words."""
    waiting = None
    for batch in itertools.chain(batches, [None]):
        rows = pa.concat_batches([b for b in (waiting, batch) if b]) if batch or waiting else None
        if not rows:
            continue
        words, waiting = rows.column("word").to_numpy(), None
        if batch:  # the last word may go on in the next batch
            end = int(np.searchsorted(words, words[-1]))
            rows, waiting = rows.slice(0, end), rows.slice(end)
            words = words[:end]
        found, columns = np.unique(words), []
        ahead = rows.column("ahead").to_numpy(zero_copy_only=False)
        for side in (ahead, ~ahead):
            bounds = pa.array(np.append(np.searchsorted(words[side], found), side.sum()), pa.int32())
            columns += [pa.ListArray.from_arrays(bounds, rows.column(c).filter(pa.array(side))) for c in ("other", "n")]
        yield pa.record_batch([pa.array(found), *columns], ["word", "next", "next_n", "before", "before_n"])


def neighbours(texts: DataFrame, n_frequent: int) -> DataFrame:
    """``word, next, next_n, before, before_n``: how often each frequent word stands next to which.

    Words are numbered as in ``coded``, so no list is longer than ``n_frequent`` and one.
    """
    size = n_frequent + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            codes = read_codes(batch)[0].astype(np.int64)
            pairs, n = np.unique(np.append(0, codes[:-1])[: len(codes)] * size + codes, return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(n)], ["pair", "n"])

    rows = texts.filter("learn").select("codes").mapInArrow(run, "pair long, n long")
    first, second = F.expr(f"pair div {size}"), F.col("pair") % size
    sides = F.array(*(
        F.struct(word.alias("word"), F.lit(ahead).alias("ahead"), other.cast("int").alias("other"), "n")
        for word, other, ahead in ((first, second, True), (second, first, False))
    ))
    both = rows.groupBy("pair").agg(F.sum("n").alias("n")).select(F.inline(sides))
    lists = both.repartition("word").sortWithinPartitions("word").mapInArrow(
        neighbour_lists, "word long, next array<int>, next_n array<long>, before array<int>, before_n array<long>"
    )
    return saved(lists, "word-neighbours")


def information(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def best_class(own: int, after: np.ndarray, before: np.ndarray, itself: int, between: np.ndarray) -> int:
    """The class in which a word makes the text likeliest, all other words staying where they are.

    ``after`` and ``before`` count the classes next to the word, ``itself`` the times it follows itself,
    and ``between`` the transitions between classes with the word in class ``own``.
    """
    rest = between.copy()
    rest[own] -= after
    rest[:, own] -= before
    rest[own, own] += itself
    after, before = after.copy(), before.copy()
    after[own] -= itself
    before[own] -= itself
    held, diagonal = information(rest), np.diag(rest)
    gain = (information(rest + after) - held).sum(1) + (information(rest + before[:, None]) - held).sum(0)
    gain += information(diagonal + after + before + itself) + information(diagonal) - information(diagonal + after) - information(diagonal + before)
    # The word's neighbours have it next to them whatever its class.
    sizes = [(rest.sum(1) + before, after.sum() + itself), (rest.sum(0) + after, before.sum() + itself)]
    gain -= sum(information(total + n) - information(total) for total, n in sizes)
    gain = gain[:N_CLASSES]
    return int(np.argmax(gain)) if gain.max() > gain[own] + 1e-9 * abs(gain[own]) else own


def class_pairs(near: DataFrame, classes: np.ndarray) -> np.ndarray:
    """``[i, j]``: how often a word of class j follows one of class i."""

    def tally(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(BANDS**2, np.int64)
        for part in row_parts(batch, batch.column("next").value_lengths().to_numpy(), PART_SIZE):
            nexts = part.column("next")
            first = np.repeat(classes[part.column("word").to_numpy()], nexts.value_lengths().to_numpy())
            np.add.at(counts, first * BANDS + classes[nexts.flatten().to_numpy()], part.column("next_n").flatten().to_numpy())
        return counts

    return summed(near, tally, "long", BANDS**2).reshape(BANDS, BANDS)


def exchanged(near: DataFrame, n_frequent: int, rounds: int = ROUNDS) -> np.ndarray:
    """The class of each frequent word and of the rest, by moving words to better classes in turn.

    Each round moves every second word, so that words don't all follow each other at once.
    """
    classes = np.arange(n_frequent + 1) % N_CLASSES
    classes[0], classes[-1] = END_CLASS, NEW_CLASS
    for turn in range(rounds):
        between = class_pairs(near, classes)

        def moves(batches: Iterator[pa.RecordBatch], classes: np.ndarray = classes, between: np.ndarray = between, turn: int = turn) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for i, word in enumerate(batch.column("word").to_pylist()):
                    if 0 < word < n_frequent and word % 2 == turn % 2:
                        sides = [[batch.column(c)[i].values.to_numpy() for c in (side, f"{side}_n")] for side in ("next", "before")]
                        after, before = (np.bincount(classes[ids], n, BANDS).astype(np.int64) for ids, n in sides)
                        itself = int(sides[0][1][sides[0][0] == word].sum())
                        found.append((word, best_class(classes[word], after, before, itself, between)))
                yield pa.record_batch([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["word", "class"])

        changed = [(r["word"], r["class"]) for r in near.mapInArrow(moves, "word long, class long").collect()]
        classes = classes.copy()
        for word, found in changed:
            classes[word] = found
    return classes


def fitting_classes(group: np.ndarray, before: np.ndarray, after: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class in which each rare word makes the text likeliest, given the classes next to it.

    Each occurrence has the number of its word in ``group``, ascending from 0. A rare word hardly changes
    ``between``, the transitions between classes, so words are placed independently of each other.
    """
    if not len(group):
        return np.zeros(0, np.int64)

    def gains(held: np.ndarray, added: np.ndarray, column: np.ndarray) -> np.ndarray:
        sizes, which = np.unique(added, return_inverse=True)
        return np.stack([(information(held + k) - information(held)).T for k in sizes])[which, column]

    total = np.bincount(group)
    gain = np.zeros((len(total), N_CLASSES))
    for classes, held in ((after, between[:N_CLASSES]), (before, between[:, :N_CLASSES].T)):
        pairs, n = np.unique(group * BANDS + classes, return_counts=True)
        word, column = np.divmod(pairs, BANDS)
        gain += np.add.reduceat(gains(held, n, column), np.searchsorted(word, np.arange(len(total))))
        gain -= gains(held.sum(1, keepdims=True), total, np.zeros(len(total), np.int64))
    # Rare words would all meet in a class that is empty.
    gain[:, between[:N_CLASSES].sum(1) == 0] = -np.inf
    return gain.argmax(1)


def rare_words(texts: DataFrame, classes: np.ndarray, between: np.ndarray) -> DataFrame:
    """``block, place, seen`` of every token that is no frequent word; ``seen`` is its count in training times ``BANDS`` plus its class.

    All tokens of a word come together, those to learn from first. They are few, as the word is rare.
    """
    single = np.arange(BANDS**2)
    single = fitting_classes(single, *np.divmod(single, BANDS), between)

    # The classes next to a token to learn from, or -1, stand above the 31 bits of its place.
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            codes, lengths = read_codes(batch)
            at = np.flatnonzero(codes == len(classes) - 1)
            found, text = classes[codes], np.repeat(np.arange(len(lengths)), lengths)[at]
            places = at + (batch.column("start").to_numpy() - np.cumsum(lengths) + lengths)[text]
            # An end stands before each text: that of the text before or, for the first, of the last.
            near = np.where(batch.column("learn").to_numpy(zero_copy_only=False)[text], found[at - 1] * BANDS + found[at + 1], -1)
            yield pa.record_batch(
                [batch.column("rare").flatten(), pa.array(batch.column("block").to_numpy()[text]), pa.array(near.astype(np.int64) << 31 | places)],
                ["word", "block", "near"],
            )

    def place_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last = [], None
        for batch in itertools.chain(batches, [None]):
            rows = pa.Table.from_batches([*waiting, *([batch] if batch else [])], schema) if batch or waiting else None
            if not rows:
                continue
            rows, waiting = rows.combine_chunks(), []
            words, near = rows["word"].chunk(0), rows["near"].to_numpy() >> 31
            group = np.append(0, np.cumsum(pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)))
            end = len(group)
            if batch and near[-1] >= 0:  # the word may go on in the next batch
                end = int(np.searchsorted(group, group[-1]))
                waiting = rows.slice(end).to_batches()
            if not end:
                continue
            group, near = group[:end], near[:end]
            n, found = np.bincount(group, near >= 0).astype(np.int64), np.full(group[-1] + 1, NEW_CLASS)
            once, often = np.flatnonzero(n == 1), np.flatnonzero(n > 1)
            found[once] = single[near[(near >= 0) & (n[group] == 1)]]
            found[often] = fitting_classes(np.repeat(np.arange(len(often)), n[often]), *np.divmod(near[(near >= 0) & (n[group] > 1)], BANDS), between)
            if last and words[0].as_py() == last[0]:
                n[0], found[0] = last[1:]
            last = words[end - 1].as_py(), n[-1], found[-1]
            places = rows["near"].to_numpy()[:end] & (1 << 31) - 1
            yield pa.record_batch([rows["block"].chunk(0)[:end], pa.array(places, pa.int32()), pa.array((n * BANDS + found)[group])], ["block", "place", "seen"])

    schema = pa.schema({"word": pa.string(), "block": pa.int64(), "near": pa.int64()})
    rows = texts.select("block", "start", "learn", "codes", "rare").mapInArrow(occurrences, "word string, block long, near long")
    return rows.repartition("word").sortWithinPartitions("word", F.desc("near")).mapInArrow(place_words, "block long, place int, seen long")


def document_classes(texts: DataFrame, rare: DataFrame, seen: np.ndarray, classes: np.ndarray, n: int, v: int) -> DataFrame:
    """Per text: ``doc_id, learn, n_tokens, n_known, base_score, emission, classes``.

    ``seen`` counts the frequent words. ``emission`` adds up the logarithms of the tokens' counts,
    ``classes`` holds a byte for each token.
    """

    def logs(counts: np.ndarray) -> list[np.ndarray]:
        return [(counts > 0).astype(float), np.log10((counts + 1) / (n + v + 1)), np.log10(np.maximum(counts, 1))]

    # Rare words add nothing here, but below.
    values = [np.append(value, 0.0) for value in logs(seen)]
    written = np.where(np.append(seen == 1, False) & (classes != END_CLASS), classes + BANDS, classes).astype(np.uint8)
    sums = ["n_known", "base_score", "emission"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            codes, lengths = read_codes(batch)
            starts, data = np.cumsum(lengths) - lengths, written[codes].tobytes()
            columns = [pa.array(np.add.reduceat(value[codes], starts)) for value in values]
            texts = pa.array([data[a : a + k] for a, k in zip(starts.tolist(), lengths.tolist())], pa.binary())
            yield pa.record_batch([*[batch.column(c) for c in ("block", "start", "doc_id", "learn")], *columns, texts], ["block", "start", "doc_id", "learn", *sums, "classes"])

    def fill(found: pa.Table, texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("start").combine_chunks()
        lengths, place = pc.binary_length(texts["classes"]).to_numpy().astype(np.int64), found["place"].to_numpy()
        counts, chosen = np.divmod(found["seen"].to_numpy(), BANDS)
        data = np.frombuffer(b"".join(texts["classes"].to_pylist()), np.uint8).copy()
        data[place] = chosen + BANDS * (counts == 1)
        starts = texts["start"].to_numpy()
        text = np.searchsorted(starts, place, "right") - 1
        known, *scores = (texts[c].to_numpy() + np.bincount(text, value, len(starts)) for c, value in zip(sums, logs(counts)))
        data = data.tobytes()
        return pa.table([
            texts["doc_id"], texts["learn"], pa.array(lengths), pa.array(known.astype(np.int64)), *map(pa.array, scores),
            pa.array([data[a : a + k] for a, k in zip(starts.tolist(), lengths.tolist())], pa.binary()),
        ], ["doc_id", "learn", "n_tokens", *sums, "classes"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    marked = texts.select("block", "start", "doc_id", "learn", "codes").mapInArrow(
        mark, f"block long, start long, doc_id {kind}, learn boolean, n_known double, base_score double, emission double, classes binary"
    )
    columns = f"doc_id {kind}, learn boolean, n_tokens long, n_known long, base_score double, emission double, classes binary"
    return saved(rare.groupBy("block").cogroup(marked.groupBy("block")).applyInArrow(fill, columns), "classed-texts", "zstd")


def transitions(texts: DataFrame) -> np.ndarray:
    """``[i, j]``: log10 probability that class j follows class i, divided by the tokens of class j.

    A word seen once would be new without that text, so such words tell where new ones stand. The
    frequencies of all classes fill up what little is known of a rare class.
    """

    def tally(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(4 * BANDS**2, np.int64)
        for part in text_parts(iter([batch]), "classes", 1):
            found = np.frombuffer(b"".join(part.column("classes").to_pylist()), np.uint8).astype(np.int64)
            counts += np.bincount(np.append(END_CLASS, found[:-1]) * 2 * BANDS + found, minlength=4 * BANDS**2)
        return counts

    pairs = summed(texts.filter("learn").select("classes"), tally, "long", 4 * BANDS**2).reshape(2, BANDS, 2, BANDS).astype(float)
    counts = pairs.sum((0, 2))
    overall = counts.sum(0)
    sizes = np.maximum(overall, 1)
    counts[:, NEW_CLASS], counts[NEW_CLASS] = pairs[:, :, 1].sum((0, 2)), pairs[1].sum((0, 1))
    counts[NEW_CLASS, NEW_CLASS] = pairs[1, :, 1].sum()
    overall[NEW_CLASS] = pairs[:, :, 1].sum()
    overall[[NEW_CLASS, END_CLASS]] += 1
    prior = PRIOR_TOKENS * overall / overall.sum()
    with np.errstate(divide="ignore"):
        return np.log10((counts + prior) / (counts.sum(1, keepdims=True) + PRIOR_TOKENS)) - np.log10(sizes)


def score_texts(docs: DataFrame, learn: str = "learn", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Scores are log10 probabilities of the whole text and its end: ``score`` by the class model,
    ``base_score`` by add-one smoothed word frequencies. Both learn from the rows whose column
    ``learn`` is true. Null texts are empty, repeated rows count each time, and words that training has
    not seen count as one more word. Every word seen in training has the class that suits it best:
    frequent words move between classes in turn, then rare ones follow.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    counts = saved(word_counts(rows), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    most = {r["word"]: r["n"] for r in counts.filter((F.col("n") >= EXCHANGE_SHARE * n) | (F.col("word") == END)).collect()}
    seen = {END: most.pop(END, 0), **dict(sorted(most.items(), key=lambda r: (-r[1], r[0])))}
    texts = coded(rows, list(seen))
    near = neighbours(texts, len(seen))
    classes = exchanged(near, len(seen))
    rare = rare_words(texts, classes, class_pairs(near, classes))
    texts = document_classes(texts, rare, np.array(list(seen.values())), classes, n, v)
    follows = transitions(texts)
    kept = ["doc_id", "learn", "n_tokens", "n_known", "base_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = batch.column("emission").to_numpy().copy()
            for i, text in enumerate(batch.column("classes")):
                found = np.frombuffer(text.as_buffer(), np.uint8) % BANDS
                scores[i] += follows[np.append(END_CLASS, found[:-1]), found].sum()
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(scores)], [*kept, "score"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(run, f"doc_id {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "learn", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of the ids is held out of training."""
    held_out = F.coalesce(id_remainder("doc_id", 7) == 2, F.lit(False))
    scores = score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
