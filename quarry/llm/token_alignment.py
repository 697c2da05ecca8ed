"""Which tokens of two tokenizers end at the same places, and how often over all texts.

Exact copies are found first: texts are grouped by their whole content, each distinct text is
tokenized and aligned once, and its links count as often as it occurs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.common import row_parts
from quarry.llm.token_store import BYTE_CHARS, PieceEncoder
from quarry.operators.lineage import saved
from quarry.session import read_table

# Bytes of text that a task aligns at once, and links that it counts at once.
TEXT_BYTES, LINKS = 1 << 20, 1 << 20
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_level_tokens(spec: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary, which writes each byte as one character."""
    byte_of = {chr(c): b for b, c in enumerate(BYTE_CHARS)}
    vocabulary = Tokenizer.from_str(spec).get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for name, i in vocabulary.items():
        tokens[i] = bytes(byte_of.get(c, 0x3F) for c in name)
    return tokens


def sentence_piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of every id of a SentencePiece model; its space mark stands for a space."""
    pieces = SentencePieceProcessor(model_proto=model)
    return [
        bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
    ]


class SpaceEncoder:
    """Encodes texts with a SentencePiece model, each distinct word of a batch once.

    Texts begin with the space that the model would add. They are cut before each space that
    follows another character: no token of such a model reaches over that place.
    """

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.space = self.pieces.piece_to_id("▁")
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.by_word = not any("▁" in name.lstrip("▁") for name in names)

    def encode(self, spaced: pa.LargeStringArray) -> pa.LargeListArray:
        if not self.by_word:
            return pa.array([self.pieces.encode(t[1:]) or [self.space] for t in spaced.to_pylist()], pa.large_list(pa.int32()))
        _, ends, data = spaced.buffers()
        ends = np.frombuffer(ends, dtype=np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
        text = np.frombuffer(data or b"", dtype=np.uint8)[ends[0] : ends[-1]]
        cut = np.append(text == 0x20, True)
        cut[1:-1] &= text[:-1] != 0x20
        cut[ends - ends[0]] = True
        bounds = np.flatnonzero(cut)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(text)).dictionary_encode()
        # A lone space is the mark that the model puts before an empty text, which it leaves out.
        found = [ids or [self.space] for ids in self.pieces.encode([w[1:] for w in words.dictionary.to_pylist()], num_threads=1)]
        offsets = np.cumsum([0, *map(len, found)])
        table = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(np.fromiter(chain.from_iterable(found), "i4", offsets[-1])))
        ids = table.take(words.indices)
        return pa.LargeListArray.from_arrays(ids.offsets.take(pa.array(np.searchsorted(bounds, ends - ends[0]))), ids.values)


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (a) and a SentencePiece model (b), by batches of texts."""

    def __init__(self, spec: str, model: bytes):
        self.encoder, self.spaces = PieceEncoder.shared(spec), SpaceEncoder(model)
        self.a_bytes = pa.array(byte_level_tokens(spec), pa.large_binary())
        self.b_bytes = pa.array(sentence_piece_tokens(model), pa.large_binary())
        # Every id with each mark that can follow it: "," within a group, "|" and ";" at its ends.
        marked = [f"{i}{mark}" for table, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for i in range(len(table)) for mark in marks]
        self.marked = pa.array(marked, pa.large_binary())

    def faithful(self, tokens: pa.LargeListArray, names: pa.LargeBinaryArray, spaced: list[bytes]) -> list[bool]:
        """Whether the tokens of each text join to it."""
        joined = names.take(tokens.values)
        data, ends = memoryview(joined.buffers()[2] or b"").cast("B"), np.frombuffer(joined.buffers()[1], np.int64)[tokens.offsets.to_numpy()]
        return [data[a:b] == text for text, a, b in zip(spaced, ends[:-1].tolist(), ends[1:].tolist())]

    def align(self, texts: pa.Array) -> pa.StructArray:
        """``n_a, n_b, n_groups, groups_sha256, links`` of each text, as ``aligned_texts`` describes them."""
        before, between = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        spaced = pc.binary_join_element_wise(before, texts.cast(pa.large_string()), between)
        ids = self.encoder.encode(spaced, 0).cast(pa.large_list(pa.int32()))
        # The encoder closes each text with an id of its own.
        starts, inner = ids.offsets.to_numpy(), np.ones(len(ids.values), bool)
        inner[starts[1:] - 1] = False
        a = pa.LargeListArray.from_arrays(pa.array(starts - np.arange(len(starts))), ids.values.filter(pa.array(inner)))
        b, whole = self.spaces.encode(spaced), spaced.cast(pa.large_binary()).to_pylist()
        ok = np.array(self.faithful(a, self.a_bytes, whole), bool) & np.array(self.faithful(b, self.b_bytes, whole), bool)
        if not ok.all():
            empty = pa.scalar([], pa.large_list(pa.int32()))
            a, b = (pc.if_else(pa.array(ok), tokens, empty) for tokens in (a, b))
        return self.grouped(a, b)

    def grouped(self, a: pa.LargeListArray, b: pa.LargeListArray) -> pa.StructArray:
        a_ids, b_ids = a.flatten().to_numpy(), b.flatten().to_numpy()
        a_ends = np.cumsum(pc.binary_length(self.a_bytes).to_numpy()[a_ids])
        b_ends = np.cumsum(pc.binary_length(self.b_bytes).to_numpy()[b_ids])
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        # Of both tokenizers, the groups up to a token and the place of that token among all.
        a_place = np.arange(len(a_ids)) + np.append(0, np.flatnonzero(b_last) + 1)[np.cumsum(a_last) - a_last]
        b_place = np.arange(len(b_ids)) + np.append(np.flatnonzero(a_last) + 1, 0)[np.cumsum(b_last) - b_last]
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        order[a_place], order[b_place] = 2 * a_ids + a_last, 2 * (b_ids + len(self.a_bytes)) + b_last
        written = self.marked.take(pa.array(order))
        a_to = np.append(0, np.cumsum(a.value_lengths().to_numpy()))
        b_to = np.append(0, np.cumsum(b.value_lengths().to_numpy()))
        ends = np.frombuffer(written.buffers()[1], np.int64)[a_to + b_to].tolist()
        data = memoryview(written.buffers()[2] or b"")
        digests = [hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends[:-1], ends[1:])]
        groups = np.append(0, np.cumsum(a_last))[a_to]
        links = pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pa.array(self.pair(a_ids[a_last], b_ids[b_last])))
        counts = [pa.array(np.diff(x)) for x in (a_to, b_to, groups)]
        return pa.StructArray.from_arrays([*counts, pa.array(digests), links], ["n_a", "n_b", "n_groups", "groups_sha256", "links"])

    def pair(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        return a_ids.astype(np.int64) * len(self.b_bytes) + b_ids


def distinct_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``text_key, text, n``: every distinct text that is not empty, and how often it occurs.

    Copies are counted before the shuffle, so a text that makes up much of the table is no burden.
    """
    texts = docs.select(F.col(text_col).alias("text")).filter("text <> ''")
    return texts.groupBy("text").agg(F.count(F.lit(1)).alias("n")).select(text_key(F.col("text")).alias("text_key"), "text", "n")


def text_key(text):
    """SHA-256 of a text, by which rows find what was computed for it."""
    return F.unhex(F.sha2(text, 256))


def aligned_texts(texts: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Adds to ``text_key, n`` the alignment of each text.

    Both tokenizers read a space and the text. Places where tokens of both end cut them into groups;
    ``groups_sha256`` is the digest of all groups, ids of a and of b. ``links`` numbers the pair of
    tokens that end together, one for each group. A text that one tokenizer does not reproduce
    byte for byte has no tokens.
    """
    with open(a_file, encoding="utf-8") as file:
        spec = file.read()
    with open(b_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(spec, model)
        sized = ((batch, pc.binary_length(batch.column("text")).to_numpy()) for batch in batches)
        for part in (part for batch, sizes in sized for part in row_parts(batch, sizes, TEXT_BYTES)):
            found = aligner.align(part.column("text"))
            yield pa.record_batch([part.column("text_key"), part.column("n"), *found.flatten()], ["text_key", "n", *found.type.names])

    columns = "text_key binary, n long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
    return texts.mapInArrow(run, columns)


@dataclass(frozen=True)
class PairCounts:
    """How often each pair of tokens is linked, in ascending order of pairs, and whether its b token has no better one.

    Of two tokens that end together one is the end of the other, so there are at most as many pairs
    as both vocabularies have bytes: less than a million for the usual ones.
    """

    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray


def linked_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from row_parts(batch, batch.column("links").value_lengths().to_numpy(), LINKS)


def count_pairs(aligned: DataFrame, n_b_tokens: int) -> PairCounts:
    """Counts links over all texts, copies included; tasks add up their own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in linked_parts(batches):
            links = batch.column("links")
            times = np.repeat(batch.column("n").to_numpy(), links.value_lengths().to_numpy())
            pairs, place = np.unique(links.flatten().to_numpy(), return_inverse=True)
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(counts, place, times)
            yield pa.record_batch([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    total = aligned.select("n", "links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = total.toPandas().sort_values("pair")
    pairs, counts = found["pair"].to_numpy(dtype=np.int64), found["n"].to_numpy(dtype=np.int64)
    highest = np.zeros(n_b_tokens, np.int64)
    np.maximum.at(highest, pairs % n_b_tokens, counts)
    return PairCounts(pairs, counts, counts == highest[pairs % n_b_tokens])


def link_measures(aligned: DataFrame, known: PairCounts) -> DataFrame:
    """Per text: ``n_links``, those that are the best of their b token, and the sum of their counts."""
    kept = ["text_key", "n_a", "n_b", "n_groups", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in linked_parts(batches):
            links = batch.column("links")
            place = np.searchsorted(known.pairs, links.flatten().to_numpy())
            ends = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(values[place]))[ends]) for values in (known.best.astype(np.int64), known.counts)]
            columns = [*[batch.column(c) for c in kept], *map(pa.array, (np.diff(ends).astype(np.int64), *sums))]
            yield pa.record_batch(columns, [*kept, "n_links", "n_best", "count_sum"])

    columns = "text_key binary, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    return aligned.select(*kept, "links").mapInArrow(run, columns)


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the measures and ``groups_sha256`` for every row of ``docs``.

    Null and empty texts have no tokens: all measures are zero and the digest is empty. Repeated
    rows and ids each get their own row.
    """
    aligned = saved(aligned_texts(distinct_texts(docs, text_col), a_file, b_file), "aligned-texts", "zstd")
    n_b_tokens = SentencePieceProcessor(model_file=b_file).get_piece_size()
    measures = link_measures(aligned, count_pairs(aligned, n_b_tokens))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"))
    return rows.join(measures, "text_key", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece tokenizer on every document.

    The folder of tokenizers defaults to the one that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
