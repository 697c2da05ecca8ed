"""Token ids in Parquet, laid out for selective reads.

Ids are list columns with dictionary encoding; document ids, lengths and offsets are delta
encoded in columns of their own. Row groups and pages are kept small, and their indexes let
a reader fetch a few documents, or only lengths, without decoding the rest.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.session import read_table, scratch_path

END_ID = 0
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 2000
# Bytes of text that a task encodes at once (a longer text goes alone), and pieces after which a worker begins to forget those not met again.
SLICE_BYTES = 4 << 20
MEMO_PIECES = 100_000


def byte_class(chars: str) -> np.ndarray:
    """For each byte, whether it is one of these ASCII characters."""
    return np.isin(np.arange(256), list(chars.encode()))


WHITE_BYTES = byte_class(" \t\n\v\f\r")
BREAK_BYTES = byte_class("\t\n\v\f\r")
LETTER_BYTES = byte_class(string.ascii_letters)
MARK_BYTES = byte_class(string.punctuation.replace("'", ""))
# Words that the tokenizer's split pattern keeps whole, so that its merges can be applied directly.
WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+$"
# Byte-level vocabularies write printable bytes as themselves and number the others from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = np.arange(256, dtype="<u2")
BYTE_CHARS[[b for b in range(256) if b not in PRINTABLE]] = range(256, 512 - len(PRINTABLE))


def cut_texts(texts: pa.LargeStringArray) -> pa.LargeListArray:
    """Cuts each text into pieces that a byte-level tokenizer encodes alone as it does in the text.

    Such tokenizers always cut before white space that follows another character, between a single
    line break or tab and a letter, and between a letter and punctuation other than an apostrophe.
    Only some of these places are used: those at ASCII white space after an ASCII or two-byte
    character, and at ASCII punctuation, with ASCII and Latin letters.
    """
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = np.frombuffer(data or b"", dtype=np.uint8)[ends[0] : ends[-1]]
    solid = (text < 0x80) & ~WHITE_BYTES[text]
    solid[1:] |= (text[:-1] >= 0xC3) & (text[:-1] < 0xE0)
    # Two-byte letters up to U+023F; the signs for times and divided by stand among them.
    latin = (text[:-1] >= 0xC3) & (text[:-1] < 0xC9) & ~((text[:-1] == 0xC3) & ((text[1:] == 0x97) | (text[1:] == 0xB7)))
    begins, ends_letter = LETTER_BYTES[text], LETTER_BYTES[text]
    begins[:-1] |= latin
    ends_letter[1:] |= latin
    cut = np.zeros(len(text) + 1, dtype=bool)
    cut[1:-1] = (solid[:-1] & WHITE_BYTES[text[1:]]) | (ends_letter[:-1] & MARK_BYTES[text[1:]])
    cut[2:-1] |= solid[:-2] & BREAK_BYTES[text[1:-1]] & begins[2:]
    cut[ends - ends[0]] = True
    bounds = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(text))
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(bounds, ends - ends[0])), pieces)


def byte_letters(text: str) -> str:
    """The text as byte-level vocabularies write it: one character for each byte."""
    return BYTE_CHARS[np.frombuffer(text.encode(), dtype=np.uint8)].tobytes().decode("utf-16-le")


class PieceEncoder:
    """Encodes batches of texts, each distinct piece of them once, and remembers the ids of pieces.

    Tokenizers that normalize or cut in other places encode whole texts. Strings of special
    tokens count as ordinary text.
    """

    def __init__(self, tokenizer: str):
        self.spec = tokenizer
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(tokenizer)
        cut = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            not spec.get("normalizer") and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
            and not cut.get("add_prefix_space") and all(t["special"] for t in spec.get("added_tokens", []))
        )
        self.merges = self.tokenizer.model

    @classmethod
    def shared(cls, tokenizer: str) -> PieceEncoder:
        """The encoder of this worker process; later tasks find the pieces it has learnt.

        The class travels with the job and is one and the same in all tasks of a worker.
        """
        last = getattr(cls, "last", None)
        if last is None or last.spec != tokenizer:
            last = cls.last = cls(tokenizer)
        return last

    def piece_ids(self, pieces: pa.Array) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        if len(self.known) > MEMO_PIECES:
            self.older, self.known = self.known, {}
        names = pieces.to_numpy(zero_copy_only=False).tolist()
        missing = []
        for i, name in enumerate(names):
            if name not in self.known:
                if name in self.older:
                    self.known[name] = self.older[name]
                else:
                    missing.append(i)
        self.learn(pieces.take(pa.array(missing, pa.int64())))
        return list(map(self.known.__getitem__, names))

    def learn(self, pieces: pa.Array) -> None:
        """Applies the merges directly to words; encodes other pieces as texts."""
        is_word = pc.and_(pc.match_substring_regex(pieces, WORD), self.by_piece)
        words, merged = pieces.filter(is_word).to_pylist(), self.merges.tokenize
        letters = byte_letters("\n".join(words)).split(byte_letters("\n"))
        self.known.update((word, array("i", [t.id for t in merged(written)]).tobytes()) for word, written in zip(words, letters))
        for piece in pieces.filter(pc.invert(is_word)).to_pylist():
            self.known[piece] = array("i", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text, closed by ``end_id``; a null text is that id alone."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.by_piece:
            cut = cut_texts(texts)
        else:
            cut = pa.LargeListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int64()), texts)
        pieces = cut.flatten().dictionary_encode()
        ids = [*self.piece_ids(pieces.dictionary), np.int32(end_id).tobytes()]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        table = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
        # The last entry of the table follows the pieces of every text.
        after = np.cumsum(cut.value_lengths())
        found = table.take(pa.array(np.insert(pieces.indices.to_numpy(), after, len(ids) - 1)))
        starts = found.offsets.to_numpy()[np.append(0, after + np.arange(1, len(texts) + 1))]
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), found.values)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts have about ``SLICE_BYTES`` together."""
    read = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64)
    bounds = [0, *(np.flatnonzero(np.diff(read // SLICE_BYTES)) + 1).tolist(), batch.num_rows]
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield batch.slice(start, end - start)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Writes one row per document in ascending id order: ``shard, doc_id, offset, n_tokens, ids``.

    ``end_id`` closes each document, so an empty or null text is that id alone. ``offset`` counts
    the ids before the document in its shard; shards follow each other in id order. Null ids
    come first; rows that share an id follow each other in an order fixed by their text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    text_key = F.xxhash64("text")
    placed = (
        rows.repartitionByRange(F.col("doc_id"), text_key)
        .sortWithinPartitions(F.col("doc_id"), text_key)
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = PieceEncoder.shared(spec), 0
        for part in (part for batch in batches for part in slices(batch)):
            ids = encoder.encode(part.column("text"), end_id)
            lengths = ids.value_lengths().to_numpy().astype(np.int64)
            starts = offset + np.cumsum(lengths) - lengths
            offset += int(lengths.sum())
            columns = [part.column("shard"), part.column("doc_id"), pa.array(starts), pa.array(lengths), ids]
            yield pa.record_batch(columns, ["shard", "doc_id", "offset", "n_tokens", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    encoded = placed.mapInArrow(run, f"shard int, doc_id {kind}, offset long, n_tokens long, ids array<int>")
    options = {
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": PAGE_ROWS,
        **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "offset", "n_tokens")},
        "compression": "zstd",
    }
    encoded.write.options(**options).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before.

    Shard sizes come from the length column alone. They are broadcast: one small row for each task
    that wrote the files, so the ids are not shuffled.
    """
    stored = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")
    )
    return stored.join(F.broadcast(shards), "shard").select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = ids.flatten().to_numpy().view("<u4"), np.cumsum(np.append(0, ids.value_lengths().to_numpy()))
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.record_batch([*columns, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Writes the token files of ``docs`` to the shared work folder and reads them back.

    The tokenizer defaults to the byte-level one in the folder that ``TOKENIZER_DIR`` names.
    """
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(docs.sparkSession, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read from the token files."""
    return id_checksums(tokenized(read_table(spark, data_dir, "documents")))
