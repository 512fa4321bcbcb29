"""Stores a corpus as token ids of which any one can be read on its own.

Ids are cut into chunks of eight bits.  The first level holds the lowest chunk of
every id, and a bitmap tells which ids go on in the next level; there they stand side by
side again, and so forth.  A directory counts the bitmap's ones before every block, so the
place of an id's next chunk is a matter of adding up one block at most.  Small ids take
about one byte, and nothing needs to be decoded to reach an id.

A store is a Parquet folder whose rows are *segments*: whole documents in the order of
their ids, as one byte string in this format, with a list of where each document begins.
Spark places, splits and reads the folder like any other table.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from pareto.llm.words import text_slices
from pareto.session import scratch_path, ship_package
from pareto.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Follows every document.
END_ID = 2
#: A segment ends with the document that fills it.
SEGMENT_TOKENS = 262_144
#: Text that is encoded together.
SLICE_BYTES = 4_000_000
#: Bits of a bitmap that share an entry of its directory.
BLOCK = 512
MAGIC = b"DAC1"


def pack(ids: np.ndarray) -> bytes:
    """The ids, none negative, as levels of chunks: a header with the length of each
    level, then per level its chunks, bitmap and directory."""
    rest = np.asarray(ids, np.uint32)
    lengths, parts = [], []
    while len(rest) or not lengths:
        more = rest > 0xFF
        bits = np.packbits(np.pad(more, (0, -len(more) % BLOCK)), bitorder="little")
        before = np.cumsum(np.bitwise_count(bits.reshape(-1, BLOCK // 8)).sum(axis=1), dtype=np.uint32)
        lengths.append(len(rest))
        parts += [(rest & 0xFF).astype(np.uint8), bits, np.concatenate([[0], before[:-1]]).astype("<u4") if len(before) else before]
        rest = rest[more] >> 8
    return struct.pack(f"<4sI{len(lengths)}I", MAGIC, len(lengths), *lengths) + b"".join(p.tobytes() for p in parts)


class Packed:
    """Ids in the format of ``pack``, read where they lie."""

    def __init__(self, data: bytes):
        magic, depth = struct.unpack_from("<4sI", data)
        if magic != MAGIC:
            raise ValueError("these bytes are no packed token ids")
        at = 8 + 4 * depth
        self.levels = []
        for n in struct.unpack_from(f"<{depth}I", data, 8):
            blocks = -(-n // BLOCK)
            chunks = np.frombuffer(data, np.uint8, n, at)
            bits = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + n)
            at += n + len(bits)
            self.levels.append((chunks, bits, np.frombuffer(data, "<u4", blocks, at)))
            at += 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def take(self, places: np.ndarray) -> np.ndarray:
        """The ids at these places; nothing else is decoded."""
        out, left, at = np.zeros(len(places), np.uint32), np.arange(len(places)), np.asarray(places, np.int64)
        for depth, (chunks, bits, before) in enumerate(self.levels):
            out[left] |= chunks[at].astype(np.uint32) << np.uint32(8 * depth)
            more = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            left, at = left[more], at[more]
            if not len(at):
                break
            # Ones of the block's bytes up to this place, less those from this place on.
            first = at // BLOCK * (BLOCK // 8)
            own = bits[first[:, None] + np.arange(BLOCK // 8)]
            inside = np.arange(BLOCK // 8) * 8
            keep = np.clip(at[:, None] % BLOCK - inside, 0, 8).astype(np.uint16)
            at = before[at // BLOCK].astype(np.int64) + np.bitwise_count(own & ((np.uint16(1) << keep) - np.uint16(1)).astype(np.uint8)).sum(axis=1, dtype=np.int64)
        return out

    def all(self) -> np.ndarray:
        """Every id, level by level."""
        out, left = np.zeros(len(self), np.uint32), np.arange(len(self))
        for depth, (chunks, bits, _) in enumerate(self.levels):
            out[left] |= chunks.astype(np.uint32) << np.uint32(8 * depth)
            left = left[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
        return out


#: Pieces of text that a worker remembers, and the longest of them.
KNOWN_PIECES, KNOWN_CHARS = 300_000, 32


def _bytes(*wanted: int) -> np.ndarray:
    return np.isin(np.arange(256), wanted)


_LETTER = _bytes(*range(0x41, 0x5B), *range(0x61, 0x7B))
#: All marks but the one that special tokens hold.
_MARK = _bytes(*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *b"{}~")
#: First bytes of characters that are surely no white space.
_VISIBLE = _bytes(*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5))


def token_borders(data: np.ndarray) -> np.ndarray:
    """Whether a token begins at each byte whatever stands around it: at a space before a
    visible character, and at a mark after a letter.  One entry more stands for the end."""
    begins = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    begins[:-2] = (before == 0x20) & _VISIBLE[after]
    begins[1:-1] |= _LETTER[before] & _MARK[after]
    return begins


class Encoder:
    """Encodes texts piece by piece, each different one once."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, list[int]] = {}

    def pieces(self, pieces: list[str]) -> list[list[int]]:
        """The token ids of each piece."""
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        found = dict(zip(new, (e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        ids = [found[p] if p in found else self.known[p] for p in pieces]
        self.known.update((p, own) for p, own in found.items() if len(p) <= KNOWN_CHARS)
        return ids

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text begins."""
        parts, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, _, data, bounds in text_slices(texts, SLICE_BYTES):
            begins = token_borders(data)
            begins[bounds] = True
            cuts = np.flatnonzero(begins)
            pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
            found = self.pieces(pieces.dictionary.to_pylist())
            first = np.concatenate([[0], np.cumsum([len(ids) for ids in found], dtype=np.int64)])
            flat = np.fromiter(chain.from_iterable(found), np.int32, first[-1])
            piece = pieces.indices.to_numpy()
            begin = np.concatenate([[0], np.cumsum(np.diff(first)[piece])])
            parts.append(flat[np.arange(begin[-1]) + np.repeat(first[piece] - begin[:-1], np.diff(begin))])
            counts.append(np.diff(begin[np.searchsorted(cuts, bounds)]))
        return np.concatenate(parts), np.cumsum(np.concatenate(counts))


#: One for each Python worker.
_encoder = lru_cache(maxsize=1)(Encoder)


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, end_id: int) -> Iterator[tuple]:
    """Shard, id and token ids of each document."""
    encoder = _encoder(vocabulary.value)
    for batch in batches:
        ids, first = encoder.texts(batch.column("text"))
        for row, (shard, i) in enumerate(zip(batch.column("shard").to_pylist(), batch.column("id").to_pylist(), strict=True)):
            yield shard, i, np.append(ids[first[row]:first[row + 1]], np.int32(end_id))


def _segments(vocabulary: Broadcast, end_id: int, id_type: pa.DataType):
    """Encodes a shard's documents, which come in order, and packs them into segments."""
    kind = pa.list_(pa.struct([("id", id_type), ("at", pa.int64()), ("n", pa.int64())]))

    def segment(shard: int, at: int, docs: list[tuple], held: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(held)
        listed = pa.array([[{"id": i, "at": a, "n": n} for i, a, n in docs]], kind)
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([at]), pa.array([len(ids)]), listed, pa.array([pack(ids)], pa.binary())],
                                          ["shard", "at", "n", "docs", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        docs: list[tuple] = []
        at = n = 0
        for shard, i, ids in _encoded(batches, vocabulary, end_id):
            docs.append((i, n, len(ids)))
            held.append(ids)
            n += len(ids)
            if n >= SEGMENT_TOKENS:
                yield segment(shard, at, docs, held)
                held, docs, at, n = [], [], at + n, 0
        if held:
            yield segment(shard, at, docs, held)

    return run


def write_tokens(docs: DataFrame, path: str, vocabulary: str, id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Encode whole texts with the vocabulary file and write them to ``path``, in ascending order of id.

    ``end_id`` follows each document; a null or empty text is that id alone.  Null ids
    come first, and rows with one id stand in an order that depends on their texts only.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    given = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = given.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    listed = ArrayType(StructType([given.schema["id"], StructField("at", LongType()), StructField("n", LongType())]))
    schema = StructType([StructField("shard", IntegerType()), StructField("at", LongType()), StructField("n", LongType()),
                         StructField("docs", listed), StructField("tokens", BinaryType())])
    pack_up = _segments(shared, end_id, to_arrow_type(given.schema["id"].dataType))
    ordered.select("id", "text", F.spark_partition_id().alias("shard")).mapInArrow(pack_up, schema).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store, ``start`` being the place of their first token in the whole corpus."""
    segments = spark.read.parquet(path)
    # One row for each shard, of which there are as many as tasks wrote the store.
    sizes = segments.groupBy("shard").agg(F.sum("n").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return segments.join(F.broadcast(starts), "shard").select((F.col("first") + F.col("at")).alias("start"), "n", "docs", "tokens")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "n_tokens", "ids_crc32", "ids"]
    for batch in batches:
        for start, docs, tokens in zip(*(batch.column(c) for c in ("start", "docs", "tokens")), strict=True):
            ids, own = Packed(tokens.as_py()).all().astype("<u4"), docs.values
            at, n = (own.field(c).to_numpy() for c in ("at", "n"))
            sums = pa.array([zlib.crc32(ids[a:a + k]) for a, k in zip(at, n, strict=True)], pa.int64())
            flat = pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([own.field("id"), pa.array(at + start.as_py()), pa.array(n), sums, flat], names)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32, ids)`` for every document of a store: the tokens of all
    documents before it, its own number, and its ids with a checksum of their bytes."""
    segments = read_segments(spark, path)
    key = segments.schema["docs"].dataType.elementType["id"]
    schema = StructType([key, *(StructField(c, LongType()) for c in ("start", "n_tokens", "ids_crc32")), StructField("ids", ArrayType(IntegerType()))])
    return segments.mapInArrow(_documents, schema)


def _at_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, places, tokens in zip(*(batch.column(c) for c in ("start", "places", "tokens")), strict=True):
            wanted = places.values.to_numpy()
            found = Packed(tokens.as_py()).take(wanted - start.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(wanted), pa.array(found.view(np.int32))], ["place", "token"])


def read_places(places: DataFrame, path: str) -> DataFrame:
    """``(place, token)`` for the different places of the corpus in the first column of ``places``,
    counted from 0.  Places that are null or outside the corpus have no row.

    A segment's row is joined once, with all places asked of it, and only these ids are read.
    """
    segments = read_segments(places.sparkSession, path)
    blocks = F.sequence(F.floor(F.col("start") / SEGMENT_TOKENS), F.floor((F.col("start") + F.col("n") - 1) / SEGMENT_TOKENS))
    index = segments.select("start", "n", F.explode(blocks).alias("block"))
    asked = places.select(F.col(places.columns[0]).cast("long").alias("place")).distinct().withColumn("block", F.floor(F.col("place") / SEGMENT_TOKENS))
    hits = asked.join(index, "block").where((F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + F.col("n")))
    by_segment = hits.groupBy("start").agg(F.collect_list("place").alias("places"))
    return segments.join(by_segment, "start").select("start", "places", "tokens").mapInArrow(_at_places, "place long, token int")


def document_tokens(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Writes all documents as token ids and reads from the store where each begins, its length and checksum."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, base_dir, "documents"), path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    found = read_documents(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
