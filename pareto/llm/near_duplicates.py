"""Near-duplicate documents, by a chosen-path set similarity join.

A document is its set of distinct five-word shingles.  Each of several
independent trees sends every set down to nodes that are named by chosen
minwise values of the set: similar sets mostly agree on such values and so meet
in a node, others part.  A node with few sets is compared exhaustively; a larger
one branches again, by one or two more minwise values that the node chooses.
Sets that look alike in a node are then compared in full.

Copies count once: sets with equal content are one node of the graph, however
many documents share it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from pareto.llm.components import connected_components
from pareto.llm.tables import stored, whole_groups, with_result
from pareto.llm.words import FOLDED_TOKENS, constants, hash_words, mix, text_slices, windows
from pareto.sources.tables import read_table

SHINGLE_WORDS = 5
#: Minwise values kept of each set, one byte each; they estimate similarity to within 0.032.
SKETCH = 128
#: A node of at most so many sets and shingles is compared exhaustively.
NODE_SETS, NODE_SHINGLES = 256, 1_000_000
#: A node that so many branchings have not made small is compared in blocks.
MAX_DEPTH = 6
#: The share of inner nodes that branch by two values, not one.
BRANCH_TWICE = 0.5


def trees_for(recall: float, similarity: float) -> int:
    """Trees needed so that a pair of the given similarity meets with probability ``recall``.

    In one tree, the chance q of still meeting after many branchings solves
    q = (1 + t) x - t x^2 with x = similarity * q and t = BRANCH_TWICE.  The pair
    must share the tree's root value first, so it meets with probability x.
    """
    t, s = BRANCH_TWICE, similarity
    q = ((1 + t) * s - 1) / (t * s * s)
    return math.ceil(math.log(1 - recall) / math.log(1 - s * q)) if 0 < q < 1 else 1


def _set_id(shingles: np.ndarray) -> np.ndarray:
    """128 bits that tell a set of shingles from all others."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)])


def _sketch(trees: int):
    """For each text: size of its set, the set's identity, a minwise value per
    tree, and the sketch."""
    factors = constants(SKETCH, 11)

    def compute(column: pa.Array) -> pa.Array:
        sizes, ids, roots, sketches = [], [], [], []
        for _, _, data, bounds in text_slices(column):
            shingles, first = windows(*hash_words(data, bounds, FOLDED_TOKENS), SHINGLE_WORDS)
            n = len(first) - 1
            size, identity = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            minima = np.zeros((n, SKETCH), np.uint64)
            for i in range(n):
                own = np.unique(shingles[first[i]:first[i + 1]])
                size[i] = len(own)
                identity[i] = _set_id(own)
            full = np.flatnonzero(np.diff(first))
            if len(full):
                for j in range(SKETCH):
                    minima[full, j] = np.minimum.reduceat(shingles * factors[j], first[full])
            minima = mix(minima)
            sizes.append(size)
            ids.append(identity)
            roots.append(minima[:, :trees].astype(np.int64, copy=True))
            sketches.append((minima >> np.uint64(56)).astype(np.uint8))
        size = np.concatenate([*sizes, np.zeros(0, np.int64)])

        def binary(rows: list[np.ndarray], width: int) -> pa.Array:
            flat = pa.py_buffer(b"".join(r.tobytes() for r in rows))
            return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(size), [None, flat]).cast(pa.binary())

        flat = pa.array(np.concatenate([r.ravel() for r in [*roots, np.zeros(0, np.int64)]]))
        offsets = pa.array(np.arange(len(size) + 1) * trees, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(size), binary(ids, 16), pa.ListArray.from_arrays(offsets, flat), binary(sketches, SKETCH)],
            ["size", "set_id", "roots", "sketch"])

    return compute


_SKETCH_TYPE = StructType([StructField("size", LongType()), StructField("set_id", BinaryType()),
                           StructField("roots", ArrayType(LongType())), StructField("sketch", BinaryType())])


def _nodes(sets: DataFrame) -> DataFrame:
    """``(node, set_id)`` for every node that is small enough to compare all of."""
    level = sets.select("set_id", "size", F.posexplode("roots").alias("tree", "root")) \
                .select("set_id", "size", F.xxhash64("tree", "root").alias("node"))
    small = None
    for depth in range(MAX_DEPTH + 1):
        counts = level.groupBy("node").agg(F.count("*").alias("n"), F.sum("size").alias("words")).where("n > 1")
        parts = F.ceil(F.greatest(F.col("n") / NODE_SETS, F.col("words") / NODE_SHINGLES))
        level = stored(level.join(counts.select("node", parts.alias("parts")), "node"), "nodes")
        done = level.where("parts = 1").select("node", "set_id")
        small = done if small is None else small.union(done)
        large = level.where("parts > 1")
        if large.isEmpty():
            return small
        if depth < MAX_DEPTH:
            def child(j: int):
                place = F.pmod(F.xxhash64("node", F.lit(j)), F.lit(SKETCH)).cast("int") + 1
                return F.xxhash64("node", F.lit(j), F.substring("sketch", place, F.lit(1)))

            twice = F.pmod(F.xxhash64("node", F.lit(-1)), F.lit(1000)) < int(1000 * BRANCH_TWICE)
            level = large.join(sets.select("set_id", "sketch"), "set_id").select(
                "set_id", "size", F.explode(F.when(twice, F.array(child(0), child(1))).otherwise(F.array(child(0)))).alias("node"))
    # Sets that agree on so many minwise values are compared block by block.
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    blocks = large.select("node", "set_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    pairs = blocks.where("own != other").select(
        F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "set_id")
    return small.union(pairs)


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row number that each of ``n`` rows is linked to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _alike(similarity: float):
    """Groups of sets that look alike within a node, named by their members, so
    that a group found in several trees is one group."""
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / SKETCH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, size = table["node"].to_numpy(), table["size"].to_numpy()
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
            left, right = [], []
            for d in range(1, len(node)):
                at = np.flatnonzero(node[d:] == node[:-d])
                if not len(at):
                    break
                at = at[np.minimum(size[at], size[at + d]) >= similarity * np.maximum(size[at], size[at + d])]
                for part in np.array_split(at, len(at) // 50_000 + 1):
                    near = part[(sketch[part] == sketch[part + d]).mean(axis=1) >= least]
                    left.append(near)
                    right.append(near + d)
            if not left or not sum(map(len, left)):
                continue
            label = _joined(len(node), np.concatenate(left), np.concatenate(right))
            members = np.flatnonzero(np.bincount(label, minlength=len(label))[label] > 1)
            ids = table["set_id"].take(pa.array(members))
            own = np.frombuffer(b"".join(ids.to_pylist()), np.uint64).reshape(-1, 2)
            total = np.zeros(len(node), np.uint64)
            np.add.at(total, label[members], mix(own[:, 0]))
            yield pa.RecordBatch.from_arrays([pa.array(mix(total)[label[members]].view(np.int64)), ids.combine_chunks()], ["team", "set_id"])

    return run


def _linked(numerator: int, denominator: int):
    """Links between the sets of each group, confirmed on the full sets.

    Each set is compared with all others of its group that are not yet known to
    be connected to it; every set is then linked to the first of its component.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "team"):
            team, ids = table["team"].to_numpy(), table["set_id"].to_pylist()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(team)) + 1, [len(team)]])
            out: tuple[list[bytes], list[bytes]] = ([], [])
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                sets = []
                for column in table["text"].slice(lo, hi - lo).chunks:
                    for _, _, data, bounds in text_slices(column):
                        shingles, first = windows(*hash_words(data, bounds, FOLDED_TOKENS), SHINGLE_WORDS)
                        sets += [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                size = np.array([len(s) for s in sets])
                first = np.concatenate([[0], np.cumsum(size)])
                codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
                label, seen = np.arange(hi - lo), np.zeros(codes.max(initial=0) + 1, bool)
                for i in range(hi - lo - 1):
                    if (label[i + 1:] == label[i]).all():
                        continue
                    own = codes[first[i]:first[i + 1]]
                    seen[own] = True
                    common = np.add.reduceat(seen[codes[first[i + 1]:]], first[i + 1:-1] - first[i + 1], dtype=np.int64)
                    seen[own] = False
                    near = i + 1 + np.flatnonzero(denominator * common >= numerator * (size[i] + size[i + 1:] - common))
                    for old in np.unique(label[near]):
                        label[label == old] = label[i]
                roots: dict[int, bytes] = {}
                for i, name in enumerate(label):
                    root = roots.setdefault(int(name), ids[lo + i])
                    if root != ids[lo + i]:
                        out[0].append(root)
                        out[1].append(ids[lo + i])
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in out], ["a", "b"])

    return run


def _marks(teams: DataFrame) -> np.ndarray:
    """A table of fixed size that marks the sets of all teams, and few others, by their first three bytes."""
    place = F.conv(F.hex(F.substring("set_id", 1, 3)), 16, 10).cast("int")
    bit = F.call_function("shiftleft", F.lit(1), place.bitwiseAND(F.lit(7)))
    found = teams.groupBy(F.shiftright(place, 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << 21, np.uint8)
    marks[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return marks


def _marked_texts(marks: Broadcast):
    """The texts whose set is marked, with its identity as in the sketches; the others are
    dropped here, before any text is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = [], []
            for lo, _, data, bounds in text_slices(batch.column("text")):
                shingles, first = windows(*hash_words(data, bounds, FOLDED_TOKENS), SHINGLE_WORDS)
                for i in np.flatnonzero(np.diff(first)):
                    own = _set_id(np.unique(shingles[first[i]:first[i + 1]])).tobytes()
                    place = int.from_bytes(own[:3], "big")
                    if marks.value[place >> 3] >> (place & 7) & 1:
                        rows.append(lo + int(i))
                        ids.append(own)
            yield pa.RecordBatch.from_arrays([batch.column("text").take(pa.array(rows, pa.int64())), pa.array(ids, pa.binary())], ["text", "set_id"])

    return run


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 85,
                    recall: float = 0.99999) -> DataFrame:
    """Connected groups of documents whose shingle sets have a Jaccard similarity
    of at least ``percent`` / 100.

    Returns ``(id, n_shingles, component_id, kept)``, one row per input row.
    ``component_id`` is the least id of the group; the document with that id is
    kept.  A null or empty text, or one of white space only, has no shingles and
    is alone.  Repeated rows belong to one group.  A null id never names a group
    unless all its ids are null.  A pair at the threshold meets with
    probability ``recall``, more similar pairs almost surely; what meets is
    decided exactly.
    """
    trees = trees_for(recall, percent / 100)
    given = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = stored(with_result(given, "s", _SKETCH_TYPE, _sketch(trees), keep=["id"]).select("id", "s.*"), "sketches")
    sets = stored(rows.where("size > 0").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("roots").alias("roots"), F.first("sketch").alias("sketch")), "sets")

    nodes = _nodes(sets).join(sets.select("set_id", "size", "sketch"), "set_id")
    teams = stored(nodes.select("node", "set_id", "size", "sketch").repartition("node").sortWithinPartitions("node")
                   .mapInArrow(_alike(percent / 100), "team long, set_id binary").distinct(), "teams")

    wanted = docs.sparkSession.sparkContext.broadcast(_marks(teams))
    named = given.select("text").mapInArrow(_marked_texts(wanted), "text string, set_id binary")
    texts = named.join(teams.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"])
    links = teams.join(texts, "set_id").select("team", "set_id", "text").repartition("team").sortWithinPartitions("team") \
                 .mapInArrow(_linked(percent, 100), "a binary, b binary")
    groups = connected_components(links).toDF("set_id", "component")
    member = sets.select("set_id", "id").join(groups, "set_id", "left").select(
        "set_id", "id", F.coalesce("component", "set_id").alias("component"))
    least = member.groupBy("component").agg(F.min("id").alias("component_id"))
    named_sets = member.join(least, "component").select("set_id", "component_id")
    full = rows.where("size > 0").select("id", "size", "set_id").join(named_sets, "set_id").select("id", "size", "component_id")
    alone = rows.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    return full.union(alone).select(F.col("id").alias(id), F.col("size").alias("n_shingles"), "component_id",
                                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it stands for the group."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
