"""Near-copies by SimHash fingerprints and a self-join of binary tries.

A fingerprint has 64 bits, each the majority vote of the document's word shingles. Two
fingerprints that differ in at most ``max_bits`` bits agree entirely in one of
``max_bits + 1`` blocks, so fingerprints are grouped by each block's value. Within a
group the remaining bits form a binary trie, and pairs of its nodes are traversed
together from the root: a pair adds up the bits in which its nodes differ and is left
as soon as they exceed ``max_bits``.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.frames import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Fingerprints that one trie holds before its groups are split by further bits.
TRIE_ROWS = 4_096
#: Further bits that split a larger group into pairs of its trie's nodes.
SPLIT_BITS = 8
#: Node pairs of at most so many fingerprint pairs are compared directly.
LEAF_PAIRS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text: unsigned, 0 for a text without words (null included)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(functools.partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(bits, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a signed long) of every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a text of
    fewer than ``shingle_words`` words is one shingle. Other columns are not read.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                               np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(digest, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def trie_links(group: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions with equal ``group`` whose 64-bit values differ in 1 to ``max_bits`` bits.

    ``value`` must be sorted within equal ``group`` values. All groups' tries are
    traversed at once, level by level. A trie node is a range of positions.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.empty(0, np.int64)
    ends = np.r_[starts[1:], len(group)][:len(starts)]
    a0, a1, b0, b1, wrong = starts, ends, starts, ends, np.zeros(len(starts), np.int64)
    found = []
    for bit in range(63, -2, -1):
        leaf = ((a1 - a0) * (b1 - b0) <= LEAF_PAIRS) | (bit < 0)
        if leaf.any():
            width = (b1 - b0)[leaf]
            pairs = (a1 - a0)[leaf] * width
            node = np.repeat(np.arange(len(pairs)), pairs)
            k = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            i, j = a0[leaf][node] + k // width[node], b0[leaf][node] + k % width[node]
            differ = np.bitwise_count(value[i] ^ value[j])
            near = (i < j) & (differ <= max_bits) & (differ > 0)
            found.append((i[near], j[near]))
        a0, a1, b0, b1, wrong = (x[~leaf] for x in (a0, a1, b0, b1, wrong))
        if bit < 0 or not len(a0):
            break
        zeros = np.r_[0, np.cumsum((value >> np.uint64(bit)) & np.uint64(1) == 0)]
        am, bm, same = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0], a0 == b0
        children = [(a0, am, b0, bm, wrong), (am, a1, bm, b1, wrong), (a0, am, bm, b1, wrong + 1),
                    tuple(x[~same] for x in (am, a1, b0, bm, wrong + 1))]
        a0, a1, b0, b1, wrong = (np.concatenate(x) for x in zip(*children))
        keep = (a1 > a0) & (b1 > b0) & (wrong <= max_bits)
        a0, a1, b0, b1, wrong = (x[keep] for x in (a0, a1, b0, b1, wrong))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def spanning_links(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` positions the first one that the links ``(i, j)`` connect it with."""
    first = np.arange(size)
    while True:
        low = np.minimum(first[i], first[j])
        before = first.copy()
        np.minimum.at(first, i, low)
        np.minimum.at(first, j, low)
        first = first[first]
        if np.array_equal(first, before):
            return first


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct values in the column ``fingerprint``. Per trie a spanning
    forest comes back instead of all pairs: the same components, with fewer rows than
    fingerprints.
    """
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("fingerprint", lo), 64 - hi + lo)
                                .alias("bits")) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))))
    rows = prints.select("fingerprint", F.explode(blocks).alias("at")).select("fingerprint", "at.*")
    shared = rows.groupBy("block", "bits").count().where("count > 1")
    rows = rows.join(shared, ["block", "bits"])
    # The bits that follow the block choose a node; a large group is dealt out by pairs of
    # nodes that differ in few enough bits, so that every near pair meets somewhere.
    ends = F.element_at(F.array(*map(F.lit, edges[1:])), F.col("block") + 1) % 64
    node = F.expr("shiftrightunsigned(shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn), "
                  f"{64 - SPLIT_BITS})")
    masks = F.array(*(F.lit(m).cast("long") for m in range(1 << SPLIT_BITS) if m.bit_count() <= max_bits))
    pairs = F.transform(masks, lambda m: F.least("node", F.col("node").bitwiseXOR(m)) * (1 << SPLIT_BITS)
                        + F.greatest("node", F.col("node").bitwiseXOR(m)))
    rows = stored(rows.withColumn("turn", ends).withColumn("node", node)
                  .withColumn("pair", F.explode(F.when(F.col("count") > TRIE_ROWS, pairs)
                                                .otherwise(F.array(F.lit(-1).cast("long")))))
                  .select("fingerprint", F.xxhash64("block", "bits", "pair").alias("trie")), "tries")

    def join(_, table: pa.Table) -> pa.Table:
        group = table["trie"].to_numpy()
        value = table["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((value, group))
        group, value = group[order], value[order]
        first = spanning_links(*trie_links(group, value, max_bits), len(value))
        linked = first != np.arange(len(value))
        return pa.table({"a": value[linked].view(np.int64), "b": value[first[linked]].view(np.int64)})

    tasks = rows.count() // TRIE_ROWS * 8 + rows.sparkSession.sparkContext.defaultParallelism
    return (rows.withColumn("task", F.pmod("trie", F.lit(tasks)))
            .groupBy("task").applyInArrow(lambda key, table: join(key, table), "a long, b long"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``id, fingerprint, component``: every document with its group of near-copies.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component`` is the smallest id reachable over links, the row's own included. Every
    input row comes back once, repeated rows and null ids too (a null id never names a
    component unless the component has no other). Equal fingerprints are reduced to one
    before the join, so a text copied a million times costs one trie entry.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = (connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
             .withColumnRenamed("node", "fingerprint"))
    linked = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = linked.groupBy("root").agg(F.min("first").alias("component"))
    named = linked.join(names, "root").select("fingerprint", "component")
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that name their group of near-copies, with all their columns.

    Rows without an id cannot be told apart and are all kept.
    """
    groups = near_copy_groups(docs, id_col, text_col, shingle_words, max_bits)
    copies = groups.where("id != component").select(F.col("id").alias(id_col)).distinct()
    return docs.join(copies, id_col, "left_anti").select(docs.columns)
