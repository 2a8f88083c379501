"""Pack tokenized documents into sequences of fixed length with little padding.

A document longer than a sequence is cut into full sequences and a rest. The histogram of
piece lengths, which has one row per possible length whatever the data, goes to a
cutting-stock plan; ranks within each length then give every piece its place.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.chunks import ChunkTable
from tickwise.llm.cutting_stock import cutting_plan
from tickwise.llm.frames import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
#: White space with the letters, or else the text, that follow: byte-level tokens never reach across its ends.
SPACED_WORD = rf"[{WHITE_SPACE}]*[^\W\d_]+(?!\w)|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
#: How byte-level vocabularies split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Fillings (length to count) with how often each occurs, for a histogram of lengths and the room in a sequence.
Plan = Callable[[dict[int, int], int], list[tuple[dict[int, int], int]]]
#: Documents that pass from Python to Spark at once.
BATCH_DOCS = 512
#: Pieces of one length that are ranked together.
RANKED_ROWS = 500


def cut_pattern(spec: dict) -> str | None:
    """``SPACED_WORD`` if the tokenizer allows that cut, else null for whole texts."""
    words = spec.get("pre_tokenizer") or {}
    spaced = any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", []))
    byte_level = words.get("type") == "ByteLevel" and words.get("use_regex") and not words.get("add_prefix_space")
    return SPACED_WORD if byte_level and not spec.get("normalizer") and not spaced else None


def encoder(text: str) -> Callable[[str], list[int]]:
    """Encode by the tokenizer file ``text``.

    Where a byte-level vocabulary numbers its tokens in merge order, tiktoken gives the same
    ids from it several times faster; any other file goes to the tokenizers library.
    """
    spec = json.loads(text)
    vocabulary, special = spec["model"].get("vocab"), {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    merged = [vocabulary.get("".join(m if isinstance(m, list) else m.split(" ")), -1) for m in spec["model"].get("merges", [])]
    if not cut_pattern(spec) or merged != sorted(merged) or min(merged, default=-1) < 0:
        tokenizer = Tokenizer.from_str(text)
        return lambda chunk: tokenizer.encode(chunk, add_special_tokens=False).ids
    # Vocabulary files write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda chunk: (fast.encode(chunk, allowed_special="all") if any(t in chunk for t in special)
                          else fast.encode_ordinary(chunk))


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 1024, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", short_first: bool = False) -> DataFrame:
    """``id, start, length, doc_tokens, ids``: every document's tokens in pieces.

    ``end_id`` closes each document, so null and empty texts give one piece of one id. All
    pieces but a document's last (with ``short_first``, its first) fill a sequence. ``ids`` holds little-endian unsigned
    32-bit ids. Repeated rows are tokenized each; other columns are not read.
    ``tokenizer_path`` is a file on the machine that starts the job.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    pattern = cut_pattern(json.loads(text))
    shared = docs.sparkSession.sparkContext.broadcast(text)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(encoder(shared.value), pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(at, BATCH_DOCS)
                ids = [table.ids(t.as_py() or "") + end for t in part.column(1)]
                early = [-(len(i) // 4) % sequence_tokens * short_first for i in ids]
                rows = [(k, max(s, 0), len(i) // 4, i[4 * max(s, 0):4 * (s + sequence_tokens)])
                        for k, i in enumerate(ids) for s in range(-early[k], len(i) // 4, sequence_tokens)]
                doc, start, total, piece = zip(*rows)
                length = pa.array([len(p) // 4 for p in piece], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), pa.array(start, pa.int64()), length,
                     pa.array(total, pa.int64()), pa.array(piece, pa.binary())],
                    names=["id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, start long, length long, doc_tokens long, ids binary")


def pack_pieces(pieces: DataFrame, sequence_tokens: int = 1024, plan: Plan = cutting_plan) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the tokens before it in its sequence.

    ``plan`` turns the histogram of lengths into fillings of a sequence and how often each occurs.

    Needs the columns ``id, start, length`` and keeps all others, which travel through one
    shuffle: drop those that the result does not need before packing.
    """
    pieces = stored(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    firsts, tables = 0, {}
    used = dict.fromkeys(counts, 0)
    for pattern, times in plan(counts, sequence_tokens):
        offset = 0
        for length, copies in pattern.items():
            tables.setdefault(length, []).append((used[length], copies, firsts, offset))
            used[length] += times * copies
            offset += length * copies
        firsts += times
    shared = pieces.sparkSession.sparkContext.broadcast({n: np.array(t, np.int64) for n, t in tables.items()})

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for n in np.unique(length).tolist():
                own = length == n
                table = shared.value[n]
                first, copies, begin, before = table[np.searchsorted(table[:, 0], rank[own], "right") - 1].T
                sequence[own] = begin + (rank[own] - first) // copies
                offset[own] = before + (rank[own] - first) % copies * n
            columns = [batch.column(c) for c in names] + [pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "offset"])

    parts = sum(counts.values()) // RANKED_ROWS + 1
    rows = pieces.withColumn("part", F.pmod(F.xxhash64("id", "start"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(rows.groupBy("length", "part").count(), "piece-counts")
    starts = stored(sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")),
                    "piece-ranks")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "start"))
    ranked = rows.join(starts, ["length", "part"]).withColumn("rank", F.col("before") + within - 1)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")
