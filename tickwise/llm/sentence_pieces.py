"""SentencePiece ids of whole texts, and texts from ids.

A piece holds the marker of a space only at its start, so no piece reaches from one
marked word into the next. Each task therefore keeps a table of distinct marked words,
segments each once, and joins the ids back by position; the ids equal those of the
library for the whole text.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.chunks import ChunkTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Markers (a space, or the sign that stands for it in pieces) with the word they lead.
MARKED_WORD = "[ ▁]*[^ ▁]+|[ ▁]+"
#: Documents that pass from Python to Spark at once.
BATCH_DOCS = 512


def cuts_at_markers(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether the model marks the first word too, keeps all spaces and has no piece across markers."""
    crosses = any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.get_piece_size()))
    marks = model.encode("a", out_type=str)[0].startswith("▁")
    return marks and not crosses and model.encode("a") + model.encode(" b") == model.encode("a  b")


def chunk_table(model: sentencepiece.SentencePieceProcessor, at_markers: bool) -> ChunkTable:
    """Table of marked words. The library puts a marker before what it encodes, so each word goes without its own."""
    if not at_markers:
        return ChunkTable(lambda text: model.encode(text[1:]), None)
    space = model.piece_to_id("▁")
    return ChunkTable(lambda chunk: model.encode(chunk[1:]) if len(chunk) > 1 else [space], MARKED_WORD)


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, decoded``: the ids of every whole text and the text they decode to.

    No begin or end ids are added. Null and empty texts have no ids and decode to an empty
    text; repeated rows are encoded each. Other columns are not read. ``model_path`` is a
    file on the machine that starts the job; the tasks get its content (a model file is
    at most a few megabytes, whatever the data).
    """
    with open(model_path, "rb") as file:
        proto = file.read()
    at_markers = cuts_at_markers(sentencepiece.SentencePieceProcessor(model_proto=proto))
    shared = docs.sparkSession.sparkContext.broadcast(proto)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        table = chunk_table(model, at_markers)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(at, BATCH_DOCS)
                ids = [np.frombuffer(table.ids(f" {t.as_py()}" if t.as_py() else ""), "<u4").astype(np.int32) for t in part.column(1)]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))
                texts = pa.array([model.decode(i.tolist()) if len(i) else "" for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, texts], names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(convert, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")
