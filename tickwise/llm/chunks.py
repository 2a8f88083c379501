"""Token ids of whole texts from a table of distinct chunks."""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Distinct chunks that a task remembers before it starts its table anew.
TABLE_ROWS = 1_000_000


class ChunkTable(dict):
    """Chunk of text to its ids (little-endian unsigned 32-bit), each segmented once.

    A text is cut by ``pattern`` into chunks that no token crosses; looking its chunks up
    and joining their ids by position gives the ids of the whole text.
    """

    def __init__(self, encode: Callable[[str], list[int]], pattern: str | None):
        self.encode, self.cut = encode, re.compile(pattern).findall if pattern else lambda text: [text]

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(chunk))
        if sys.byteorder == "big":
            ids.byteswap()
        ids = ids.tobytes()
        if len(chunk) < 100:
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if len(self) > TABLE_ROWS:
            self.clear()
        return b"".join(map(self.__getitem__, self.cut(text)))
