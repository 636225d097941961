"""Words of whole texts as Arrow arrays, for operators that compare the words themselves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dosewise.llm.words import text_buffers

# every ASCII character but letters and digits becomes a blank, A-Z become a-z
TERMS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def words_of(column: pa.Array, table: bytes | None = None) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column and the bounds of each row's words; null has none.

    Words are runs of characters other than space and U+0009 to U+000D. ``table``
    maps the bytes of the texts first, as ``bytes.translate`` does.
    """
    data, bounds = text_buffers(column)
    if table is not None:
        data = data[bounds[0] : bounds[-1]].tobytes().translate(table)
        bounds = bounds - bounds[0]
    texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(data))
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)  # texts that begin or end with a blank give empty words
    until = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    return words.filter(filled), until[offsets - offsets[0]]
