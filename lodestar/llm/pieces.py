"""Cut texts where byte-level BPE never looks across, to code each distinct piece once.

The split pattern of these tokenizers always ends a match before a single space
that follows other text. A piece is therefore the text from one such space up to
the next, and the ids of a text are those of its pieces in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodestar.llm.arrow_text import filled

#: A space before more white space: there the pattern does look across.
GAP = r" [\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

FIRST, LATER, WHOLE = 0, 1, 2


def cut_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    """Piece per position as (text number, piece code), the distinct pieces and their kinds.

    Kinds: ``FIRST`` opens a text, ``LATER`` starts with its space, ``WHOLE`` is
    a complete text that holds a gap and can't be cut.
    """
    texts = filled(texts)
    gap = np.asarray(pc.match_substring_regex(texts, GAP), dtype=bool)
    cut = pc.if_else(pa.array(gap), pa.scalar("", texts.type), texts)
    lists = pc.split_pattern(cut, " ")
    lengths = np.asarray(pc.list_value_length(lists), dtype=np.int64)
    coded = lists.flatten().dictionary_encode()
    later = np.ones(len(coded), bool)
    later[np.cumsum(lengths) - lengths] = False
    keys = coded.indices.to_numpy(zero_copy_only=False) * 2 + later
    used = np.zeros(2 * len(coded.dictionary), bool)
    used[keys] = True
    distinct, codes = np.flatnonzero(used), (np.cumsum(used, dtype=np.int32) - 1)[keys]
    words = coded.dictionary.take(pa.array(distinct // 2)).to_pylist()
    kinds = distinct % 2
    pieces = [" " + w if k else w for w, k in zip(words, kinds.tolist())]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    # A text with a gap was cut as an empty text, so its one position takes the whole text.
    whole = np.flatnonzero(gap)
    codes[(np.cumsum(lengths) - lengths)[whole]] = len(pieces) + np.arange(len(whole))
    pieces += texts.take(pa.array(whole)).to_pylist()
    return owner, codes, pieces, np.concatenate([kinds, np.full(len(whole), WHOLE)])


def spread(codes: np.ndarray, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The values of every piece in ``codes``, one piece after the other.

    ``values`` holds the values of the distinct pieces in turn, ``counts`` how many each has.
    """
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64) * values.itemsize
    values = np.ascontiguousarray(values)
    blocks = pa.Array.from_buffers(
        pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    taken = blocks.take(pa.array(codes))
    n_bytes = int(np.frombuffer(taken.buffers()[1], np.int64)[len(taken)]) if len(taken) else 0
    return np.frombuffer(taken.buffers()[2] or b"", np.uint8)[:n_bytes].view(values.dtype)
