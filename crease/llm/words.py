"""Columnar word splitting for Arrow text columns.

Words are split and numbered by Arrow, so Python looks at each distinct word of
a chunk once instead of at every word of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20  # text per chunk; a longer text is a chunk of its own


@dataclass
class Words:
    """Words of consecutive texts: text i holds words ``bounds[i]`` to ``bounds[i + 1]``,
    each given as an index into ``vocabulary``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def __len__(self) -> int:
        return len(self.bounds) - 1


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of a text column with about CHUNK_BYTES each; nulls become empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield texts[start:end]
        start = end


def split(texts: pa.Array, lower: bool = True) -> Words:
    """Words between ASCII white space; ``lower`` turns A-Z into a-z and leaves other letters."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    lists = pc.ascii_split_whitespace(texts)
    lengths = np.where(pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0, np.diff(lists.offsets.to_numpy()), 0)
    flat = lists.flatten()
    if (lengths == 0).any():
        flat = flat.filter(pc.not_equal(flat, ""))
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy(), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), coded.dictionary)
