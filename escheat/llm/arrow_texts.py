"""Arrow and NumPy helpers for vectorized processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lowercases A-Z and replaces each non-alphanumeric ASCII character with a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Tokenize UTF-8 text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_TERM_TRANSLATION_TABLE).split()


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Slice non-null texts into batches of at most ``max_bytes`` plus one text, to bound per-token array sizes."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1),
        len(texts),
    ]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    ``distinct`` is the vocabulary. For each token occurrence, ``spelling`` holds its vocabulary index and ``text``
    holds the index of its source text.
    """

    distinct: pa.Array
    spelling: np.ndarray
    text: np.ndarray
    n_texts: int

    @staticmethod
    def of(token_lists: pa.ListArray) -> "Tokens":
        """Encode tokenized texts, dropping empty tokens."""
        is_non_empty = pc.greater(pc.binary_length(token_lists.flatten()), 0)
        encoded = token_lists.flatten().filter(is_non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
        return Tokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.to_numpy(),
            len(token_lists),
        )

    def each(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return np.asarray(vocab_values)[self.spelling]

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return np.bincount(self.text, self.each(vocab_values), self.n_texts)

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.text, minlength=self.n_texts)

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, vocabulary index, count) arrays, sorted by the two indices."""
        keys, counts = np.unique(self.text << 32 | self.spelling, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, counts
