"""Window-based alignment of two tokenizations of a batch of texts.

Both tokenizers first encode the full texts. An anchor is a byte offset where both tokenizations start a token with a
leading space. Anchors split the texts into windows of roughly one word. A window's alignment depends only on its two
token id sequences, so results are memoized on that pair: each distinct window is aligned once and the result reused.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from escheat.llm.arrow_texts import to_list_array, lengths_to_offsets
from escheat.llm.vocabularies import Tokenizer

ALIGNMENT = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "array<struct<n_a: int, n_b: int>>",
    "grouped_ids": "string",
    "links": "array<struct<a: int, b: int>>",
    "id_pairs": "array<struct<a_id: int, b_id: int, n_links: int>>",
}
_NO_IDS = np.empty(0, np.int32)


@dataclass(frozen=True)
class _Runs:
    """A ragged array of one tokenizer's ids, with one run per text or window. ``edges`` holds the run boundaries."""

    tokenizer: Tokenizer
    ids: np.ndarray
    edges: np.ndarray

    @staticmethod
    def of(tokenizer: Tokenizer, texts: list[str]) -> "_Runs":
        ids = [tokenizer.encode(text) if text else _NO_IDS for text in texts]
        return _Runs(
            tokenizer,
            np.concatenate([_NO_IDS, *ids], dtype=np.int32),
            lengths_to_offsets([*map(len, ids)]),
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The starting byte offset of each token, followed by the end offset of the last token."""
        return lengths_to_offsets(
            pc.binary_length(self.tokenizer.spellings).to_numpy()[self.ids]
        )

    def lists(self) -> pa.ListArray:
        return to_list_array(self.ids, self.edges)

    def take(self, indices: pa.Array | np.ndarray) -> "_Runs":
        """Select runs by index. A null index yields an empty run."""
        selected = self.lists().take(indices)
        return _Runs(
            self.tokenizer, selected.flatten().to_numpy(), selected.offsets.to_numpy()
        )

    def spelt_out(self) -> pa.BinaryArray:
        return pc.binary_join(
            to_list_array(self.tokenizer.spellings.take(self.ids), self.edges), b""
        )

    def space_starts(self) -> np.ndarray:
        """Return a mask of the byte offsets where a token with a leading space starts."""
        has_leading_space = np.asarray(pc.starts_with(self.tokenizer.spellings, " "))[
            self.ids
        ]
        mask = np.zeros(self.offsets[-1] + 1, bool)
        mask[self.offsets[:-1][has_leading_space]] = True
        return mask

    def cut_at(self, cuts: np.ndarray) -> "_Runs":
        """Regroup the tokens into runs, split at the byte offsets set in the ``cuts`` mask."""
        return _Runs(self.tokenizer, self.ids, np.flatnonzero(cuts[self.offsets]))

    def keys(self) -> pa.LargeBinaryArray:
        """Return each run's ids as a single hashable binary key."""
        buffers = [
            None,
            pa.py_buffer(self.edges * self.ids.itemsize),
            pa.py_buffer(self.ids),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.edges) - 1, buffers)

    def written(self) -> pa.StringArray:
        """Serialize each run's ids as a comma-separated string of decimal integers."""
        return pc.binary_join(
            to_list_array(pa.array(self.ids).cast(pa.string()), self.edges), ","
        )


def _to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [field.astype(np.int32, copy=False) for field in fields.values()], list(fields)
    )


def _deduplicate_windows(a: _Runs, b: _Runs) -> tuple[np.ndarray, np.ndarray]:
    """Return one window index per distinct pair of id sequences, and the inverse indices for all windows."""
    separator = pa.scalar(np.int32(-1).tobytes(), pa.large_binary())
    encoded = pc.binary_join_element_wise(
        a.keys(), b.keys(), separator
    ).dictionary_encode()
    inverse_indices = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse_indices] = np.arange(len(inverse_indices))
    return unique_indices, inverse_indices


def _align_windows(
    a: _Runs, b: _Runs
) -> tuple[pa.ListArray, pa.StringArray, pa.ListArray]:
    """Return each window's group sizes, serialized groups, and links as window-relative token indices."""
    a_cuts, b_cuts = np.zeros((2, a.offsets[-1] + 1), bool)
    a_cuts[a.offsets], b_cuts[b.offsets] = True, True
    window_starts = a.offsets[a.edges]
    shared_cuts = a_cuts & b_cuts

    a_groups = a.cut_at(shared_cuts)
    b_groups = b.cut_at(shared_cuts)
    group_offsets = np.flatnonzero(shared_cuts).searchsorted(window_starts)
    sizes = _to_struct_array(n_a=np.diff(a_groups.edges), n_b=np.diff(b_groups.edges))
    serialized = pc.binary_join_element_wise(
        a_groups.written(), b_groups.written(), "|"
    )

    # Every token start on either side begins a new link, i.e. a pair of overlapping tokens.
    link_starts = np.flatnonzero(a_cuts | b_cuts)[:-1]
    link_offsets = link_starts.searchsorted(window_starts)
    a_indices, b_indices = (
        np.cumsum(cuts[link_starts])
        - 1
        - np.repeat(side.edges[:-1], np.diff(link_offsets))
        for side, cuts in ((a, a_cuts), (b, b_cuts))
    )
    links = to_list_array(_to_struct_array(a=a_indices, b=b_indices), link_offsets)
    return (
        to_list_array(sizes, group_offsets),
        pc.binary_join(to_list_array(serialized, group_offsets), ";"),
        links,
    )


def _count_id_pairs_per_text(
    a_ids: np.ndarray, b_ids: np.ndarray, link_offsets: np.ndarray
) -> pa.ListArray:
    """Return the sorted, distinct token id pairs among each text's links, with a link count for each pair."""
    keys = a_ids.astype(np.int64) << 32 | b_ids
    for start, end in zip(link_offsets, link_offsets[1:]):
        keys[start:end].sort()
    is_first = np.diff(keys, prepend=-1, append=-1) != 0
    is_first[link_offsets] = True
    first_indices = np.flatnonzero(is_first)
    pairs = keys[first_indices[:-1]]
    pair_counts = _to_struct_array(
        a_id=pairs >> 32, b_id=pairs & 0xFFFFFFFF, n_links=np.diff(first_indices)
    )
    return to_list_array(pair_counts, first_indices.searchsorted(link_offsets))


def align_texts(
    texts: pa.Array, a_tokenizer: Tokenizer, b_tokenizer: Tokenizer
) -> pa.StructArray:
    """Return the ``ALIGNMENT`` struct for each non-null text.

    A text that is empty, or that doesn't round-trip through both tokenizers, has no tokens.
    """
    strings = texts.to_pylist()
    a, b = _Runs.of(a_tokenizer, strings), _Runs.of(b_tokenizer, strings)
    expected = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
    is_lossless = np.asarray(
        pc.and_(pc.equal(a.spelt_out(), expected), pc.equal(b.spelt_out(), expected))
    )
    a, b = (
        side.take(pa.array(np.arange(len(texts)), mask=~is_lossless)) for side in (a, b)
    )

    anchors = a.space_starts() & b.space_starts()
    anchors[a.offsets[a.edges]] = True
    a_windows = a.cut_at(anchors)
    b_windows = b.cut_at(anchors)
    unique_indices, inverse_indices = _deduplicate_windows(a_windows, b_windows)
    unique_alignments = _align_windows(
        a_windows.take(unique_indices), b_windows.take(unique_indices)
    )
    groups, serialized, links = (
        column.take(inverse_indices) for column in unique_alignments
    )

    text_offsets = a_windows.edges.searchsorted(a.edges)
    link_offsets = links.offsets.to_numpy()[text_offsets]
    links_per_window = links.value_lengths().to_numpy()
    a_indices, b_indices = (
        links.values.field(name).to_numpy()
        + np.repeat(windows.edges[:-1], links_per_window)
        for name, windows in (("a", a_windows), ("b", b_windows))
    )
    a_text_starts, b_text_starts = (
        np.repeat(side.edges[:-1], np.diff(link_offsets)) for side in (a, b)
    )
    columns = [
        a.lists(),
        b.lists(),
        to_list_array(groups.values, groups.offsets.to_numpy()[text_offsets]),
        pc.binary_join(to_list_array(serialized, text_offsets), ";"),
        to_list_array(
            _to_struct_array(a=a_indices - a_text_starts, b=b_indices - b_text_starts),
            link_offsets,
        ),
        _count_id_pairs_per_text(a.ids[a_indices], b.ids[b_indices], link_offsets),
    ]
    return pa.StructArray.from_arrays(columns, list(ALIGNMENT))
