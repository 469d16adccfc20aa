"""Detect and remove benchmark contamination in training texts.

The hashes of all benchmark word windows (n-grams) are broadcast as a size-bounded blocked Bloom filter. A single scan
probes the filter with each document's windows, without a shuffle. The few candidates are then verified exactly by a
join with the benchmark windows. A benchmark of any size thus needs one scan, and document texts are not materialized.
Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched
from typing import Literal, NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from escheat.llm.arrow_texts import iter_text_slices, terms_of
from escheat.llm.frames import PassthroughColumns
from escheat.llm.python_columns import map_values, replace_spans
from escheat.llm.texts import as_valid_text, sha256_digest
from escheat.operators.joins import skew_join, union_all
from escheat.scratch import materialize

WINDOW_WORDS = 10
MAX_SET_BYTES = 128 << 20
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
# The low bits of a hash select a 64-bit slot. The 6-bit field at each of these offsets selects one bit in that slot.
_BIT_CHOICES = np.arange(28, 64, 6, dtype=np.uint64)
_SLOTS_PER_WINDOW = 4
_SLICE_BYTES = 1 << 20
_WINDOW = pa.struct(
    {
        "item_id": pa.string(),
        "window": pa.binary(),
        "length": pa.int32(),
        "hash": pa.int64(),
        "bits": pa.int64(),
    }
)
_SPANS = pa.list_(
    pa.struct(dict.fromkeys(("first_word", "n_words", "start", "end"), pa.int64()))
)
_CANDIDATES = pa.list_(pa.struct({"window": pa.binary(), "places": _SPANS}))
_SCAN = pa.struct(
    {"n_words": pa.int64(), "digest": pa.binary(), "candidates": _CANDIDATES}
)


def _window_hashes(
    words: Sequence[bytes], lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the hashes of all word windows of that length. ``lengths`` must be ascending."""
    word_hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    hashes = np.zeros(len(words) + 1, np.uint64)
    prev_length = 0
    for length in lengths:
        for offset in range(prev_length, length):
            hashes = (hashes[:-1] + word_hashes[offset:]) * _MIX
        prev_length = length
        yield length, hashes


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(1 << (hashes[:, None] >> _BIT_CHOICES & 63), axis=1)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Materialize the distinct (``item_id``, ``window``) pairs with their length, hash and Bloom filter bit mask."""

    def iter_windows(item_id: str | None, text: str) -> Iterator[tuple]:
        if words := terms_of(text.encode()):
            length, hashes = next(
                _window_hashes(words, [min(window_words, len(words))])
            )
            for start, hash_and_mask in enumerate(
                np.column_stack([hashes, _bloom_bit_masks(hashes)])
                .view(np.int64)
                .tolist()
            ):
                yield item_id, b" ".join(
                    words[start : start + length]
                ), length, *hash_and_mask

    def explode_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            window
            for batch in batches
            for item in batch.to_pylist()
            for window in iter_windows(**item)
        )
        return (
            pa.RecordBatch.from_struct_array(pa.array(chunk, _WINDOW))
            for chunk in batched(windows, 10_000)
        )

    passthrough = PassthroughColumns(benchmark)
    items = passthrough.rows.select(
        passthrough["item_id"].cast("string"), as_valid_text(passthrough["text"])
    ).toDF("item_id", "text")
    return materialize(
        items.mapInArrow(explode_windows, from_arrow_type(_WINDOW)).distinct()
    )


class _HashSet(NamedTuple):
    """A blocked Bloom filter over windows of the given ``lengths``. It allows false positives, not false negatives."""

    lengths: list[int]
    slots: np.ndarray

    @staticmethod
    def of(windows: DataFrame, max_bytes: int) -> "_HashSet":
        n_windows, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
        n_slots = (
            1
            << max(
                1, min(2 * _SLOTS_PER_WINDOW * n_windows, max_bytes // 8)
            ).bit_length()
            - 1
        )
        slot_masks = (
            windows.groupBy(F.col("hash").bitwiseAND(n_slots - 1))
            .agg(F.bit_or("bits"))
            .toArrow()
        )
        slots = np.zeros(n_slots, np.int64)
        for batch in slot_masks.to_batches():
            slots[batch[0].to_numpy()] = batch[1].to_numpy()
        return _HashSet(sorted(lengths), slots.view(np.uint64))

    def _passing(self, hashes: np.ndarray) -> list[int]:
        slots = self.slots[hashes.view(np.int64) & len(self.slots) - 1]
        # Prefilter on a single bit, which is enough to reject nearly every window.
        indices = np.flatnonzero(slots >> (hashes >> _BIT_CHOICES[-1]) & 1)
        return indices[
            _bloom_bit_masks(hashes[indices]) & ~slots[indices] == 0
        ].tolist()

    def scan(self, text: bytes) -> tuple:
        """Return the word count and, if any windows pass the filter, the text digest and those windows with spans."""
        words = terms_of(text)
        hits = [
            (start, n)
            for n, hashes in _window_hashes(words, self.lengths)
            for start in self._passing(hashes)
        ]
        if not hits:
            return len(words), None, None
        spans = [word.span() for word in _WORD.finditer(text.decode())]
        candidates = defaultdict(list)
        for start, n in hits:
            candidates[b" ".join(words[start : start + n])].append(
                (start, n, spans[start][0], spans[start + n - 1][1])
            )
        return len(words), sha256(text).digest(), list(candidates.items())


def _scan_for_candidates(
    text: Column, windows: DataFrame, max_set_bytes: int
) -> Column:
    broadcast_filter = windows.sparkSession.sparkContext.broadcast(
        tuple(_HashSet.of(windows, max_set_bytes))
    )

    @F.arrow_udf(from_arrow_type(_SCAN))
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bloom_filter = _HashSet(*broadcast_filter.value)
        for texts in (
            texts
            for batch in batches
            for texts in iter_text_slices(batch, _SLICE_BYTES)
        ):
            yield pa.array(
                [bloom_filter.scan(text) for text in texts.to_pylist()], _SCAN
            )

    return scan_texts(as_valid_text(text).cast("binary"))


def _merge_spans(places: Iterable[dict]) -> list[tuple[int, ...]]:
    merged: list[list[int]] = []
    for first_word, length, start, end in sorted(
        tuple(span.values()) for span in places
    ):
        if not merged or first_word > merged[-1][0] + merged[-1][1]:
            merged.append([first_word, length, start, end])
        elif end > merged[-1][3]:
            merged[-1][1], merged[-1][3] = first_word + length - merged[-1][0], end
    return [*map(tuple, merged)]


def _verify_candidates(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``item_ids`` and ``spans`` for each distinct text containing a benchmark window, keyed by ``digest``."""
    hits = skew_join(
        scanned.select("scan.digest", F.inline("scan.candidates")), windows, ["window"]
    )
    matches = hits.groupBy("digest").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        F.expr("flatten(collect_set(places)) AS places"),
    )
    spans = map_values(
        F.col("places"), lambda: _merge_spans, from_arrow_type(_SPANS).simpleString()
    )
    return materialize(matches.select("digest", "item_ids", spans.alias("spans")))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Search the full ``text`` of each document for word windows from ``benchmark`` (``item_id``, ``text``).

    An item shorter than ``window_words`` forms a single window. Null and empty texts have no words in either input.
    Duplicate items count once, and items with a null id still match but are not listed. Identical texts get identical
    results. The Bloom filter grows with the benchmark up to ``max_set_bytes``. At two bytes per window, its false
    positive rate is still below 1%. A more saturated filter adds verification work but does not change the result.

    Returns:
        ``docs`` without ``text``, plus ``n_words``, ``n_hit`` (the number of words in any matched window),
        ``item_ids`` as sorted strings, and ``spans`` of consecutive matched words. Each span has ``first_word``,
        ``n_words``, and the code point offsets ``start`` and ``end``.
    """
    passthrough = PassthroughColumns(docs)
    windows = _build_benchmark_windows(benchmark, window_words)
    scan_cols = {
        "scan": _scan_for_candidates(passthrough["text"], windows, max_set_bytes),
        passthrough.name_of("text"): F.lit(""),
    }
    scanned = materialize(passthrough.rows.withColumns(scan_cols))
    df = scanned.select(*passthrough.columns, "scan.n_words", "scan.digest")
    candidates = skew_join(
        df.where("digest IS NOT NULL"),
        _verify_candidates(scanned, windows),
        ["digest"],
        "left",
    )
    result = union_all([candidates, df.where("digest IS NULL")])
    result = result.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
    )
    result = result.withColumn(
        "n_hit", F.expr("aggregate(spans, 0L, (n, span) -> n + span.n_words)")
    )
    return passthrough.restore(result, "n_words", "n_hit", "item_ids", "spans").drop(
        "text"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
    marker: str = "[removed]",
    max_set_bytes: int = MAX_SET_BYTES,
) -> DataFrame:
    """Drop documents that contain a benchmark window, or replace the matching spans with ``marker``.

    The marker contains a word so that the text on either side cannot form a new match. All other rows, including those
    with null text, are returned unchanged, and duplicate rows are treated alike. Only the scan results are
    materialized. The output rereads ``docs`` and joins the matches, which Spark broadcasts if they are small enough.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}")
    passthrough = PassthroughColumns(docs)
    items = PassthroughColumns(benchmark)
    # Null out the ids so that a prompt shared by thousands of items is deduplicated and does not fan out the join.
    items_without_ids = items.rows.select(
        F.lit(None).alias("item_id"), items["text"].alias("text")
    )
    windows = _build_benchmark_windows(items_without_ids, window_words)
    scanned = materialize(
        passthrough.rows.select(
            _scan_for_candidates(passthrough["text"], windows, max_set_bytes).alias(
                "scan"
            )
        )
    )
    matches = _verify_candidates(scanned, windows)
    df = passthrough.rows.withColumn(
        "digest", sha256_digest(as_valid_text(passthrough["text"]))
    )
    if remove == "documents":
        return passthrough.restore(
            skew_join(df, matches.select("digest"), ["digest"], "anti")
        )
    cleaned_text = replace_spans(passthrough["text"], F.col("spans"), marker)
    return passthrough.restore(
        skew_join(df, matches, ["digest"], "left").withColumn(
            passthrough.name_of("text"), cleaned_text
        )
    )
