"""Language-agnostic document statistics for separating prose from junk, transformed to be approximately normal."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from escheat.llm.arrow_texts import Tokens, to_list_array, iter_text_slices
from escheat.llm.texts import as_valid_text

# Each pattern defines a feature: the fraction of a text's words that match it.
WORD_CLASS_PATTERNS = {
    "with_symbol": r"[#*$%&|<>]",
    "with_digit": r"\pN",
    "without_letter": r"^\PL*$",
    "capitalised": r"^\p{Lu}",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "exclaimed": r"[!?]{2}",
    "punctuated": r"[.,;:]$",
    "short": r"^.{1,3}$",
}
FEATURES = (
    "length",
    "word_length",
    "variety",
    "top_word",
    "repeated_triples",
    "repeated_lines",
    *WORD_CLASS_PATTERNS,
)
# Pseudocount added to the denominator of each ratio to reduce variance on very short texts.
_PRIOR_WORDS = 8
_SLICE_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _count_duplicate_hashes(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    index_bits = np.uint64(n_texts.bit_length())
    keys = np.sort(
        hashes >> index_bits | text_indices.astype(np.uint64) << 64 - index_bits
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 64 - index_bits).astype(np.int64),
        minlength=n_texts,
    )


def _count_repeated_trigrams(words: Tokens) -> np.ndarray:
    codes = words.spelling.astype(np.uint64)
    same_text = words.text[2:] == words.text[:-2]
    hashes = (
        (codes[:-2] * _HASH_MULTIPLIER + codes[1:-1]) * _HASH_MULTIPLIER + codes[2:]
    ) * _HASH_MULTIPLIER
    return _count_duplicate_hashes(
        words.text[2:][same_text], hashes[same_text], words.n_texts
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    words = Tokens.of(pc.ascii_split_whitespace(texts))
    lines = Tokens.of(pc.split_pattern(texts, "\n"))
    text_indices, _, counts = words.counted()
    n_words = words.lengths()
    top_word_counts = np.ones(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_indices, counts)
    n_lines = lines.lengths()
    n_distinct_lines = np.bincount(lines.counted()[0], minlength=len(texts))

    def arcsine_ratio(count: np.ndarray, total: np.ndarray = n_words) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + _PRIOR_WORDS)))

    features = {
        "length": np.log1p(n_words),
        "word_length": np.log1p(
            words.total(pc.utf8_length(words.distinct)) / (n_words + _PRIOR_WORDS)
        ),
        "variety": arcsine_ratio(np.bincount(text_indices, minlength=len(texts))),
        "top_word": arcsine_ratio(top_word_counts - 1),
        "repeated_triples": arcsine_ratio(_count_repeated_trigrams(words)),
        "repeated_lines": arcsine_ratio(n_lines - n_distinct_lines, n_lines),
    }
    for word_class, pattern in WORD_CLASS_PATTERNS.items():
        features[word_class] = arcsine_ratio(
            words.total(pc.match_substring_regex(words.distinct, pattern))
        )
    return np.column_stack([features[name] for name in FEATURES])


def style_features(text: Column) -> Column:
    """Return the ``FEATURES`` of the full text as an array of log-scaled lengths and arcsine square roots of ratios.

    Words are split on ASCII whitespace. All features are 0 for null or empty text.
    """

    @F.arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            texts
            for batch in batches
            for texts in iter_text_slices(batch, _SLICE_BYTES)
        ):
            yield to_list_array(
                _compute_features(texts).ravel(),
                np.arange(len(texts) + 1) * len(FEATURES),
            )

    return extract_features(as_valid_text(text))
