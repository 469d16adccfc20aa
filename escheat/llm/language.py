"""Compression-based language identification.

Each text is compressed once per language, using sample text in that language as a Zstandard raw-content dictionary.
The language with the smallest compressed size is predicted, unless its margin over the runner-up is too small.
"""

from collections.abc import Callable, Mapping

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escheat.llm.frames import PassthroughColumns, stratified_sample
from escheat.llm.python_columns import map_values
from escheat.llm.texts import as_valid_text
from escheat.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# Compress in independent chunks; otherwise a long text would mostly match itself rather than the dictionary.
_PIECE_BYTES = 1_024
# Zstandard stores a block uncompressed when the gain is small, so unpadded short texts would tie across all languages.
_PADDING = bytes(64)
_VERDICT = "struct<best_language: string, margin: double, margin_bytes: long>"


def _normalize_text(text: str) -> bytes:
    """Return lowercase, space-delimited words without ASCII digits or punctuation, which carry little language signal."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )


def train_dictionaries(
    docs_df: DataFrame,
    passages_per_language: int = 500,
    passage_chars: int = 1_000,
    seed: int = 0,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from the ``text`` of labelled documents.

    Each text is split in full into passages of ``passage_chars`` characters. At most ``passages_per_language``
    distinct passages are sampled, which bounds the dictionary size regardless of corpus size or skew. Passages with
    a null language or no letters are ignored.

    Raises:
        ValueError: if there are more than ``MAX_LANGUAGES`` labels. Every task holds all dictionaries in memory.
    """
    passage_col = F.explode(
        F.regexp_extract_all(
            as_valid_text(F.col("text")), F.lit(f"(?s).{{1,{passage_chars}}}"), 0
        )
    )
    labelled_df = docs_df.select("lang", passage_col.alias("passage")).filter(
        F.isnotnull("lang") & F.col("passage").rlike(r"\p{L}")
    )
    passages_df = materialize(
        stratified_sample(labelled_df, "lang", passages_per_language, seed).drop(
            "weight"
        )
    )
    if (n_languages := passages_df.select("lang").distinct().count()) > MAX_LANGUAGES:
        raise ValueError(
            f"{n_languages} languages are more than the {MAX_LANGUAGES} that can be compared"
        )
    passages_by_language: dict[str, list[bytes]] = {}
    for language, text in sorted(passages_df.collect()):
        passages_by_language.setdefault(language, []).append(_normalize_text(text))
    return {
        language: b"".join(passages)
        for language, passages in passages_by_language.items()
    }


def _make_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a dictionary compressor whose minimum match length fits a short word and its surrounding spaces."""
    params = zstandard.ZstdCompressionParameters.from_level(
        level, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _make_classifier(
    dictionaries: Mapping[str, bytes], level: int
) -> Callable[[str], tuple[str, float, int]]:
    compressors = {
        language: _make_compressor(content, level)
        for language, content in dictionaries.items()
    }
    baseline_compressor = zstandard.ZstdCompressor(level=level)

    def classify(text: str) -> tuple[str, float, int]:
        if not compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0
        content = _normalize_text(text)
        chunks = [
            content[start : start + _PIECE_BYTES] + _PADDING
            for start in range(0, len(content), _PIECE_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, chunks)))

        (best_size, language), *others = sorted(
            (compressed_size(compressor), name)
            for name, compressor in compressors.items()
        )
        runner_up_size = (
            others[0][0]
            if others
            else max(best_size, compressed_size(baseline_compressor))
        )
        return (
            language,
            (runner_up_size - best_size) / runner_up_size,
            runner_up_size - best_size,
        )

    return classify


def identify_languages(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    min_margin_bytes: int = 2,
    level: int = 6,
) -> DataFrame:
    """Predict the language of each document from its full ``text``, ignoring all other columns.

    The result is ``und`` with a margin of 0 if the text is null, has no letters, or there are no dictionaries.
    Ties resolve to the first language in code point order and are rejected. With only one dictionary, the margin is
    measured against compression without a dictionary.

    Returns:
        ``docs_df`` with ``best_language``, ``margin`` (the fraction of bytes saved over the runner-up, 0 to 1),
        ``rejected`` (the saving is below ``min_margin`` or ``min_margin_bytes``) and ``language`` (``und`` if rejected).
    """
    passthrough = PassthroughColumns(docs_df)
    prediction = map_values(
        as_valid_text(passthrough["text"]),
        lambda: _make_classifier(dictionaries, level),
        _VERDICT,
    )
    classified_df = passthrough.rows.withColumn("verdict", prediction).select(
        "*", "verdict.*"
    )
    is_rejected = (F.col("margin") < min_margin) | (
        F.col("margin_bytes") < max(1, min_margin_bytes)
    )
    language = F.when(is_rejected, UNDETERMINED).otherwise(F.col("best_language"))
    classified_df = classified_df.withColumns(
        {"rejected": is_rejected, "language": language}
    )
    return passthrough.restore(
        classified_df, "best_language", "margin", "rejected", "language"
    )
