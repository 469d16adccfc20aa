"""Dense features for toxicity detection. Arrow kernels process each distinct token once per slice of texts."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from escheat.llm.arrow_texts import Tokens, iter_text_slices
from escheat.llm.texts import as_valid_text

# A lexicon maps terms to grades, ordered from weakest to strongest evidence. A term is a word or a stem ending in "*".
GRADES = (1, 2, 3)
STEM_LENGTHS = (3, 4, 5, 6, 7)
FEATURES = (
    *(f"grade_{grade}_{metric}" for grade in GRADES for metric in ("density", "hits")),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre tú usted ustedes tus
""".split()
# Maps leetspeak characters to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*]+\pL|^(\pL[._-]){2,}\pL$|" + "|".join(
    letter * 3 for letter in string.ascii_lowercase
)
_SLICE_BYTES = 4 << 20


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(tokens, string.punctuation + "¡¿«»“”‘’…"))


def _deobfuscate(words: pa.Array) -> pa.Array:
    """Decode leetspeak and remove separators, so ``1d10t`` and ``i.d.i.o.t`` map to the same word."""
    for char, replacement in (LEETSPEAK_MAP | dict.fromkeys("._-*", "")).items():
        words = pc.replace_substring(words, char, replacement)
    return words


def _lookup_grades(words: pa.Array, lexicon: Mapping[str, int]) -> np.ndarray:
    """Return each word's highest lexicon grade, by exact match or by stem."""
    word_grades = {
        term: grade for term, grade in lexicon.items() if not term.endswith("*")
    }
    lookups = [(words, word_grades)]
    for length in {len(term) - 1 for term in lexicon.keys() - word_grades.keys()}:
        stem_grades = {
            term[:-1]: grade for term, grade in lexicon.items() if term[length:] == "*"
        }
        lookups.append((pc.utf8_slice_codeunits(words, 0, length), stem_grades))
    max_grades = np.zeros(len(words), np.int8)
    for keys, term_grades in lookups:
        indices = (
            pc.index_in(keys, pa.array(term_grades, keys.type))
            .fill_null(len(term_grades))
            .to_numpy()
        )
        max_grades = np.maximum(
            max_grades, np.array([*term_grades.values(), 0], np.int8)[indices]
        )
    return max_grades


def _pronoun_proximity(
    tokens: Tokens, is_hit: np.ndarray, is_pronoun: pa.Array
) -> np.ndarray:
    """Return 1 / the minimum word distance from a lexicon hit to a second-person pronoun per text; 0 without both."""
    positions = np.flatnonzero(tokens.each(is_hit | np.asarray(is_pronoun)))
    text_ids = tokens.text[positions]
    hits = is_hit[tokens.spelling[positions]]
    is_hit_pronoun_pair = (text_ids[1:] == text_ids[:-1]) & (hits[1:] != hits[:-1])
    proximity = np.zeros(tokens.n_texts)
    np.maximum.at(
        proximity,
        text_ids[1:][is_hit_pronoun_pair],
        1 / np.diff(positions)[is_hit_pronoun_pair],
    )
    return proximity


def _compute_features(texts: pa.Array, lexicon: Mapping[str, int]) -> np.ndarray:
    tokens = Tokens.of(pc.utf8_split_whitespace(texts))
    raw = tokens.distinct
    normalized = _normalize_tokens(tokens.distinct)
    grades = _lookup_grades(_deobfuscate(normalized), lexicon)
    is_pronoun = pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS, normalized.type))
    is_all_caps = pc.and_(
        pc.utf8_is_upper(raw), pc.greater(pc.utf8_length(normalized), 1)
    )
    is_obfuscated = np.asarray(
        pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    )
    n_words = np.maximum(tokens.lengths(), 1)
    n_chars = np.maximum(tokens.total(pc.utf8_length(raw)), 1)

    features = {
        "second_person_rate": tokens.total(is_pronoun) / n_words,
        "second_person_proximity": _pronoun_proximity(tokens, grades > 0, is_pronoun),
        "capitals_rate": tokens.total(pc.count_substring_regex(raw, r"\p{Lu}"))
        / n_chars,
        "shouted_word_rate": tokens.total(is_all_caps) / n_words,
        "punctuation_rate": tokens.total(pc.count_substring_regex(raw, r"[\pP\pS]"))
        / n_chars,
        "exclamation_rate": tokens.total(pc.count_substring(raw, "!")) / n_words,
        "obfuscation_rate": tokens.total(is_obfuscated) / n_words,
        "obfuscated_hit_rate": tokens.total(is_obfuscated & (grades > 0)) / n_words,
    }
    for grade in GRADES:
        hits = tokens.total(grades >= grade)
        features |= {
            f"grade_{grade}_density": hits / n_words,
            f"grade_{grade}_hits": hits,
        }
    return np.column_stack([features[name] for name in FEATURES])


def extract_normalized_words(text: Column) -> Column:
    """Split a text into words in lexicon form: lowercased, trimmed of punctuation and deobfuscated."""

    def tokenize_slice(texts: pa.Array) -> pa.Array:
        tokens = Tokens.of(pc.utf8_split_whitespace(texts))
        offsets = np.searchsorted(tokens.text, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets,
            _deobfuscate(_normalize_tokens(tokens.distinct)).take(tokens.spelling),
        )

    @F.arrow_udf("array<string>")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                tokenize_slice(text_slice)
                for text_slice in iter_text_slices(texts, _SLICE_BYTES)
            ]
        )

    return tokenize_udf(as_valid_text(text))


def toxicity_features(text: Column, lexicon: Mapping[str, int]) -> Column:
    """Compute the ``FEATURES`` of a whole text as an array. All values are 0 for a null or empty text."""

    @F.arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                _compute_features(text_slice, lexicon)
                for text_slice in iter_text_slices(texts, _SLICE_BYTES)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), values.ravel()
        )

    return features_udf(as_valid_text(text))
