"""Normalization and matching of personal names."""

import re
import unicodedata
from itertools import combinations, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# French surname particles, which sources may add, omit or reorder.
PARTICLES = ("DE", "DU", "DES", "D", "LA", "LE", "LES", "L")


def _build_unaccented_map() -> dict[str, str]:
    """Map each precomposed character made of an uppercase Latin letter and combining marks to its base letter."""
    decomposed = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))
        for code_point in range(0xC0, 0x2200)
    }
    return {
        char: parts[0]
        for char, parts in decomposed.items()
        if parts != char and re.match("[A-ZÆ]", parts)
    }


_UNACCENTED = _build_unaccented_map()


def normalize_name(name: Column | str) -> Column:
    """Trim and uppercase a name, preserving accents, hyphens and inner spaces."""
    return F.upper(F.trim(name))


def has_wildcards(name: Column) -> Column:
    """Return whether a name contains a ``LIKE`` wildcard or escape character."""
    return name.contains("%") | name.contains("_") | name.contains("\\")


def contains_pattern(name: Column) -> Column:
    """Build a ``LIKE`` pattern matching strings that contain ``name``, treating its ``%`` and ``_`` as wildcards.

    A backslash escapes the next character. Spark rejects a backslash before an ordinary character,
    where it would have no effect, so those are removed.
    """
    return F.regexp_replace(
        F.concat(F.lit("%"), name, F.lit("%")), r"(\\[%_\\])|\\", "$1"
    )


def name_contains(register_name: Column, owner_name: Column) -> Column:
    """Return whether the normalized register name contains the owner name, interpreted as a ``LIKE`` pattern."""
    return F.when(
        has_wildcards(owner_name), F.like(register_name, contains_pattern(owner_name))
    ).otherwise(register_name.contains(owner_name))


def extract_literal_substring(name: Column) -> Column:
    """Extract a wildcard-free substring, preferring a long one. Any string that matches the name contains it."""
    substrings = [
        F.regexp_substr(name, F.lit(rf"[^%_\\]{{{min_length},}}"))
        for min_length in (6, 4, 2, 1)
    ]
    return F.when(has_wildcards(name), F.coalesce(*substrings, F.lit(""))).otherwise(
        name
    )


def classify_name_containment(register_name: Column, owner_name: Column) -> Column:
    """Classify the match between two normalized names as blank, equal, word, inside or pattern."""
    escaped = F.regexp_replace(owner_name, r"\p{Punct}", r"\\$0")
    whole_word_pattern = F.concat(F.lit("(?<![^ ,'-])"), escaped, F.lit("(?![^ ,'-])"))
    return (
        F.when(owner_name == "", "blank")
        .when(owner_name == register_name, "equal")
        .when(~register_name.contains(owner_name), "pattern")
        .when(F.rlike(register_name, whole_word_pattern), "word")
        .otherwise("inside")
    )


def fold_name(column: str) -> Column:
    """ASCII-fold a name to single-spaced A-Z words, stripping accents and punctuation and expanding ligatures."""
    name, upper = F.col(column), F.upper(column)
    unaccented = F.regexp_replace(
        F.translate(upper, "".join(_UNACCENTED), "".join(_UNACCENTED.values())),
        r"\p{M}",
        "",
    )
    transliterated = F.replace(
        F.replace(unaccented, F.lit("Œ"), F.lit("OE")), F.lit("Æ"), F.lit("AE")
    )
    is_ascii = F.octet_length(name) == F.length(name)
    folded = F.trim(
        F.regexp_replace(
            F.when(is_ascii, upper).otherwise(transliterated), "[^A-Z]+", " "
        )
    )
    return F.when(name.rlike(r"\A[A-Z]++(?: [A-Z]++)*+\z"), name).otherwise(folded)


def normalize_surname(folded_surname: Column) -> Column:
    """Remove particles from an ASCII-folded surname and expand ST and STE to SAINT and SAINTE."""
    without_particles = F.regexp_replace(
        folded_surname, rf"\b(?:{'|'.join(PARTICLES)})\b ?", ""
    )
    return F.trim(F.regexp_replace(without_particles, r"\bST(E?)\b", "SAINT$1"))


def surname_word(folded_surname: Column) -> Column:
    """Return the last word of an ASCII-folded surname that ``normalize_surname`` leaves unchanged; may be empty."""
    return F.substring_index(
        F.trim(F.regexp_replace(normalize_surname(folded_surname), r"\bSAINTE?\b", "")),
        " ",
        -1,
    )


def first_given_name(given_names: Column | str) -> Column:
    """Return the text before the first space or comma; may be empty."""
    return F.substring_index(F.substring_index(given_names, " ", 1), ",", 1)


def given_name_words(given_names: Column | str) -> Column:
    """Split given names on spaces and commas, dropping empty tokens."""
    return F.array_remove(
        F.split(F.replace(given_names, F.lit(","), F.lit(" ")), " "), ""
    )


def deletion_keys(column: str, max_edits: int, key_length: int = 6) -> Column:
    """Generate blocking keys such that two names within edit distance ``max_edits`` share at least one key.

    In both names, the first ``key_length`` unedited characters fall within the prefix of length
    ``key_length + max_edits``. The keys are therefore all ways of deleting ``max_edits`` characters from that prefix.
    """
    prefix_length = key_length + max_edits

    def build_key_sql(deleted_positions: tuple[int, ...]) -> str:
        segment_bounds = pairwise((0, *deleted_positions, prefix_length + 1))
        return " || ".join(
            f"substr(head, {left + 1}, {right - left - 1})"
            for left, right in segment_bounds
        )

    keys_sql = ", ".join(
        map(build_key_sql, combinations(range(1, prefix_length + 1), max_edits))
    )
    return F.expr(
        f"transform(array(rpad({column}, {prefix_length})), head -> array_distinct(array({keys_sql})))[0]"
    )


def trigrams(name: Column | str) -> Column:
    """Return the distinct character trigrams of a non-empty name, padded with one space on each side."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.length(name)),
            lambda start: F.substring(padded, start, 3),
        )
    )
