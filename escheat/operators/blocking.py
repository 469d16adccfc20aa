"""Exact join on equal birth date and substring containment of both names, using n-gram blocking.

Birth dates have low cardinality, so joining on the date alone costs O(owners * deaths), and a
placeholder date skews much of that into one task. A name can't serve as a second join key either,
because GALL has to match LE GALL. But a text that contains a name also contains all its n-grams, so:

* a probe is assigned to the block keyed by its date and the trailing n-gram of each of its names;
* a record is exploded into every pair of a surname n-gram and a given-names n-gram of those sizes;
* each date has a Bloom filter of the surname n-grams and blocks that hold a probe. A record's n-grams are tested
  as they are generated, so a record is shuffled only to blocks where it may match, and most records to none.

A probe is a distinct pair of names to search for on a date. It belongs to exactly one block, and a record
appears at most once per block, so no pair is lost or duplicated.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escheat.operators.sieves import (
    build_bloom_filters,
    apply_bloom_filter,
    bloom_word_count,
)
from escheat.scratch import materialize

# Block by n-gram even for a single probe: otherwise every record with its date would pass the Bloom filter.
HOT_BLOCK_THRESHOLD = 0
# A name is blocked on the largest of these n-gram sizes that fits its length.
_NGRAM_SIZES = (6, 4, 2, 1)
_BLOCKING_COLUMNS = ("_surname", "_given", "_probe_block")


class FuzzyNameConstraint(NamedTuple):
    """A probe column and a record column whose edit distance is at most ``max_edits`` in every matching pair.

    The probe's name is split into ``max_edits + 1`` parts. By the pigeonhole principle, some part is unedited, with
    no more edits than parts before it, and likewise after it. That leaves only a few offsets to check.
    """

    of_probe: str
    of_record: str
    max_edits: int

    def _part(
        self, block: str, name: str, length: str, part: int | str, shift: int | str
    ) -> Column:
        start, end = (
            f"int(({part} + {offset}) * ({length}) div {self.max_edits + 1})"
            for offset in (0, 1)
        )
        return F.expr(
            f"xxhash64({block}, {length}, {part}, substr({name}, {start} + {shift} + 1, {end} - {start}))"
        )

    def probe_hashes(self) -> list[Column]:
        """Return the hashes a probe adds to its Bloom filter: one per name part, scoped to its block."""
        length = f"length({self.of_probe})"
        return [
            self._part("_probe_block", self.of_probe, length, part, 0)
            for part in range(self.max_edits + 1)
        ]

    def sift_records(self, records: DataFrame) -> DataFrame:
        """Return each blocked record once per name part that it may share with a probe in its block."""
        edits = self.max_edits
        alignments = ", ".join(
            f"named_struct('_gain', {length_diff}, '_part', {part}, '_shift', {shift})"
            for length_diff in range(-edits, edits + 1)
            for part in range(edits + 1)
            for shift in range(-part, part + 1)
            if abs(length_diff - shift) <= edits - part
        )
        part_hash = self._part(
            "_record_block",
            self.of_record,
            f"length({self.of_record}) - _gain",
            "_part",
            "_shift",
        )
        return apply_bloom_filter(
            records.selectExpr("*", f"inline(array({alignments}))"),
            "_shared_part",
            part_hash,
        )


def _width(name_col: str) -> Column:
    cases = " ".join(
        f"WHEN length({name_col}) >= {size} THEN {size}" for size in _NGRAM_SIZES
    )
    return F.expr(f"CASE {cases} ELSE 0 END AS {name_col}_width")


def _active_ngram_sizes(name_col: str, threshold: int) -> Column:
    """Aggregate the n-gram sizes used by a date's probes. A size with at most ``threshold`` probes becomes 0."""
    counts = {
        size: f"count_if({name_col}_width = {size})" for size in (0, *_NGRAM_SIZES)
    }
    cases = ", ".join(
        f"CASE WHEN {n} > {threshold} THEN {size} WHEN {n} > 0 THEN 0 END"
        for size, n in counts.items()
    )
    return F.expr(f"array_distinct(array_compact(array({cases}))) AS {name_col}_widths")


def _blocking_ngram(name_col: str) -> Column:
    """Return a probe's blocking n-gram, or an empty string if its size is not active for its date."""
    return F.expr(
        f"if(array_contains({name_col}_widths, {name_col}_width), right({name_col}, {name_col}_width), '')"
    )


def _with_blocking_keys(probes: DataFrame, date_stats: DataFrame) -> DataFrame:
    # Safe to broadcast: at most one narrow row per calendar day, regardless of input size.
    with_stats = probes.join(F.broadcast(date_stats), "birth_date")
    by_surname = with_stats.withColumn(
        "_surname_block", F.xxhash64("birth_date", _blocking_ngram("_surname"))
    )
    return by_surname.withColumn(
        "_probe_block", F.xxhash64("_surname_block", _blocking_ngram("_given"))
    )


def _explode_candidate_ngrams(
    records: DataFrame, text_col: str, sizes_col: str, parent_col: str, block_col: str
) -> DataFrame:
    """Explode records into the distinct n-grams of ``text_col`` whose blocking key passes the Bloom filter.

    The key is the hash of ``parent_col`` and the n-gram, and is added as ``block_col``.
    """
    starts = (
        f"CASE WHEN _width = 0 THEN array(1) WHEN length({text_col}) >= _width"
        f" THEN sequence(1, length({text_col}) - _width + 1) END"
    )
    ngram = f"substr({text_col}, _start, _width)"
    exploded = records.selectExpr("*", f"explode({sizes_col}) AS _width").selectExpr(
        "*", f"explode({starts}) AS _start"
    )
    is_first = f"_start = 1 OR instr({text_col}, {ngram}) = _start"
    return apply_bloom_filter(
        exploded, block_col, F.expr(f"xxhash64({parent_col}, {ngram})"), is_first
    ).drop("_width", "_start")


class FiledProbes(NamedTuple):
    """A reusable blocking index: probes with their blocking keys, and each date's n-gram sizes and Bloom filter."""

    rows: DataFrame
    dates: DataFrame
    sieves: DataFrame
    close: FuzzyNameConstraint | None

    @staticmethod
    def of(
        probes: DataFrame,
        needles: tuple[Column, Column],
        threshold: int = HOT_BLOCK_THRESHOLD,
        close: FuzzyNameConstraint | None = None,
    ) -> "FiledProbes":
        search_terms = materialize(probes).withColumns(
            {"_surname": needles[0], "_given": needles[1]}
        )
        search_terms = search_terms.select("*", _width("_surname"), _width("_given"))
        hashes = [
            "_surname_block",
            "_probe_block",
            *(close.probe_hashes() if close else ()),
        ]
        ngram_sizes = _active_ngram_sizes("_surname", threshold), _active_ngram_sizes(
            "_given", threshold
        )
        date_stats = materialize(
            search_terms.groupBy("birth_date").agg(
                *ngram_sizes, bloom_word_count(F.count("*") * len(hashes))
            )
        )
        blocked = _with_blocking_keys(search_terms, date_stats)
        bloom_filters = build_bloom_filters(blocked, ["birth_date"], F.array(*hashes))
        return FiledProbes(
            blocked.select(*probes.columns, *_BLOCKING_COLUMNS),
            date_stats.drop("_n_words"),
            bloom_filters,
            close,
        )

    def join(
        self, records: DataFrame, texts: tuple[str, str], condition: Column | None
    ) -> DataFrame:
        payload_cols = [name for name in records.columns if name != "birth_date"]
        with_filters = records.join(self.sieves, "birth_date").join(
            F.broadcast(self.dates), "birth_date"
        )
        by_surname = _explode_candidate_ngrams(
            with_filters, texts[0], "_surname_widths", "birth_date", "_surname_block"
        )
        candidates = _explode_candidate_ngrams(
            by_surname, texts[1], "_given_widths", "_surname_block", "_record_block"
        )
        if self.close:
            candidates = self.close.sift_records(candidates)
        blocked_records = candidates.selectExpr(
            *payload_cols, "birth_date AS _record_birth", "_record_block"
        )

        # Comparing dates with datediff leaves the block as the only join key, which sorts fastest.
        # IS TRUE keeps Spark from evaluating the text columns a second time for a null check.
        is_match = F.expr(
            "_probe_block = _record_block"
            f" AND (contains({texts[0]}, _surname) AND contains({texts[1]}, _given)) IS TRUE"
            " AND datediff(birth_date, _record_birth) = 0"
        )
        pairs = blocked_records.join(
            self.rows, is_match if condition is None else is_match & condition
        )
        return pairs.selectExpr(
            *(name for name in self.rows.columns if name not in _BLOCKING_COLUMNS),
            *payload_cols,
        )


def containment_join(
    probes: DataFrame,
    records: DataFrame,
    needles: tuple[Column, Column],
    texts: tuple[str, str] = ("nom_norm", "prenom_norm"),
    condition: Column | None = None,
    threshold: int = HOT_BLOCK_THRESHOLD,
    close: FuzzyNameConstraint | None = None,
) -> DataFrame:
    """Join each probe to the records with the same ``birth_date`` that contain its names as literal substrings.

    Args:
        probes: distinct rows with a ``birth_date`` in the years 1 to 9999. They are materialized eagerly.
        records: rows with a ``birth_date``, and no other column name in common with ``probes``.
        needles: the surname and given names to search for, as expressions over ``probes``.
        texts: the surname and given-names columns of ``records``.
        condition: an extra join predicate, evaluated only on the pairs that pass the others.
        threshold: the number of probes above which a block is split. It affects performance, never the result.
        close: an edit-distance bound that ``condition`` enforces. It reduces the shuffle, but may duplicate pairs.

    Returns:
        The columns of both sides, with a single ``birth_date``.
    """
    return FiledProbes.of(probes, needles, threshold, close).join(
        records, texts, condition
    )
