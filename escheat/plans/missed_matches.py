"""Fuzzy matching for deaths that the standard rule misses. These run as separate jobs and never change the reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.functions import with_pushdown_barrier
from escheat.functions.dates import classify_date_typo, known_parts
from escheat.functions.names import (
    deletion_keys,
    first_given_name,
    fold_name,
    normalize_surname,
    surname_word,
)
from escheat.operators.blocking import FuzzyNameConstraint, containment_join
from escheat.operators.joins import skew_join
from escheat.operators.linkage import (
    join_person_results,
    matchable_persons,
    names_match,
    filter_unmatched,
)
from escheat.operators.owners import (
    PERSON_COLUMNS,
    sole_owners,
    materialize_sole_owners,
)
from escheat.operators.register import (
    with_birth_date,
    with_death_date,
    with_folded_names,
    with_normalized_names,
)
from escheat.operators.sieves import KeyBloomFilter
from escheat.plans import leads
from escheat.schemas import DEATHS
from escheat.scratch import materialize
from escheat.sources.catalog import Data, scan_deaths, scan_owners

_RECORD = ("nom", "prenom", "date_deces")


def _missed_by_standard_rule() -> Column:
    """Return a predicate for pairs whose names fail the standard rule.

    Use it in the join condition: Spark would evaluate a post-join filter first, on every pair in a block.
    """
    return ~names_match(F.col("nom_norm"), F.col("prenom_norm"))


def _search_by_account(
    spark: SparkSession,
    data: Data,
    search: Callable[[DataFrame, DataFrame], DataFrame],
    *details: str,
    of_owner: tuple[str, ...] = (),
) -> DataFrame:
    """Run ``search`` on sole owners and join the distinct person-record pairs back to each person's accounts."""
    owners = materialize_sole_owners(scan_owners(spark, data), *of_owner)
    pairs = search(owners, leads.register(spark, data, owners))
    return join_person_results(
        owners,
        pairs.select(*PERSON_COLUMNS, *_RECORD, *details).distinct(),
        sifted=True,
    )


def accent_folded_pairs(owners: DataFrame, records: DataFrame) -> DataFrame:
    """Return the person-record pairs whose names match only after accent and punctuation folding."""
    persons = (
        matchable_persons(owners)
        .withColumn("plain_surname", with_pushdown_barrier(fold_name("surname")))
        .withColumn("plain_given", with_pushdown_barrier(fold_name("given_names")))
        .filter("plain_surname != '' AND plain_given != ''")
    )
    substrings = (F.col("plain_surname"), F.col("plain_given"))
    text_cols = ("plain_nom", "plain_prenom")
    return containment_join(
        persons,
        with_folded_names(records),
        substrings,
        text_cols,
        _missed_by_standard_rule(),
    )


def accent_folded_matches(spark: SparkSession, data: Data) -> DataFrame:
    """Find deaths missed only because of accents, hyphens, punctuation or irregular whitespace."""
    owners = materialize_sole_owners(scan_owners(spark, data), "dnomlp", "dprnlp")
    pairs = (
        accent_folded_pairs(owners, leads.register(spark, data, owners))
        .select(*PERSON_COLUMNS, *_RECORD)
        .distinct()
    )
    # Use a sort-merge join: names compress so well that size on disk can't show whether owners are safe to broadcast.
    return join_person_results(owners.hint("merge"), pairs).select(
        "id_dnupro", *_RECORD, "dnomlp", "dprnlp"
    )


def particle_and_initial_pairs(owners: DataFrame, records: DataFrame) -> DataFrame:
    """Return the person-record pairs that the standard rule misses due to particles or abbreviated given names.

    The folded surnames must be equal once particles are removed, and each of the owner's given names
    must be a prefix of the record's given name in the same position.
    """
    persons = (
        matchable_persons(owners)
        .withColumn(
            "core", with_pushdown_barrier(normalize_surname(fold_name("surname")))
        )
        .withColumn("shortened", with_pushdown_barrier(fold_name("given_names")))
        .filter("core != '' AND shortened != ''")
    )
    records = (
        with_folded_names(records)
        .withColumn(
            "record_core", with_pushdown_barrier(normalize_surname(F.col("plain_nom")))
        )
        .withColumn("first_in_full", first_given_name("plain_prenom"))
    )
    prefixes_match = "rlike(plain_prenom, '^' || replace(shortened, ' ', '[A-Z]* '))"
    return containment_join(
        persons,
        records,
        needles=(F.col("core"), first_given_name("shortened")),
        texts=("record_core", "first_in_full"),
        condition=F.expr(f"(core = record_core AND {prefixes_match}) IS TRUE")
        & _missed_by_standard_rule(),
    )


def particle_and_initial_matches(spark: SparkSession, data: Data) -> DataFrame:
    """Find deaths missed because a surname particle was dropped or moved, or given names were abbreviated."""
    return _search_by_account(spark, data, particle_and_initial_pairs).select(
        "id_dnupro", *_RECORD
    )


def prefilter_match_candidates(
    owners: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the owners and distinct records that could match under the standard, accent or particle rule.

    Each rule requires that the record has the owner's birth date and that its folded names contain a token of the
    owner's surname and the first given name. One scan of the register for those two tokens therefore covers all three.
    """
    owners = (
        owners.dropna(subset=PERSON_COLUMNS)
        .withColumn(
            "surname_word", with_pushdown_barrier(surname_word(fold_name("surname")))
        )
        .withColumn(
            "given_word",
            with_pushdown_barrier(first_given_name(fold_name("given_names"))),
        )
    )
    token_cols = ("surname_word", "given_word")
    keys = ("birth_date", *token_cols)
    tokens = tuple(map(F.col, token_cols))
    text_cols = ("plain_nom", "plain_prenom")
    pairs = materialize(
        containment_join(
            owners.select(*keys).distinct(),
            with_folded_names(records),
            tokens,
            text_cols,
        )
    )
    candidate_owners = skew_join(owners, pairs.select(*keys).distinct(), keys, "semi")
    return materialize(candidate_owners.drop(*token_cols)), materialize(
        pairs.drop(*token_cols).distinct()
    )


def misspelt_surname_pairs(
    owners: DataFrame,
    records: DataFrame,
    max_edits: int = 2,
    min_length: int = 5,
    heap_size: int = 4096,
) -> DataFrame:
    """Return the person-record pairs that the standard rule misses due to surname typos, with their edit ``distance``.

    Birth date and given names usually leave few surnames to compare. On skewed dates with more than
    ``heap_size`` persons, a pair must also share a deletion key, as every pair within ``max_edits`` does.
    """
    persons = matchable_persons(owners).filter(
        (F.length("surname") >= min_length) & (F.col("given_names") != "")
    )
    persons = materialize(persons)
    # Safe to broadcast: at most one row per calendar day.
    skewed_dates = F.broadcast(
        persons.groupBy("birth_date").count().filter(F.col("count") > heap_size)
    )

    def with_blocking_keys(df: DataFrame, surname_col: str, key_col: str) -> DataFrame:
        keys = F.when(
            F.isnotnull("count"), deletion_keys(surname_col, max_edits)
        ).otherwise(F.lit([""]))
        return (
            df.join(skewed_dates, "birth_date", "left")
            .withColumn(key_col, F.explode(keys))
            .drop("count")
        )

    distance = F.levenshtein("surname", "nom_norm", max_edits)
    pairs = containment_join(
        with_blocking_keys(persons, "surname", "owner_key"),
        with_blocking_keys(records, "nom_norm", "record_key"),
        needles=(F.col("owner_key"), F.col("given_names")),
        texts=("record_key", "prenom_norm"),
        condition=(F.when(F.length("nom_norm") >= min_length, distance) > 0)
        & _missed_by_standard_rule(),
        close=FuzzyNameConstraint("surname", "nom_norm", max_edits),
    )
    return pairs.withColumn("distance", distance)


def misspelt_surname_matches(
    spark: SparkSession,
    data: Data,
    max_edits: int = 2,
    min_length: int = 5,
    heap_size: int = 4096,
) -> DataFrame:
    """Find deaths missed because surnames of at least ``min_length`` characters differ by up to ``max_edits`` edits."""
    search = partial(
        misspelt_surname_pairs,
        max_edits=max_edits,
        min_length=min_length,
        heap_size=heap_size,
    )
    matches = _search_by_account(spark, data, search, "distance", of_owner=("dnomlp",))
    return matches.select("id_dnupro", *_RECORD, "dnomlp", "distance")


def match_namesakes_by_birth_date(
    owners: DataFrame, records: DataFrame, years: int, finding: Column, name: str
) -> DataFrame:
    """Join materialized owners to distinct records on surname and first given name, where ``finding`` is not null.

    ``finding`` compares two birth dates at most ``years`` calendar years apart and is returned as column ``name``.
    Owners are first deduplicated on those two names and their birth date, which bounds the join fan-out per record.
    Bloom filters drop records and owners without such a namesake before the shuffle.
    """
    owners = owners.withColumns(
        {
            "first_name": first_given_name("given_names"),
            "known_parts": known_parts("jdatnss"),
        }
    )
    owners = owners.filter("surname != '' AND first_name != ''")
    owner_keys = ("surname", "first_name", "birth_date", "known_parts", "birth_year")
    birth_years = F.explode(
        F.sequence(F.year("birth_date") - years, F.year("birth_date") + years)
    )
    owners = owners.withColumn("birth_year", birth_years)
    namesakes = records.select(
        *DEATHS.schema.names,
        F.col("nom_norm").alias("surname"),
        first_given_name("prenom_norm").alias("first_name"),
        F.year("birth_date").alias("birth_year"),
        F.col("birth_date").alias("recorded_birth"),
    )
    join_keys = ["surname", "first_name", "birth_year"]
    namesakes = materialize(KeyBloomFilter(owners, join_keys).likely(namesakes))
    owners = materialize(KeyBloomFilter(namesakes, join_keys).likely(owners))
    pairs = skew_join(owners.select(*owner_keys).distinct(), namesakes, join_keys)
    matches = (
        pairs.select(*owner_keys, *DEATHS.schema.names, finding.alias(name))
        .filter(F.isnotnull(name))
        .distinct()
    )
    return skew_join(owners, matches, owner_keys).drop("birth_year")


def birth_date_typo() -> Column:
    """Return a ``finding`` expression that classifies the typo between the two birth dates."""
    return classify_date_typo("birth_date", "recorded_birth")


def matching_birth_date_parts() -> Column:
    """Return a ``finding`` expression that lists the birth date parts known to both sources.

    It is null unless the two dates differ but agree on all of those parts.
    """

    def compare_part(
        part: str, extract: Callable[[str], Column]
    ) -> tuple[Column, Column]:
        known_in_both = F.col("known_parts")[part] & known_parts("date_naissance")[part]
        return F.when(known_in_both, part), known_in_both & (
            extract("birth_date") != extract("recorded_birth")
        )

    (month, months_differ), (day, days_differ) = compare_part(
        "month", F.month
    ), compare_part("day", F.day)
    same_year = F.expr(
        "birth_date != recorded_birth AND year(birth_date) = year(recorded_birth)"
    )
    return F.when(
        same_year & ~months_differ & ~days_differ,
        F.concat_ws(" ", F.lit("year"), month, day),
    )


def _match_remaining_owners(
    spark: SparkSession, data: Data, years: int, finding: Column, name: str
) -> DataFrame:
    records = leads.register(spark, data)
    owners = materialize_sole_owners(scan_owners(spark, data), "jdatnss").dropna(
        subset=PERSON_COLUMNS
    )
    owners = materialize(filter_unmatched(owners, records, sifted=True))
    return match_namesakes_by_birth_date(owners, records, years, finding, name).select(
        "id_dnupro", *DEATHS.schema.names, name
    )


def near_birth_date_matches(spark: SparkSession, data: Data) -> DataFrame:
    """Find deaths of unmatched owners with the same surname and first given name, and one typo in the birth date."""
    return _match_remaining_owners(spark, data, 1, birth_date_typo(), "slip")


def partial_birth_date_matches(spark: SparkSession, data: Data) -> DataFrame:
    """Find deaths of unmatched owners with the same surname and first given name, whose birth dates agree where known.

    An unknown day or month is parsed as 1, so the standard rule misses the record that has the full
    date. ``agree_on`` lists the date parts known to both sources.
    """
    return _match_remaining_owners(
        spark, data, 0, matching_birth_date_parts(), "agree_on"
    )


def unknown_birth_candidates(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize name-only leads for unmatched owners: records with identical names where either birth date is null."""
    owners = filter_unmatched(
        sole_owners(scan_owners(spark, data)), leads.register(spark, data)
    )
    named_owners = owners.filter("surname != '' AND given_names != ''").withColumn(
        "owner_birth_known", F.isnotnull("birth_date")
    )

    # Owners without a birth date can match any record; other owners only match records without a birth date.
    records = with_death_date(
        with_normalized_names(with_birth_date(scan_deaths(spark, data)))
    ).selectExpr(
        "nom_norm AS surname",
        "prenom_norm AS given_names",
        "explode(array_distinct(array(false, birth_date IS NULL))) AS owner_birth_known",
        "death_date",
    )
    join_keys = ["surname", "given_names", "owner_birth_known"]
    candidates = records.groupBy(join_keys).agg(
        F.count("*").alias("n_candidates"),
        F.min("death_date").alias("first_death"),
        F.max("death_date").alias("last_death"),
    )
    return skew_join(named_owners, candidates, join_keys).select(
        "id_dnupro", "owner_birth_known", "n_candidates", "first_death", "last_death"
    )
