"""Estimate the probability that an owner and a death record are the same person, from names and dates.

Each pair is reduced to a few comparisons with a few outcomes each. The number of outcome patterns is
bounded regardless of the number of pairs, so the models are fitted to the pattern counts.
"""

from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.functions import with_pushdown_barrier
from escheat.functions.dates import age_years, classify_date_typo, parse_register_date
from escheat.functions.names import (
    fold_name,
    given_name_words,
    name_contains,
    normalize_name,
    normalize_surname,
)
from escheat.operators.joins import union_all
from escheat.scratch import materialize
from escheat.session import shuffle_partitions

# A comparison's outcome is the index of its first true condition, or the number of conditions if none is true.
COMPARISONS = {
    "surname_outcome": (
        "(owner_surname != '' AND record_surname != '') IS NOT TRUE",
        "replace(owner_surname, ' ') = replace(record_surname, ' ')",
        "owner_core = record_core",
        "contains(' ' || record_surname || ' ', ' ' || owner_surname || ' ')",
        "contains(record_surname, owner_surname)",
        "surname_matches",
        "levenshtein(owner_surname, record_surname, 2) >= 0",
        "contains(owner_surname, record_surname)",
    ),
    "given_outcome": (
        "(owner_given != '' AND record_given != '') IS NOT TRUE",
        "startswith(record_given || ' ', owner_given || ' ') AND contains(owner_given, ' ')",
        "owner_given = record_given",
        "startswith(record_given, owner_given || ' ')",
        "length(owner_given) = 1 AND startswith(record_given, owner_given)",
        "startswith(record_given, owner_given)",
        "contains(record_given, owner_given)",
        "given_matches",
        "startswith(owner_given, record_given)",
        "substring_index(owner_given, ' ', 1) = substring_index(record_given, ' ', 1)",
        "levenshtein(substring_index(owner_given, ' ', 1), substring_index(record_given, ' ', 1), 2) >= 0",
    ),
    "birth_outcome": (
        "birth_date IS NULL OR record_birth IS NULL",
        "birth_date = record_birth AND dayofyear(birth_date) = 1",
        "birth_date = record_birth",
        "slip IS NOT NULL",
        "trunc(greatest(birth_date, record_birth), 'year') = least(birth_date, record_birth)",
    ),
    "age_outcome": (
        "(age_at_death BETWEEN 0 AND 119) IS NOT TRUE",
        "age_at_death < 40",
        "age_at_death < 50",
        "age_at_death < 60",
        "age_at_death < 70",
    ),
}
# The fields compared for equality by the unsupervised model.
AGREEMENTS = ("same_surname", "same_first", "same_second")
# Each row contributes to up to eight groups, which a task holds in memory.
ROWS_PER_TASK = 100_000


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Add an outcome column for each of the ``COMPARISONS`` to pairs of a person and a raw death record."""
    derived_columns = {
        "owner_surname": fold_name("surname"),
        "record_surname": fold_name("nom"),
        "owner_given": fold_name("given_names"),
        "record_given": fold_name("prenom"),
        "surname_matches": name_contains(normalize_name("nom"), F.col("surname")),
        "given_matches": name_contains(normalize_name("prenom"), F.col("given_names")),
        "record_birth": parse_register_date("date_naissance"),
        "record_death": parse_register_date("date_deces"),
        "owner_core": normalize_surname(F.col("owner_surname")),
        "record_core": normalize_surname(F.col("record_surname")),
        "slip": classify_date_typo("birth_date", "record_birth"),
        "age_at_death": age_years(
            F.coalesce("record_birth", "birth_date"), "record_death"
        ),
    }
    outcomes = [
        f"CASE {' '.join(f'WHEN {cond} THEN {i}' for i, cond in enumerate(conds))} ELSE {len(conds)} END AS {name}"
        for name, conds in COMPARISONS.items()
    ]
    # Computing all derived columns in one projection would generate a method too large for the JVM to compile.
    enriched = pairs
    for name, value in derived_columns.items():
        enriched = enriched.withColumn(name, with_pushdown_barrier(value))
    return enriched.selectExpr(*pairs.columns, *outcomes)


def _with_features(patterns: DataFrame) -> DataFrame:
    indicators = [
        f"double({name} <=> {i})"
        for name, conds in COMPARISONS.items()
        for i in range(len(conds) + 1)
    ]
    return patterns.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(indicators)})"))
    )


def count_patterns(labelled_pairs: DataFrame, *by: str) -> DataFrame:
    """The ``count`` of compared pairs for each pattern of outcomes and value of ``meme_personne``."""
    return labelled_pairs.groupBy(*by, *COMPARISONS, "meme_personne").count()


def fit_match_model(patterns: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the output of ``count_patterns``.

    One pseudo-observation per label and a standard normal prior on the coefficients keep the model
    well defined even with few or no labels.
    """
    pseudo_counts = patterns.sparkSession.sql("VALUES (true, 1L), (false, 1L)").toDF(
        "meme_personne", "count"
    )
    # The number of patterns is small by construction; a single sorted partition makes the fit exactly reproducible.
    ordered = (
        union_all([patterns, pseudo_counts])
        .coalesce(1)
        .sortWithinPartitions(*patterns.columns)
    )
    training = _with_features(ordered).selectExpr(
        "features", "double(meme_personne) AS label", "count"
    )
    n_pairs = training.agg(F.sum("count")).first()[0]
    return LogisticRegression(
        weightCol="count", regParam=1 / n_pairs, standardization=False, tol=1e-4
    ).fit(training)


def score_all_patterns(
    spark: SparkSession, model: LogisticRegressionModel
) -> DataFrame:
    """Return a lookup table of the model's ``probability`` for every possible outcome pattern (a few thousand rows)."""
    outcomes = [
        f"explode(sequence(0, {len(conds)})) AS {name}"
        for name, conds in COMPARISONS.items()
    ]
    scored = model.transform(
        _with_features(spark.range(1, numPartitions=1).selectExpr(*outcomes))
    )
    return scored.select(
        *COMPARISONS, vector_to_array("probability")[1].alias("probability")
    )


def _compared_values(surname: str, given_names: str) -> list[Column]:
    return [F.nullif(surname, F.lit("")), F.get(given_names, 0), F.get(given_names, 1)]


def _repartition_by_birth_date(rows: DataFrame) -> DataFrame:
    """Repartition by birth date into tasks of about ``ROWS_PER_TASK`` rows, salting skewed dates into ``n_slices``."""
    # Small enough to broadcast: at most one row per calendar day.
    date_counts = materialize(rows.groupBy("birth_date").count())
    n_tasks = (date_counts.agg(F.sum("count")).first()[0] or 0) // ROWS_PER_TASK + 1
    slices = date_counts.select(
        "birth_date", F.ceil(F.col("count") / ROWS_PER_TASK).alias("n_slices")
    )
    salted = rows.join(F.broadcast(slices), "birth_date").withColumn(
        "slice", F.pmod(F.hash(*AGREEMENTS), "n_slices")
    )
    return salted.repartition(
        max(n_tasks, shuffle_partitions(rows.sparkSession)), "birth_date", "slice"
    )


def count_agreements(
    owners: DataFrame, records: DataFrame
) -> dict[tuple[bool, ...], int]:
    """Count the owner-record pairs with the same birth date for each observed pattern of ``AGREEMENTS``.

    The pairs are never generated. The number that agree on at least a given subset of fields is owners times
    records, summed over the groups defined by those fields. Inclusion-exclusion then gives the exact counts.
    Rows are shuffled before being exploded per subset, so only salted dates need their partial aggregates merged.
    """

    def select_fields(
        rows: DataFrame, surname: str, given_names: str, is_owner: bool
    ) -> DataFrame:
        tokenized = rows.filter("birth_date IS NOT NULL").withColumn(
            "words", given_name_words(given_names)
        )
        values = tokenized.select(
            F.lit(is_owner), "birth_date", *_compared_values(surname, "words")
        )
        return values.toDF("is_owner", "birth_date", *AGREEMENTS)

    field_bits = {name: 1 << bit for bit, name in enumerate(AGREEMENTS)}
    owner_fields = materialize(select_fields(owners, "surname", "given_names", True))
    groups = (
        _repartition_by_birth_date(
            owner_fields.union(select_fields(records, "nom_norm", "prenom_norm", False))
        )
        .withColumn("tests", F.explode(F.lit(list(range(2 ** len(field_bits))))))
        .filter(
            " AND ".join(
                f"(tests & {bit} = 0 OR {name} IS NOT NULL)"
                for name, bit in field_bits.items()
            )
        )
        .withColumns(
            {
                name: F.expr(f"if(tests & {bit} = 0, NULL, {name})")
                for name, bit in field_bits.items()
            }
        )
        .groupBy("birth_date", "slice", "n_slices", "tests", *AGREEMENTS)
        .agg(
            F.expr("count_if(is_owner) AS n_owners"),
            F.expr("count_if(NOT is_owner) AS n_records"),
        )
        .filter("n_slices > 1 OR n_owners > 0 AND n_records > 0")
        .groupBy("birth_date", "tests", *AGREEMENTS)
        .agg(F.expr("sum(n_owners) * sum(n_records) AS n_pairs"))
    )
    counts_by_mask = dict(groups.groupBy("tests").sum("n_pairs").collect())

    def count_exact(pattern: tuple[bool, ...]) -> int:
        required = sum(
            bit for bit, agrees in zip(field_bits.values(), pattern) if agrees
        )
        return sum(
            (-1) ** (mask ^ required).bit_count() * n
            for mask, n in counts_by_mask.items()
            if mask & required == required
        )

    return {
        pattern: n
        for pattern in product((False, True), repeat=len(field_bits))
        if (n := count_exact(pattern))
    }


def estimate_match_posteriors(
    counts: dict[tuple[bool, ...], int], iterations: int
) -> list[float]:
    """Estimate each pattern's match probability by fitting the Fellegi-Sunter model with expectation-maximisation."""
    if not counts:
        return []
    patterns = np.array(list(counts))
    n_pairs = np.array(list(counts.values()), float)
    match_prior, m_probs, u_probs = (
        0.01,
        np.full(len(AGREEMENTS), 0.9),
        np.full(len(AGREEMENTS), 0.1),
    )

    def compute_posteriors() -> tuple[np.ndarray, np.ndarray]:
        match = match_prior * np.where(patterns, m_probs, 1 - m_probs).prod(axis=1)
        non_match = (1 - match_prior) * np.where(patterns, u_probs, 1 - u_probs).prod(
            axis=1
        )
        return match / (match + non_match), non_match / (match + non_match)

    for _ in range(iterations):
        m_counts, u_counts = (n_pairs * posterior for posterior in compute_posteriors())
        estimates = (
            m_counts.sum() / n_pairs.sum(),
            m_counts @ patterns / m_counts.sum(),
            u_counts @ patterns / u_counts.sum(),
        )
        match_prior, m_probs, u_probs = (
            np.clip(estimate, 1e-9, 1 - 1e-9) for estimate in estimates
        )
    return compute_posteriors()[0].tolist()
