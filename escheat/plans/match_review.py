"""Quality checks for the standard matches. A match is a lead to verify, not proof of a death."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escheat.functions.dates import age_years, parse_owner_date
from escheat.functions.labels import estate_known, flag_or_false
from escheat.functions.names import (
    classify_name_containment,
    first_given_name,
    normalize_name,
)
from escheat.operators.assignment import greedy_assignment
from escheat.operators.joins import skew_join
from escheat.operators.linkage import (
    death_band,
    death_flags,
    death_summary,
    join_person_results,
    match_persons,
    names_match,
    same_birth_date,
)
from escheat.operators.owners import (
    PERSON_COLUMNS,
    sole_owners,
    materialize_sole_owners,
    with_person_columns,
)
from escheat.operators.register import with_birth_date, with_normalized_names
from escheat.plans import leads
from escheat.rules import TODAY, Rules, dated
from escheat.schemas import VERIFICATIONS
from escheat.scratch import materialize
from escheat.sources.catalog import Data, scan, scan_deaths, scan_owners, scan_premises

# Ages at death at or above this threshold are flagged as implausible.
IMPOSSIBLE_AGE = 120


def match_grades(spark: SparkSession, data: Data) -> DataFrame:
    """Grade the name agreement of each match. A match is ``strong`` if both names match exactly or as whole words."""
    owners = materialize_sole_owners(scan_owners(spark, data))
    record_cols = ("nom", "prenom", "date_deces")
    pairs = (
        match_persons(owners, leads.register(spark, data))
        .select(*PERSON_COLUMNS, *record_cols)
        .distinct()
    )
    grades = {
        "surname_grade": classify_name_containment(
            normalize_name("nom"), F.col("surname")
        ),
        "given_grade": classify_name_containment(
            normalize_name("prenom"), F.col("given_names")
        ),
    }
    strong_expr = "surname_grade IN ('equal', 'word') AND given_grade IN ('equal', 'word') AS strong"
    graded = join_person_results(owners, pairs, sifted=True).withColumns(grades)
    return graded.selectExpr("id_dnupro", *record_cols, *grades, strong_expr)


@dated
def implausible_matches(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return matches whose death date is impossible or contradicted by a later purchase on the same account."""
    owners = sole_owners(scan_owners(spark, data))
    deaths = (
        match_persons(owners, leads.register(spark, data))
        .select(*PERSON_COLUMNS, "death_date")
        .distinct()
    )
    transfers = (
        scan_premises(spark, data)
        .groupBy("id_dnupro")
        .agg(F.max(parse_owner_date("jdatat")).alias("last_transfer"))
    )
    pairs = skew_join(
        join_person_results(owners, deaths), transfers, ["id_dnupro"], "left"
    )
    death_date = F.col("death_date")
    anomaly_flags = {
        "before_birth": death_date < F.col("birth_date"),
        "in_future": death_date > rules.as_of,
        "too_old": age_years("birth_date", "death_date") >= IMPOSSIBLE_AGE,
        "later_transfer": flag_or_false(F.col("last_transfer") > death_date),
    }
    flagged = pairs.select(
        "id_dnupro", "death_date", "birth_date", "last_transfer"
    ).withColumns(anomaly_flags)
    return flagged.filter(" OR ".join(anomaly_flags))


@dated
def namesake_conflicts(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return accounts matched to multiple death dates, where the reported date or flags may come from a namesake."""
    owners = sole_owners(scan_owners(spark, data))
    by_person = match_persons(owners, leads.register(spark, data)).groupBy(
        *PERSON_COLUMNS
    )
    date_ranges = by_person.agg(
        F.count("*").alias("n_matches"),
        F.count_distinct("death_date").alias("n_dates"),
        F.min("death_date").alias("first_death"),
        F.max("death_date").alias("last_death"),
    )
    first_flags, last_flags = (
        F.array(*death_flags(rules, c, c).values())
        for c in ("first_death", "last_death")
    )
    conflicts = date_ranges.filter("n_dates > 1").withColumn(
        "flags_disagree", first_flags != last_flags
    )
    return join_person_results(
        owners.select("id_dnupro", *PERSON_COLUMNS), conflicts
    ).drop(*PERSON_COLUMNS)


def name_rarity_weights(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate chance namesakes per match, assuming surname, first given name and birth date are independent."""
    deaths = scan_deaths(spark, data)
    owners = sole_owners(scan_owners(spark, data))
    name_cols = ("nom_norm", "prenom_norm")
    pairs = (
        match_persons(owners, leads.register(spark, data))
        .select(*PERSON_COLUMNS, *name_cols)
        .distinct()
    )

    first_name = first_given_name("prenom_norm")
    pairs = pairs.withColumn("first_name", first_name)
    normalized_deaths = with_normalized_names(deaths)
    birth_counts = with_birth_date(deaths.groupBy("date_naissance").count())
    for frequencies in (
        normalized_deaths.groupBy("nom_norm").agg(F.count("*").alias("n_surname")),
        normalized_deaths.groupBy(first_name.alias("first_name")).agg(
            F.count("*").alias("n_given")
        ),
        birth_counts.groupBy("birth_date").agg(F.sum("count").alias("n_birth")),
    ):
        pairs = skew_join(pairs, frequencies, frequencies.columns[:1])

    expected = (
        F.expr("double(n_surname) * n_given * n_birth") / float(deaths.count()) ** 2
    )
    return join_person_results(owners, pairs).select(
        "id_dnupro",
        *name_cols,
        "n_surname",
        "n_given",
        "n_birth",
        expected.alias("expected_namesakes"),
    )


def one_to_one_matches(spark: SparkSession, data: Data) -> DataFrame:
    """Greedily match persons to deaths one-to-one, preferring the smallest difference in name length."""
    person_cols = ("surname", "given_names")
    record_cols = ("nom_norm", "prenom_norm", "death_date")
    matches = match_persons(
        sole_owners(scan_owners(spark, data)), leads.register(spark, data)
    )
    length_diff = F.expr(
        "abs(length(surname) - length(nom_norm)) + abs(length(given_names) - length(prenom_norm))"
    )
    pairs = (
        matches.select("birth_date", *person_cols, *record_cols)
        .distinct()
        .withColumn("gap", length_diff)
    )
    return greedy_assignment(
        pairs, ("birth_date", *person_cols), ("birth_date", *record_cols), "gap"
    )


@dated
def estate_code_agreement(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Count matches per legal status, to show deaths unknown to the tax office and estates that matching misses."""
    owners = death_summary(
        sole_owners(scan_owners(spark, data)),
        leads.register(spark, data),
        rules,
        how="left",
    )
    normalized = owners.withColumn("ccodem", F.expr("nullif(trim(ccodem), '')"))
    status_counts = normalized.groupBy(
        "ccodem", estate_known("ccodem").alias("estate_known")
    ).agg(
        F.count("*").alias("n_accounts"),
        F.count("n_matches").alias("n_matched"),
        F.count_if("deces_recent").alias("n_recent"),
        F.count_if("deces_ancien").alias("n_ancien"),
        F.count_if("deces_tres_ancien").alias("n_tres_ancien"),
    )
    return status_counts.withColumn(
        "match_rate", F.col("n_matched") / F.col("n_accounts")
    )


def match_rule_accuracy(spark: SparkSession, data: Data) -> DataFrame:
    """Compute precision and recall of the names-only, standard and exact rules on the pairs labelled by clerks."""
    labelled = scan(spark, data, VERIFICATIONS).filter("meme_personne IS NOT NULL")
    comparisons = with_normalized_names(with_person_columns(labelled)).select(
        "meme_personne",
        flag_or_false(names_match(F.col("nom_norm"), F.col("prenom_norm"))).alias(
            "contained"
        ),
        flag_or_false(same_birth_date("date_naissance", "jdatnss")).alias("same_birth"),
        F.expr(
            "(surname = nom_norm AND given_names = prenom_norm) IS TRUE AS same_names"
        ),
    )
    rules = {
        "names_only": "contained",
        "standard": "contained AND same_birth",
        "exact": "same_names AND same_birth",
    }
    confusion_matrices = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.expr(f"count_if({predicate} AND meme_personne) AS tp"),
            F.expr(f"count_if({predicate} AND NOT meme_personne) AS fp"),
            F.expr(f"count_if(NOT ({predicate}) AND meme_personne) AS fn"),
            F.expr(f"count_if(NOT ({predicate}) AND NOT meme_personne) AS tn"),
        )
        for rule, predicate in rules.items()
    ]
    return (
        comparisons.agg(F.array(*confusion_matrices).alias("tallies"))
        .select(F.inline("tallies"))
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS match_precision",
            "try_divide(tp, tp + fn) AS match_recall",
        )
    )


@dated
def review_sample(
    spark: SparkSession,
    data: Data,
    rules: Rules = TODAY,
    per_band: int = 50,
    draw: str | None = None,
) -> DataFrame:
    """Return a weighted sample of matched accounts for clerical review, stratified by time since death.

    Takes the ``per_band`` accounts with the lowest SHA-256 of ``<draw>:<account>`` from each band, so that
    an auditor can reproduce the sample. ``draw`` is the seed and defaults to the as-of date.
    """
    summary = death_summary(
        sole_owners(scan_owners(spark, data)), leads.register(spark, data), rules
    )
    banded = materialize(
        summary.select("id_dnupro", death_band().alias("band"), "date_deces")
    )
    sample_hash = F.sha2(
        F.concat(F.lit(f"{draw or rules.as_of.isoformat()}:"), "id_dnupro"), 256
    )
    # Spark applies the rank limit within each partition before it shuffles by band.
    ranked = banded.withColumn(
        "place", F.row_number().over(Window.partitionBy("band").orderBy(sample_hash))
    )
    band_sizes = banded.groupBy("band").agg(F.count("*").alias("band_size"))
    weight = F.col("band_size") / F.least("band_size", F.lit(per_band))
    sampled = ranked.filter(F.col("place") <= per_band).join(band_sizes, "band")
    return sampled.select(*banded.columns, "band_size", weight.alias("weight"))
