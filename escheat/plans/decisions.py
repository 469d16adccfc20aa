"""Extensions to the standard matching rule: a multi-rule linkage cascade and report corrections from clerk reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.operators.holdings import attach_holding_counts, oldest_death_first
from escheat.operators.joins import absent_from, skew_join, union_all
from escheat.operators.linkage import (
    DEATH_FLAG_COLUMNS,
    death_flags,
    death_span_aggs,
    join_person_results,
    match_persons,
)
from escheat.operators.owners import (
    PERSON_COLUMNS,
    sole_owners_at_date,
    keep_plausible_ages,
    sole_owners,
)
from escheat.operators.register import with_death_date, with_folded_names
from escheat.operators.sieves import KeyBloomFilter
from escheat.plans import leads, missed_matches, reports
from escheat.rules import TODAY, Rules, dated
from escheat.schemas import DEATHS, PREMISES_REPORT, REPORT_SOURCES, VERIFICATIONS
from escheat.scratch import materialize, output_folder
from escheat.sources.catalog import (
    Data,
    Sources,
    require_lambert_93,
    scan,
    scan_deaths,
    scan_owners,
    scan_parcel_links,
    scan_premises,
)
from escheat.sources.published import PublishedTable
from escheat.sources.store import StoredTable

_SAME_BIRTH_RULES = {
    "standard": match_persons,
    "accents": missed_matches.accent_folded_pairs,
    "particles": missed_matches.particle_and_initial_pairs,
    "misspelt": missed_matches.misspelt_surname_pairs,
}
# Matching rules in priority order, most reliable first.
CASCADE = (*_SAME_BIRTH_RULES, "partial_birth", "near_birth")
_HOLDER = ("id_dnupro", "dnomlp", "dprnlp", "jdatnss")
_RECORD = tuple(DEATHS.schema.names)


def _match_accounts_by_rule(
    owners: DataFrame, records: DataFrame, rule: str
) -> DataFrame:
    """Return the distinct death records that ``rule`` matches to each account, with the raw fields of both sides."""
    matches = materialize(
        _SAME_BIRTH_RULES[rule](owners, records)
        .select(*PERSON_COLUMNS, *_RECORD)
        .distinct()
    )
    return join_person_results(owners, matches).select(
        *_HOLDER, *_RECORD, F.lit(rule).alias("rule")
    )


def _birth_date_rule_pairs(owners: DataFrame, records: DataFrame) -> DataFrame:
    """Match accounts on both birth date rules in one search, labelling each pair with the first rule it satisfies."""
    rule = F.when(
        missed_matches.matching_birth_date_parts().isNotNull(), "partial_birth"
    )
    rule = rule.when(missed_matches.birth_date_typo().isNotNull(), "near_birth")
    return missed_matches.match_namesakes_by_birth_date(
        owners, records, 1, rule, "rule"
    ).select(*_HOLDER, *_RECORD, "rule")


def _keep_highest_priority_rule(pairs: DataFrame) -> DataFrame:
    """Filter the materialized ``pairs`` to each account's highest-priority rule in ``CASCADE``."""
    priority = F.array_position(F.lit(list(CASCADE)), F.col("rule"))
    best_rules = pairs.groupBy("id_dnupro").agg(
        F.min_by("rule", priority).alias("rule")
    )
    return skew_join(pairs, best_rules, ["id_dnupro", "rule"], "semi")


def accepted_pairs(owners: DataFrame, records: DataFrame) -> DataFrame:
    """Pair each sole owner with the death records found by the first ``rule`` in ``CASCADE`` that has a match.

    Both inputs should be materialized, and ``records`` must already be cleaned. The first three rules share one pass
    over the records. The fuzzy rules run only on owners that the standard rule left unmatched.
    """
    owners = owners.dropna(subset=PERSON_COLUMNS).select(*_HOLDER, *PERSON_COLUMNS)
    candidates, candidate_records = missed_matches.prefilter_match_candidates(
        owners, records
    )
    standard_pairs = materialize(
        _match_accounts_by_rule(candidates, candidate_records, "standard")
    )
    matched_ids = standard_pairs.select("id_dnupro").distinct()
    unmatched, unmatched_candidates = (
        materialize(df.join(matched_ids, "id_dnupro", "anti"))
        for df in (owners, candidates)
    )
    fuzzy_pairs = [
        _match_accounts_by_rule(unmatched_candidates, candidate_records, "accents"),
        _match_accounts_by_rule(unmatched_candidates, candidate_records, "particles"),
        _match_accounts_by_rule(unmatched, records, "misspelt"),
        _birth_date_rule_pairs(unmatched, records),
    ]
    return union_all(
        [
            standard_pairs,
            _keep_highest_priority_rule(materialize(union_all(fuzzy_pairs))),
        ]
    )


@dated
def run_linkage_cascade(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Return one decision per matched sole owner, from the highest-priority of six rules, with their holding counts.

    The register is cleaned once for all rules, unless it is already prepared. The accepted pairs are written to
    ``<out_dir>/evidence`` with their rule and the raw names and dates of both sides.
    """
    records = leads.register(spark, data)
    if not Sources.of(data).prepared_register:
        records = materialize(with_folded_names(records))
    owners = sole_owners(scan_owners(spark, data))
    evidence = StoredTable(spark, f"{output_folder(spark, out_dir)}/evidence")
    evidence.replace(
        accepted_pairs(
            materialize(
                owners.dropna(subset=PERSON_COLUMNS).select(*_HOLDER, *PERSON_COLUMNS)
            ),
            records,
        )
    )

    by_account = with_death_date(evidence.read()).groupBy("id_dnupro", "rule")
    decisions = by_account.agg(
        F.count("*").alias("n_records"), *death_span_aggs()
    ).withColumns(death_flags(rules))
    decisions = decisions.drop("first_death", "last_death")
    return attach_holding_counts(
        decisions, scan_parcel_links(spark, data), scan_premises(spark, data)
    )


def majority_verdicts(
    reviews: DataFrame, owners: DataFrame, deaths: DataFrame
) -> DataFrame:
    """Return the majority ``verdict`` per reviewed pair whose sole owner and record are unchanged since the review."""
    net_votes = F.expr(
        "count_if(meme_personne) - count_if(NOT meme_personne) AS balance"
    )
    majorities = (
        reviews.groupBy(*_HOLDER, *_RECORD).agg(net_votes).filter("balance != 0")
    )
    with_owner = materialize(
        skew_join(
            majorities, owners.select(*_HOLDER), _HOLDER, "semi", nulls_equal=True
        )
    )
    stale = absent_from(
        with_owner.select(*_RECORD).distinct(),
        KeyBloomFilter(with_owner, _RECORD).likely(deaths),
        _RECORD,
    )
    current = skew_join(with_owner, stale, _RECORD, "anti", nulls_equal=True)
    return current.selectExpr(*_HOLDER, *_RECORD, "balance > 0 AS verdict")


def reviewed_accounts(linked_pairs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each account with a linked or confirmed pair, its ``status`` and the death date range of its accepted pairs.

    ``basis`` is ``clerk`` if any of the account's pairs is confirmed, otherwise the ``rule`` that linked them.
    """
    pairs = union_all([linked_pairs, verdicts]).groupBy("id_dnupro", *_RECORD)
    pairs = pairs.agg(
        *map(
            F.expr,
            (
                "max(rule) AS rule",
                "count(rule) > 0 AS linked",
                "max(verdict) AS verdict",
            ),
        )
    )
    resolved_pairs = pairs.filter("linked OR verdict").withColumn(
        "stands", F.coalesce("verdict", "linked")
    )
    status = (
        F.when(~F.bool_or("stands"), "withdrawn")
        .when(~F.bool_or("linked"), "added")
        .when(F.bool_or("verdict"), "confirmed")
        .otherwise("unconfirmed")
    )
    dated_pairs = with_death_date(
        resolved_pairs.withColumn("date_deces", F.expr("if(stands, date_deces, NULL)"))
    )
    basis = F.expr("if(bool_or(verdict), 'clerk', max(rule)) AS basis")
    return dated_pairs.groupBy("id_dnupro").agg(
        status.alias("status"), basis, *death_span_aggs()
    )


@dated
def apply_clerk_reviews(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Write both reports with the clerks' verdicts applied, and return the outcome for each account.

    An (owner, death record) pair is accepted if most of its reviews confirm it or, with no majority either way, if the
    standard rule links it. An account is ``withdrawn`` if none of its pairs is accepted, ``added`` if the rule linked
    none, and otherwise ``confirmed`` or ``unconfirmed``. Each run overwrites ``<out_dir>/parcels/current`` and
    ``<out_dir>/premises/current``, which expose exactly the corrected rows to any Parquet reader.
    """
    sources = require_lambert_93(data).opened(spark, (*REPORT_SOURCES, VERIFICATIONS))
    owners = materialize(sole_owners_at_date(scan_owners(spark, sources), rules.as_of))
    linked_pairs = _match_accounts_by_rule(
        owners, leads.register(spark, sources, owners), "standard"
    )
    verdicts = majority_verdicts(
        scan(spark, sources, VERIFICATIONS), owners, scan_deaths(spark, sources)
    )
    accounts = reviewed_accounts(linked_pairs, verdicts).join(
        owners.select("id_dnupro", "age"), "id_dnupro"
    )
    accounts = materialize(accounts.withColumns(death_flags(rules)))

    deceased = keep_plausible_ages(accounts.filter("status != 'withdrawn'"), rules)
    filtered_sources = leads.filter_sources_by_owners(spark, sources, deceased)
    parcels = materialize(leads.parcel_leads(spark, filtered_sources, deceased))
    premises = materialize(
        leads.premises_leads(spark, filtered_sources, deceased, rules)
    )
    out_dir = output_folder(spark, out_dir)
    PublishedTable(spark, f"{out_dir}/parcels").replace(
        reports.format_parcel_report(parcels, sources.srid)
    )
    dwellings = reports.format_dwelling_report(premises, PREMISES_REPORT, sources.srid)
    PublishedTable(spark, f"{out_dir}/premises").replace(oldest_death_first(dwellings))

    summary = accounts.select("id_dnupro", "status", "date_deces", *DEATH_FLAG_COLUMNS)
    for count_col, df in (("parcel_rows", parcels), ("premises_rows", premises)):
        summary = summary.join(
            df.groupBy("id_dnupro").agg(F.count("*").alias(count_col)),
            "id_dnupro",
            "left",
        ).fillna(0, count_col)
    return summary
