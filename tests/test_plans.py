"""Test that the physical plans use strategies that scale to large inputs."""

import re

import pytest

from escheat import Sources
from escheat.jobs import JOBS
from escheat.operators.joins import skew_join
from escheat.operators.linkage import PersonIndex
from escheat.scratch import materialize
from escheat.session import temporary_settings
from escheat.streaming.transfers import join_transfers_after_notices
from tests.compare import assert_same_rows
from tests.tables import make_single_estate_tables

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}
SMALL_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with temporary_settings(spark, NO_BROADCAST_CONF):
        yield explain


@pytest.mark.parametrize(
    "name",
    ["deceased_owner_parcels", "deceased_owner_premises", "accent_folded_matches"],
)
def test_matching_uses_jvm_equi_joins_and_broadcasts_only_date_lookup(
    spark, sample, plan_of, name
):
    plan = plan_of(JOBS[name](spark, sample))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|SinglePartition", plan)
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#\d+\]", plan)) == {"birth_date"}
    assert plan.count("regexp_replace(date_naissance") == 1


def test_premises_report_pushes_down_filters_and_prunes_columns(spark, sample, plan_of):
    plan = plan_of(JOBS["deceased_owner_premises"](spark, sample))
    assert "In(dteloc, [1,2])" in plan
    assert "ReadSchema: struct<id_par:string,geom:binary>" in plan
    assert not re.search("dvltrt|dnumql|ccodem", plan)


def test_outlines_are_validated_after_range_partition_sampling(spark, sample, plan_of):
    downstream, _, upstream = plan_of(
        JOBS["deceased_owner_premises"](spark, sample)
    ).partition("Exchange rangepartitioning")
    assert (
        "raise_error" in downstream
        and "Scan" in upstream
        and "raise_error" not in upstream
    )


@pytest.mark.parametrize("name", ["commune_worklists", "review_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward, plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(JOBS[name](spark, awkward)))


def test_skew_join_splits_hot_key_despite_aggregation_on_join_key(spark, plan_of):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS value"
    )
    with temporary_settings(spark, SMALL_TASKS_CONF):
        joined_df = (
            skew_join(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg({"value": "max", "count": "sum"})
        )
        assert len(joined_df.collect()) == 40_001
        assert "skew=true" in plan_of(joined_df)


def test_both_notice_batch_joins_split_skewed_birth_date(spark, plan_of):
    birth_date_expr = (
        "date_add(DATE '1900-01-01', int(if(id % 3 = 0, 0, id))) AS birth_date"
    )
    base_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", birth_date_expr, "timestamp_seconds(id) AS emis_le"
    )
    persons_df = base_df.selectExpr("*", "'GALL' AS surname", "'ANNE' AS given_names")
    deaths_df = base_df.selectExpr(
        "birth_date",
        "'GALL' || sha1(string(id)) AS nom_norm",
        "'ANNE' prenom_norm",
        "'' date_deces",
    )
    transfer_exprs = (
        "id AS id_mutation",
        "'A' AS id_dnupro",
        "'L' AS id_local",
        "'V' AS nature",
        "'B' AS new_account",
    )
    with temporary_settings(spark, SMALL_TASKS_CONF):
        matches_df = PersonIndex(persons_df).match(materialize(deaths_df))
        pairs_df = join_transfers_after_notices(
            persons_df.selectExpr("*", "id AS id_avis"),
            persons_df.filter("id = 29997").selectExpr("*", *transfer_exprs),
            1,
        )
        assert (len(matches_df.collect()), len(pairs_df.collect())) == (30_000, 10_000)
        assert "skew=true" in plan_of(matches_df) and "skew=true" in plan_of(pairs_df)


def test_birth_date_filters_are_pushed_down_to_prepared_register(
    spark, awkward, tmp_path, plan_of
):
    JOBS["prepare_death_register"](spark, awkward, tmp_path)
    centenarians_df = JOBS["unmatched_centenarians"](
        spark, Sources(awkward, prepared_register=tmp_path)
    )
    assert (
        "GreaterThanOrEqual(birth_date,1825-06-15), LessThanOrEqual(birth_date,1925-06-15)"
        in plan_of(centenarians_df)
    )

    overrides = {
        "proprietaire": spark.createDataFrame(
            [
                make_single_estate_tables()["proprietaire"][0]
                | {"dnomlp": "", "dprnlp": ""}
            ]
        )
    }
    summary_df = JOBS["owner_death_summary"](
        spark, Sources(awkward, overrides, prepared_register=tmp_path)
    )
    assert (
        "GreaterThanOrEqual(birth_date,1930-03-04), LessThanOrEqual(birth_date,1930-03-04)"
        in plan_of(summary_df)
    )
    assert_same_rows(
        summary_df.collect(),
        [JOBS["owner_death_summary"](spark, Sources(awkward, overrides)).first()],
    )


def test_lot_join_does_not_broadcast_premises_despite_small_size_estimate(
    spark, sample, capsys
):
    JOBS["lot_share_balance"](spark, sample).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [id_local" in plan and "Broadcast" not in plan


def test_accent_folded_matches_group_accounts_once_and_never_broadcast_owners(
    spark, awkward, capsys
):
    matches_df = JOBS["accent_folded_matches"](spark, awkward)
    matches_df.explain()
    assert not any("proprietaire" in path for path in matches_df.inputFiles())
    assert "SortMergeJoin [_key_hash" in capsys.readouterr().out
