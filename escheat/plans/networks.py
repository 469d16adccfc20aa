"""Connected components of accounts linked by shared death records or shared holders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.operators.components import linked_groups, with_component_id
from escheat.operators.joins import skew_join
from escheat.operators.linkage import join_person_results, mark_deceased, match_persons
from escheat.operators.owners import (
    PERSON_COLUMNS,
    distinct_holders,
    keep_complete_identities,
    materialize_sole_owners,
)
from escheat.operators.sieves import KeyBloomFilter, find_duplicate_candidates
from escheat.plans import leads
from escheat.schemas import DEATHS
from escheat.scratch import materialize
from escheat.sources.catalog import Data, scan_owners


def identity_clusters(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster matched accounts transitively by shared death records, so that each cluster is reviewed once."""
    owners = materialize_sole_owners(scan_owners(spark, data))
    record_cols = DEATHS.schema.names
    matches = materialize(
        match_persons(owners, leads.register(spark, data))
        .select(*PERSON_COLUMNS, *record_cols)
        .distinct()
    )
    owners = materialize(KeyBloomFilter(matches, PERSON_COLUMNS).likely(owners))
    # All of a person's accounts have the same matches, so the minimum account ID represents them.
    persons = owners.groupBy(*PERSON_COLUMNS).agg(
        F.min("id_dnupro").alias("first_account")
    )
    # Use a sort-merge join: names compress so well that size on disk can't show whether they are safe to broadcast.
    pairs = materialize(join_person_results(matches.hint("merge"), persons))

    edges = materialize(
        find_duplicate_candidates(
            pairs.select("first_account", *record_cols), record_cols
        )
    )
    components = materialize(
        linked_groups(edges, "first_account", record_cols, "cluster_id")
    )
    clustered = materialize(with_component_id(pairs, components))
    members = join_person_results(
        owners.hint("merge"), clustered.select(*PERSON_COLUMNS, "cluster_id").distinct()
    )
    account_counts = members.groupBy("cluster_id").agg(
        F.count("id_dnupro").alias("n_accounts")
    )
    record_counts = clustered.groupBy("cluster_id").agg(
        F.count_distinct(F.struct(*record_cols)).alias("n_records")
    )
    members_with_counts = skew_join(
        members, account_counts.join(record_counts, "cluster_id"), ["cluster_id"]
    )
    return members_with_counts.select(
        "id_dnupro", "cluster_id", "n_accounts", "n_records"
    )


def co_ownership_networks(spark: SparkSession, data: Data) -> DataFrame:
    """Group accounts transitively by shared holders and count the deceased, to gauge an unsettled estate's impact."""
    holders = materialize(distinct_holders(scan_owners(spark, data)).drop("n_rows"))
    networks = linked_groups(
        keep_complete_identities(holders), "id_dnupro", PERSON_COLUMNS, "network_id"
    )
    clustered = materialize(with_component_id(holders, networks))

    members = clustered.select("id_dnupro", "network_id").distinct()
    persons = mark_deceased(
        keep_complete_identities(clustered).drop("id_dnupro").distinct(),
        leads.register(spark, data),
    )
    network_sizes = (
        members.unionByName(
            persons.select("network_id", "deceased"), allowMissingColumns=True
        )
        .groupBy("network_id")
        .agg(
            F.count("id_dnupro").alias("n_accounts"),
            F.count("deceased").alias("n_persons"),
            F.count_if("deceased").alias("n_deceased"),
        )
    )
    return skew_join(members, network_sizes, ["network_id"]).select(
        "id_dnupro", *network_sizes.columns
    )
