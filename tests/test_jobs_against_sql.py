"""Test that every job with reference SQL returns the same columns, types and rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from escheat.jobs import JOBS
from escheat.plans import reports
from tests.compare import assert_matches_sql, get_reference_sql

# Also run on empty tables: jobs that act on an intermediate result, or that return rows even for empty input.
JOBS_WITHOUT_INPUT = """
    run_both_reports publish_premises_layer refresh_parcel_layer merge_death_notices merge_premises_transfers
    broken_references name_rarity_weights one_to_one_matches match_rule_accuracy approx_frequent_surnames
    surname_containment_exposure learned_lead_scores unsupervised_match_model backlog_by_month_end
    deceased_land_rollup approx_deceased_owner_counts approx_days_since_death dissolve_estate_outlines
    stream_notice_delays stream_transfers_after_notice export_geoparquet_layers apply_clerk_reviews run_linkage_cascade
    run_monthly_cycle
""".split()

CASES = [
    *(("awkward", name) for name, job in JOBS.items() if get_reference_sql(job)),
    *(
        ("sample", name)
        for name, job in JOBS.items()
        if job.__module__ == reports.__name__
    ),
    *(("empty", name) for name in JOBS_WITHOUT_INPUT),
]


def check(spark, folder, job):
    result_df = job(spark, folder)
    sql = get_reference_sql(job)
    return assert_matches_sql(result_df, folder, sql) if sql else result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark):
    """Yield a future for each selected case. Cases run concurrently because a single one leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["folder"], case["name"]): pool.submit(
            check, spark, request.getfixturevalue(case["folder"]), JOBS[case["name"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_job(checks, folder, name):
    rows = checks[folder, name].result()
    assert rows or folder == "empty", "the tables give this job nothing to do"
