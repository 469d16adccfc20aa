from datetime import date
from inspect import signature

from escheat import Rules, rules
from escheat.jobs import JOBS
from escheat.plans.reports import sole_owners_with_age
from escheat.rules import today as real_today
from tests.tables import make_single_estate_tables, write_tables


def test_as_of_defaults_to_current_date(monkeypatch):
    monkeypatch.setattr(rules, "today", real_today)
    assert Rules().as_of == date.today()


def test_job_resolves_as_of_date_at_call_time(spark, tmp_path, monkeypatch):
    source_dir = write_tables(tmp_path, **make_single_estate_tables())
    monkeypatch.setattr(rules, "today", lambda: date(2040, 3, 4))
    assert sole_owners_with_age(spark, source_dir).first().age == 110
    assert (
        sole_owners_with_age(spark, source_dir, Rules(as_of=date(2000, 3, 4)))
        .first()
        .age
        == 70
    )
    assert sole_owners_with_age.on_snapshot(spark, source_dir).first().age == 95


def test_jobs_expose_on_snapshot_iff_they_accept_rules():
    assert all(
        hasattr(job, "on_snapshot") == ("rules" in signature(job).parameters)
        for job in JOBS.values()
    )
