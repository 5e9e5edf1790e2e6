"""Test previous-week counters and retention on hand-built nightly loads."""

from datetime import date

import pytest

from talkmart.operators.warehouse import snapshots
from talkmart.operators.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from talkmart.plans import maintenance
from talkmart.schemas import DEPLOYS, FACTS
from talkmart.sources.tables import read_table, table_path
from tests.builders import december, fact, frame, vid
from tests.comparison import assert_rows, collect_sorted

# Load n runs on December n and records 100 * n views. The current date is December 10.
NOW = december(10)
DEPLOY_IDS_BY_VIDEO = {
    "nightly": range(1, 11),
    "gaps": (1, 4, 10),
    "one_aged": (4, 10),
    "young": (10,),
}


@pytest.fixture
def deploys(spark):
    return frame(spark, DEPLOYS, [(n, december(n)) for n in range(1, 11)])


@pytest.fixture
def facts(spark):
    pairs = [
        (name, deploy_id)
        for name, deploy_ids in DEPLOY_IDS_BY_VIDEO.items()
        for deploy_id in deploy_ids
    ]
    rows = [
        fact(
            n,
            name,
            deploy_id,
            100 * deploy_id,
            previous_week_views=7,
            previous_week_likes=7,
        )
        for n, (name, deploy_id) in enumerate(pairs)
    ]
    return frame(spark, FACTS, rows)


def previous_week(facts, condition):
    return facts.filter(condition).select(
        "video_id", "previous_week_views", "previous_week_likes"
    )


def test_retention_keeps_load_exactly_eight_days_old(facts, deploys):
    retained = snapshots.drop_expired(facts, deploys, NOW)
    assert_rows(retained, collect_sorted(facts.filter("deploy_id >= 2")))


def test_calendar_assigns_sequential_date_ids(spark):
    days = collect_sorted(DEFAULT_CALENDAR.table(spark))
    assert (days[0], days[-1]) == ((1, 2010, 1, 1), (5844, 2025, 12, 31))
    assert days[5113] == (5114, 2024, 1, 1)
    extended_calendar = Calendar(last_day=date(2030, 12, 31))
    assert Calendar.from_table(extended_calendar.table(spark)) == extended_calendar


@pytest.mark.parametrize(
    "job", [maintenance.fill_previous_week, maintenance.backfill_previous_week]
)
def test_fill_jobs_change_only_previous_week_columns(spark, awkward_dir, tmp_path, job):
    returned = job(spark, awkward_dir, str(tmp_path)).drop("changed")
    written = read_table(spark, str(tmp_path), FACTS)
    assert_rows(written.select(returned.columns), collect_sorted(returned))
    original = read_table(spark, awkward_dir, FACTS).select(FACTS.columns[:-2])
    assert_rows(written.select(original.columns), collect_sorted(original))


def test_audit_reports_violations_by_row_key(spark, awkward_dir, tmp_path):
    maintenance.warehouse_audit(spark, awkward_dir, str(tmp_path))
    violations = collect_sorted(
        spark.read.parquet(table_path(str(tmp_path), "violations"))
    )

    def get_violated_rules(key):
        return {rule for _, row_key, rule in violations if row_key == key}

    assert get_violated_rules(vid("case")) == {"title_length", "duration_length"}
    assert get_violated_rules("1") == {"repeated_snapshot"}
    assert get_violated_rules("2") == set()
    assert get_violated_rules("5") == {"unknown_category", "unknown_date", "stale_date"}
    assert get_violated_rules("7") == {"unknown_video"}
    assert get_violated_rules("8") == {"unknown_deploy", "unknown_date"}
