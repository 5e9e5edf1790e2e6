"""Test declarative constraint rules on tables with no predefined schema."""

import json
import random
from collections import Counter

import pytest

from talkmart.operators.relational import skew
from talkmart.operators.relational.constraints import Rule, with_violation_reasons
from talkmart.plans import constraints
from talkmart.schemas import COMMENTS, VIDEOS
from talkmart.sources.tables import read_table, read_tables, table_path
from tests.builders import frame
from tests.comparison import assert_rows
from tests.settings import temporary_settings
from tests.test_plan_shapes import plan_of
from tests.test_video_storage import count_shuffles_per_scan

SEATS = [
    (1, "A", 1, "ok"),
    (2, "A", 1, "🙂🙂"),
    (2, "A", 1, "🙂🙂"),
    (3, "a", 1, "long"),
    (4, None, 1, None),
    (5, None, 1, ""),
]
SEAT_RULES = [
    {
        "table": "seats",
        "kind": "reference",
        "columns": ["a.row", "seat no"],
        "references": "plan",
    },
    {"table": "seats", "kind": "key", "columns": ["a.row", "seat no"]},
    {"table": "seats", "kind": "key", "columns": ["tic`ket"]},
    {"table": "seats", "kind": "length", "columns": ["reasons"], "limit": 2},
    {"table": "seats", "kind": "not_null", "columns": ["reasons"]},
    {"table": "plan", "kind": "key", "columns": ["row"]},
]


def test_rules_file_splits_tables_into_accepted_and_rejected_rows(spark, tmp_path):
    data_dir, out_dir, rules_path = (
        str(tmp_path / name) for name in ("in", "out", "rules.jsonl")
    )
    columns = ["tic`ket", "a.row", "seat no", "reasons"]
    seats = frame(spark, "a int, b string, c bigint, d string", SEATS).toDF(*columns)
    seats.write.parquet(table_path(data_dir, "seats"))
    seating_plan = frame(
        spark, "row string, seat int, price int", [("A", 1, 5), ("A", 1, 5)]
    )
    seating_plan.write.parquet(table_path(data_dir, "plan"))
    (tmp_path / "rules.jsonl").write_text("\n\n".join(map(json.dumps, SEAT_RULES)))

    results = constraints.enforce_constraints(spark, data_dir, out_dir, rules_path)
    rejected = [
        (*SEATS[0], "key:a.row+seat no"),
        (*SEATS[1], "key:a.row+seat no,key:tic`ket"),
        (*SEATS[3], "length:reasons,reference:a.row+seat no"),
        (*SEATS[4], "not_null:reasons"),
    ]
    expected = [("seats", str(row[0]), row[-1], False) for row in rejected]
    expected += [("seats", "2", "", True), ("seats", "5", "", True)]
    assert_rows(
        results, [*expected, ("plan", "A", "", True), ("plan", "A", "key:row", False)]
    )
    accepted = spark.read.parquet(table_path(out_dir, "seats"))
    assert accepted.dtypes == seats.dtypes
    assert_rows(accepted, [SEATS[1], SEATS[5]])
    assert_rows(spark.read.parquet(table_path(out_dir, "rejected_seats")), rejected)
    report = read_table(spark, out_dir, constraints.CONSTRAINT_REPORT)
    assert_rows(report, [("plan", 1, 1), ("seats", 2, 4)])


def test_many_violations_and_skewed_keys_match_reference(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "_SMALL_TABLE_BYTES", 0)
    rng = random.Random(0)
    rows = [
        (n, rng.choice([None, *range(80)]), rng.choice([None, *"abcd"]))
        for n in range(200)
    ]
    rows += [(500, 7, "d")] * 100
    rules = [
        Rule("t", "key", ["code"]),
        Rule("t", "reference", ["owner"], references="owners"),
    ]
    ref_tables = {
        "owners": frame(spark, "name string", [("a",), ("a",), ("b",), (None,)])
    }
    actual = with_violation_reasons(
        frame(spark, "id int, code int, owner string", rows), rules, ref_tables
    )

    expected, seen = [], Counter()
    for row_id, code, owner in reversed(rows):
        is_duplicate, seen[code] = code is not None and seen[code], 1
        violations = ["key:code"] * is_duplicate + ["reference:owner"] * (
            owner in ("c", "d")
        )
        expected.append((row_id, code, owner, ",".join(violations)))
    assert_rows(actual, expected)


def test_table_is_not_shuffled_when_few_values_violate_rules(spark, sample_dir):
    comments, videos = read_tables(spark, sample_dir, COMMENTS, VIDEOS)
    rules = [rule for rule in constraints.DEFAULT_RULES if rule.table == COMMENTS.name]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(with_violation_reasons(comments, rules, {VIDEOS.name: videos}))
    assert count_shuffles_per_scan(plan, "text#") == [0]


def test_empty_rules_accept_all_rows_and_invalid_rules_raise(spark):
    df = frame(spark, "id int", [(None,)])
    assert_rows(with_violation_reasons(df, []), [(None, "")])
    with pytest.raises(ValueError, match="lacks the columns name"):
        with_violation_reasons(df, [Rule("t", "not_null", ["name"])])
    invalid_rules = {
        "unique": ["id"],
        "key": "id",
        "length": ["id"],
        "reference": ["id"],
    }
    for kind, columns in invalid_rules.items():
        with pytest.raises(ValueError):
            Rule("t", kind, columns)


def reference(table: str, column: str, ref_table: str, *ref_columns: str) -> dict:
    rule = {
        "table": table,
        "kind": "reference",
        "columns": [column],
        "references": ref_table,
    }
    return rule | ({"referenced_columns": ref_columns} if ref_columns else {})


@pytest.fixture(scope="module")
def programme_dir(spark, tmp_path_factory):
    """Write events, talks and slides tables linked by foreign keys and return their directory."""
    data_dir = str(tmp_path_factory.mktemp("programme"))
    tables = {
        "events": (
            "id int, code string, city string",
            [(1, "x", "Ghent"), (2, "y", None)],
        ),
        "talks": (
            "id int, event string",
            [(10, "x"), (11, "y"), (12, "z"), (13, None)],
        ),
        "slides": (
            "id int, talk int",
            [(20, 10), (21, 11), (22, 12), (23, 13), (24, 14)],
        ),
    }
    for name, (schema, rows) in tables.items():
        frame(spark, schema, rows).write.parquet(table_path(data_dir, name))
    return data_dir


def run_enforce_constraints(
    spark, data_dir: str, tmp_path, rules: list[dict], cascade: bool
):
    (tmp_path / "rules.jsonl").write_text("\n".join(map(json.dumps, rules)))
    paths = str(tmp_path / "out"), str(tmp_path / "rules.jsonl")
    return constraints.enforce_constraints(spark, data_dir, *paths, cascade)


@pytest.mark.parametrize("cascade", [False, True])
def test_rejections_propagate_only_with_cascade(
    spark, programme_dir, tmp_path, cascade
):
    rules = [
        reference("slides", "talk", "talks"),
        reference("talks", "event", "events", "code"),
        {"table": "events", "kind": "not_null", "columns": ["city"]},
    ]
    results = run_enforce_constraints(spark, programme_dir, tmp_path, rules, cascade)

    rejected = [(2, "not_null:city"), (12, "reference:event"), (24, "reference:talk")]
    report = [("events", 1, 1), ("talks", 3, 1), ("slides", 4, 1)]
    if cascade:
        rejected += [
            (11, "reference:event"),
            (21, "reference:talk"),
            (22, "reference:talk"),
        ]
        report = [("events", 1, 1), ("talks", 2, 2), ("slides", 2, 3)]
    assert_rows(results.filter("NOT accepted").select("row_key", "reasons"), rejected)
    assert_rows(
        read_table(spark, str(tmp_path / "out"), constraints.CONSTRAINT_REPORT), report
    )


@pytest.mark.parametrize(
    ("faulty", "message"),
    [
        (reference("talks", "id", "slides", "talk"), "cycle"),
        (reference("talks", "id", "talks"), "cycle"),
        (reference("talks", "event", "events", "name"), "events lacks columns"),
        (reference("talks", "venue", "events"), "talks lacks the columns venue"),
        (reference("talks", "event", "events", "code", "city"), "one per column"),
    ],
)
def test_invalid_rule_fails_job_before_any_write(
    spark, programme_dir, tmp_path, faulty, message
):
    rules = [reference("slides", "talk", "talks"), faulty]
    with pytest.raises(ValueError, match=message):
        run_enforce_constraints(spark, programme_dir, tmp_path, rules, cascade=True)
    assert not (tmp_path / "out").exists()
