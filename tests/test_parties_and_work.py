"""Applicant matching, rolling counts, peaks of open work and path conformance on hand-built rows."""

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from casebook.functions.groups import linked_groups
from casebook.operators import conformance, key_figures, parties, tasks, turnaround
from casebook.sources.extracts import SCHEMAS
from casebook.sources.store import read_monthly

from .test_case_histories import usable

D, T = dt.date, dt.datetime


def test_groups_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    random.Random(1).shuffle(links)
    found = dict(map(tuple, linked_groups(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


# Names made up for the test.
OURS = [
    (1, "PERSON", "Żaneta  Łoś", D(1980, 1, 1)), (2, "PERSON", " ZANETA LOS", D(1980, 1, 1)), (3, "PERSON", "Zaneta Los", D(1980, 1, 2)),
    (4, "COMPANY", "Alfa", None), (5, "COMPANY", "Alba", None), (6, "COMPANY", "Abba", None), (7, "PERSON", "Alfa", None),
    (8, "COMPANY", " ", None), (9, "COMPANY", "", None), (10, "COMPANY", None, None), (11, "COMPANY", "ab", None), (12, "COMPANY", "ba", None),
]
THEIRS = [(4, "COMPANY", "ALFAA", None), (5, "PERSON", "Ewa", D(1990, 1, 1)), (6, "PERSON", "Ewaa", D(1990, 1, 1)), (3, "PERSON", "Eva", D(1990, 1, 1))]


def test_records_of_one_applicant_are_linked(spark):
    mine = spark.createDataFrame([(i, t, n, None, None, b, None) for i, t, n, b in OURS], SCHEMAS["applicants"])
    theirs = spark.createDataFrame([(i, t, n, b, None) for i, t, n, b in THEIRS], SCHEMAS["partner_applicants"])
    got = {(r.register[:4], r.party_id): (r.kept_register[:4], r.kept_party_id, r.n_records) for r in parties.applicant_matches(mine, theirs).collect()}
    assert got == {
        ("appl", 1): ("appl", 1, 2), ("appl", 2): ("appl", 1, 2),
        **dict.fromkeys([("appl", 4), ("appl", 5), ("appl", 6), ("part", 4)], ("appl", 4, 4)),
        **dict.fromkeys([("part", 3), ("part", 5), ("part", 6)], ("part", 3, 3)),
    }


def test_planted_copies_are_found(spark, small_dir):
    """Names retyped with one slip are linked to their source, and other names are left alone."""
    draw = random.Random(3)
    people = spark.read.schema(SCHEMAS["applicants"]).parquet(f"{small_dir}/applicants.parquet").where("birth_date IS NOT NULL").collect()
    copies = []
    for r in people:
        name, at = r.display_name, draw.randrange(len(r.display_name))
        slip = draw.choice([name[:at] + name[at + 1 :], name[:at] + "x" + name[at:], name[:at] + "q" + name[at + 1 :], name.upper()])
        copies.append((r.party_id + 10**12, r.party_type, slip, r.birth_date, None))
    mine, theirs = spark.createDataFrame(people, SCHEMAS["applicants"]), spark.createDataFrame(copies, SCHEMAS["partner_applicants"])
    kept = {(r.register, r.party_id): (r.kept_register, r.kept_party_id) for r in parties.applicant_matches(mine, theirs).collect()}
    linked = sum(kept.get(("partner_applicants", c[0])) == kept.get(("applicants", c[0] - 10**12), 0) for c in copies)
    assert linked == len(copies)
    assert len(set(kept.values())) >= 0.95 * len(people)


def test_rolling_counts_come_from_stored_months(spark, tmp_path):
    rows = [(i, i % 700, None, "P", D(2022 + i % 3, 1 + i % 5, 9), None) for i in range(3000)] + [(9999, None, None, "P", D(2030, 1, 1), None)]
    path = str(tmp_path / "summaries")
    parties.store_party_summaries(usable(spark, rows), path)
    # A later run adds a month without touching the others.
    parties.store_party_summaries(usable(spark, [(1, 5, None, "P", D(2026, 1, 1), None), (2, 5, None, "P", D(2026, 1, 3), None)]), path)
    got = {r.month: r.n_parties_12m for r in parties.rolling_distinct_parties(read_monthly(spark, path)).collect()}
    assert len(got) == 49 and got[D(2026, 1, 1)] == 1 and got[D(2025, 8, 1)] == 0
    for month, n in got.items():
        since = D(month.year - 1, month.month, 28)
        want = len({r[1] for r in rows[:3000] if since < r[4] and (r[4].year, r[4].month) <= (month.year, month.month)} | ({5} if month == D(2026, 1, 1) else set()))
        assert n == pytest.approx(want, rel=0.05)


def test_peak_counts_tasks_open_at_one_moment(spark):
    at = lambda month, day, hour=0: T(2024, month, day, hour)
    rows = [
        ("a", at(1, 5), at(1, 7)), ("a", at(1, 7), at(3, 1)), ("a", at(1, 9), at(1, 9)), ("a", at(1, 9), at(1, 8)),
        ("a", at(2, 3), at(2, 4)), ("a", at(2, 8), at(2, 9)), (None, at(2, 1), None), ("", at(2, 1), at(2, 1, 1)), ("b", at(3, 2), at(3, 2)),
    ]
    table = spark.createDataFrame([(i, i, "PRICING", who, a, b, None) for i, (who, a, b) in enumerate(rows)], SCHEMAS["review_tasks"])
    got = {(r.month.month, r.assignee): (r.peak_open, r.peak_at) for r in tasks.peak_open_tasks(table).collect()}
    assert got == {
        (1, "a"): (1, at(1, 5)), (2, "a"): (2, at(2, 3)), (2, None): (1, at(2, 1)), (3, None): (1, at(3, 1)), (2, ""): (1, at(2, 1)),
    }


def test_conformance_equals_trying_every_selection(spark):
    draw = random.Random(4)
    names = [*conformance.STEPS]
    stages = {"SUBMITTED": 1, "TRIAGE": 2, "RISK_REVIEW": 3, "DECISION": 4, "ISSUED": 5, "DECLINED": 5, "REFERRED": None}
    paths = {0: ["TRIAGE", "SUBMITTED", "DECISION", "DECISION"], 1: ["REFERRED"]} | {i: draw.choices([*stages], k=draw.randint(1, 9)) for i in range(2, 150)}
    rows = [(100 * i + k, i, T(2024, 1, 1 + k // 3, 5), s, None, "core", T(2024, 2, 1), None) for i, p in paths.items() for k, s in enumerate(p)]
    table = spark.createDataFrame(rows + rows[::3], SCHEMAS["case_events"])
    got = {r.app_id: tuple(r)[1:] for r in conformance.path_conformance(table).collect()}
    for i, path in paths.items():
        steps = [stages[s] for s in path if stages[s]]
        if not steps:
            assert i not in got
            continue
        chosen = min((c for n in range(1, 6) for c in combinations(steps, n) if all(a < b for a, b in zip(c, c[1:]))), key=lambda c: (-len(c), c))
        skipped = [names[s - 1] for s in range(1, max(steps)) if s not in steps]
        misplaced = [names[s - 1] for s in sorted({*steps} - {*chosen})]
        assert got[i] == (">".join(skipped), ">".join(misplaced), len(steps) - len({*steps}))
    assert got[0] == ("RISK_REVIEW", "TRIAGE", 1)


def test_drivers_add_up_to_the_change(spark):
    draw = random.Random(6)
    rows = []
    for i in range(300):
        closed = D(2024, draw.choice([1, 2, 3, 5]), draw.randint(1, 28))
        rows.append((i, 1, None, draw.choice("PQ") if closed.month != 2 else "R", closed - dt.timedelta(days=draw.randint(0, 60)), closed))
    table = usable(spark, rows)
    effects = {r.month: (r.total, r.n) for r in turnaround.turnaround_drivers(table).groupBy("month").agg(F.sum(F.expr("mix_effect + speed_effect")).alias("total"), F.count("*").alias("n")).collect()}
    mean = {r.month: r.mean_days for r in turnaround.monthly_turnaround(table).collect()}
    assert effects == {D(2024, m, 1): (pytest.approx(mean[D(2024, m, 1)] - mean[D(2024, m - 1, 1)], abs=1e-5), 3) for m in (2, 3)}


def test_key_figures_fill_quiet_months(spark):
    table = usable(spark, [(1, 1, None, "P", D(2023, 1, 5), None), (2, 1, None, "P", D(2023, 1, 5), D(2024, 2, 5))])
    rows = key_figures.monthly_key_figures(table).collect()
    got = {(r.month, r.figure): (r.value, r.previous_month, r.last_year) for r in rows}
    assert len(rows) == 14 * 8
    assert got[D(2024, 2, 1), "open_cases"] == (1, 2, 2) and got[D(2024, 1, 1), "cases_opened"] == (0, 0, 2)
    assert got[D(2023, 2, 1), "median_days"] == (None, None, None) and got[D(2024, 2, 1), "acceptance_rate"] == (1, None, None)
