"""Replaced person ids, against persons worked out anew for every day."""

import datetime as dt
import random

import pytest

from adlens.functions.times import request_time
from adlens.operators.identity import device_ids
from adlens.operators.person_changes import person_id_changes
from adlens.operators.persons import find_persons
from adlens.plans import identity as P
from adlens.schema import LOG_SCHEMA
from adlens.sources.tables import read_log

DAY = dt.timedelta(days=1)


def _names(lists):
    """Each id with the smallest id that it is linked to, by repeated merging."""
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for ids in lists:
        for x in ids:
            a, b = sorted((top(ids[0]), top(x)))
            parent[b] = a
    return {x: top(x) for x in list(parent)}


def _expected(seen):
    """``seen``: (day or None, ids) per row, hub ids left out."""
    days = sorted({d for d, _ in seen if d})
    changes, before = set(), {}
    for day in days:
        now = _names([ids for d, ids in seen if ids and (d or days[0]) <= day])
        changes |= {(day, name, now[name]) for name in set(before.values()) if now[name] != name}
        before = now
    return changes


def _log(spark, rows):
    names = LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LOG_SCHEMA)


def test_changes_equal_persons_of_every_day(spark):
    # Made-up devices that meet over eleven days; some rows have no usable time, some no ids.
    rng = random.Random(3)
    rows, seen = [], []
    for _ in range(260):
        day = dt.date(2026, 11, 1) + rng.randrange(11) * DAY if rng.random() < 0.95 else None
        own = {k: f"{rng.randrange(110):03d}" for k in rng.sample(["imei", "mac", "idfa"], rng.choice([0, 1, 1, 2, 2, 3]))}
        rows += [{**own, "requestdate": f"{day} 10:00:00" if day else "2026/11/05 10:00:00"}] * rng.choice([1, 1, 2])
        seen.append((day, [f"{p}: {own[k]}" for k, p in (("imei", "TM"), ("mac", "MC"), ("idfa", "ID")) if k in own]))
    expected = _expected(seen)
    got = [tuple(r) for r in person_id_changes(_log(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len({d for d, _, _ in expected}) > 5


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_changes_lead_to_the_names_of_the_whole_log(spark, request, which):
    base = request.getfixturevalue(which)
    log = read_log(spark, base)
    persons = {tuple(r.ids): (r.reduced, r.person) for r in find_persons(log).collect()}
    rows = log.select(request_time(log.requestdate).cast("date").alias("day"), device_ids().alias("ids")).distinct().collect()
    got = [tuple(r) for r in P.person_id_changes(spark, base).collect()]
    assert sorted(got) == sorted(_expected([(r.day, persons[tuple(r.ids)][0] if r.ids else []) for r in rows]))
    follow = {old: new for _, old, new in got}
    final = {x: person for reduced, person in persons.values() for x in reduced}
    for name in follow:
        last = name
        while last in follow:
            last = follow[last]
        assert last == final[name]


def test_logs_without_changes(spark):
    assert person_id_changes(_log(spark, [])).count() == 0
    assert person_id_changes(_log(spark, [{"imei": "1", "requestdate": "soon"}, {}])).count() == 0
    one_day = [{"imei": "1", "requestdate": "2026-11-01 00:00:00"}, {"imei": "1", "mac": "0", "requestdate": "2026-11-01 09:00:00"}]
    assert person_id_changes(_log(spark, one_day)).count() == 0


def test_links_between_ids_are_stored_as_numbers(spark, sf001, stored):
    assert P.person_id_changes(spark, sf001).count() > 0
    assert [name for name, kinds in stored if kinds.count("string") > 1] == ["changes"]
