"""Win curves, statements, reach plans, click rates and erasure: brute force, hand-worked cases and laws on whole tables."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from adlens.operators import campaigns as Ca
from adlens.operators import click_rate as Cr
from adlens.operators.identity import device_ids
from adlens.operators.persons import find_persons
from adlens.plans import campaigns as P
from adlens.plans import identity as I
from adlens.schema import LOG_FIELDS, LOG_SCHEMA


def _log(spark, rows):
    names = LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LOG_SCHEMA)


@pytest.fixture()
def many_ranges(spark):
    """Keeps small shuffles in several partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def test_win_curve_equals_the_exact_isotonic_fit(spark, many_ranges):
    rng = random.Random(3)
    bids = [(p, float(rng.randrange(40)), int(rng.random() < 0.3 + p * 0.2)) for p in (0, 0, 0, 1, 2) for _ in range(150)]
    rows = [{"adplatformproviderid": p, "bidprice": price, "iswin": won, "adorderid": 5, "iseffective": 1, "isbilling": 1, "isbid": 1} for p, price, won in bids]
    ignored = [{**rows[0], "bidprice": math.nan}, {**rows[0], "bidprice": None}, {**rows[0], "isbid": 0}]
    lost = {**rows[0], "adplatformproviderid": 9, "iswin": 1, "adorderid": 0, "bidprice": math.inf}
    expected = {(9, math.inf): Fraction(0)}
    for p in (0, 1, 2):
        own = defaultdict(list)
        for platform, price, won in bids:
            if platform == p:
                own[price].append(won)
        prices = sorted(own)

        def mean(a, b):
            outcomes = [won for price in prices[a:b + 1] for won in own[price]]
            return Fraction(sum(outcomes), len(outcomes))

        for i, price in enumerate(prices):  # the highest, over all starts, of the lowest mean from there on
            expected[p, price] = max(min(mean(a, b) for b in range(i, len(prices))) for a in range(i + 1))
    levels = Ca.win_curves(_log(spark, [*rows, *ignored, lost])).collect()
    got = {(p, price): [Fraction(r.wins, r.bids) for r in levels if r.adplatformproviderid == p and r.min_bidprice <= price <= r.max_bidprice]
           for p, price in expected}
    assert got == {key: [rate] for key, rate in expected.items()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_win_curves_hold_all_bids_and_rise(spark, request, which, many_ranges):
    base = request.getfixturevalue(which)
    levels = sorted(P.bid_landscape(spark, base).collect())
    bids = spark.read.parquet(f"{base}/ad_log.parquet").where("iseffective = 1 AND isbilling = 1 AND isbid = 1 AND NOT isnan(bidprice)")
    assert sum(r.bids for r in levels) == bids.count()
    assert sum(r.wins for r in levels) == bids.where("iswin = 1 AND adorderid <> 0").count()
    for a, b in zip(levels, levels[1:]):
        if a.adplatformproviderid == b.adplatformproviderid:
            assert b.level == a.level + 1 and a.max_bidprice < b.min_bidprice and a.win_rate < b.win_rate


def _line(**values):
    fields = {name: "" for name, _ in LOG_FIELDS} | {"iseffective": "1", "isbilling": "1", "adorderid": "1"} | values
    return ",".join(fields.values())


def test_statements_by_hand(spark):
    # Made-up deliveries; the first file is delivered twice.
    one, two = "logs/dt=2026-11-02/hour=00/a", "logs/dt=2026-11-03/hour=00/a"
    first = [(one, 1, _line(advertisersid="7", iswin="1", winprice="1500", adpayment="2000", requestdate="2026-11-02 00:00:01")),
             (one, 2, _line(advertisersid="7", iswin="0", winprice="500", adpayment="0", requestdate="2026-11-02 23:00:00")),
             (one, 3, _line(advertisersid="7", isbilling="0", winprice="9000"))]
    lines = [*first, *first, (two, 1, _line(advertisersid="7", iswin="1", winprice="250", adpayment="x", requestdate="2026-11-02 10:00:00")),
             (two, 2, _line(advertisersid="8", iswin="1", adorderid="0", requestdate="2026/11/03")), (two, 3, "short,line"),
             ("logs/dt=2026-02-30/a", 1, _line(advertisersid="7", winprice="NaN"))]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in Ca.billing_statements(spark.createDataFrame(lines, "source_file string, line_no long, line string")).collect()}
    days = [None, dt.date(2026, 11, 2), dt.date(2026, 11, 3)]
    odd = got.pop((None, 7, None))
    assert odd[0] == 0 and math.isnan(odd[1]) and odd[2] == 0
    assert got == {(days[1], 7, days[1]): (1, 2.0, 2.0), (days[2], 7, days[1]): (1, 0.25, 0.0), (days[2], 8, None): (0, 0.0, 0.0)}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_statements_add_up_to_the_lines_billed_once(spark, request, which):
    from adlens.sources.raw_log import parse_log

    lines = spark.read.parquet(f"{request.getfixturevalue(which)}/raw_log.parquet")
    once = parse_log(lines.dropDuplicates(["source_file", "line_no"])).where("iseffective = 1 AND isbilling = 1 AND winprice < 1e300")
    expected = {r.advertisersid: r.total for r in once.groupBy("advertisersid").agg((F.sum("winprice") / 1000).alias("total")).collect()}
    found = Ca.billing_statements(lines).groupBy("advertisersid").agg(F.sum("dsp_spend").alias("total")).collect()
    finite = {r.advertisersid: r.total for r in found if math.isfinite(r.total)}
    assert finite and all(math.isclose(expected[k], v, abs_tol=1e-9) for k, v in finite.items())


def test_reach_plan_equals_the_greedy_choice(spark):
    rng = random.Random(8)
    rows = [{"imei": f"i{rng.randrange(60)}", "appid": f"a{min(rng.randrange(30), rng.randrange(30)):02d}"} for _ in range(250)]
    rows += [{"imei": "i0", "appid": " "}, {"imei": "i0"}, {"appid": "a29"}, *rows[:50]]
    reach = defaultdict(set)
    for r in rows:
        if r.get("imei") and (r.get("appid") or "").strip():
            reach[r["appid"]].add(r["imei"])
    expected, seen = [], set()
    while any(reach[a] - seen for a in reach):
        app = min(reach, key=lambda a: (-len(reach[a] - seen), a))
        added = reach[app] - seen
        seen |= added
        expected.append((len(expected) + 1, app, len(reach[app]), len(added), len(seen)))
    log = _log(spark, rows)
    persons = find_persons(log)
    assert sorted(map(tuple, Ca.plan_reach(log, persons, 100).collect())) == expected
    assert sorted(map(tuple, Ca.plan_reach(log, persons, 3).collect())) == expected[:3]
    assert Ca.plan_reach(log.limit(0), persons).count() == 0


def test_click_weights_are_the_optimum(spark, sf001, tmp_path):
    rates = P.click_rate_prediction(spark, sf001, str(tmp_path))
    weights = {r.tag: r.weight for r in spark.read.parquet(f"{tmp_path}/weights").collect()}
    log = spark.read.parquet(f"{sf001}/ad_log.parquet")
    assert rates.count() == log.where("requestmode = 1").count() and rates.where("click_rate IS NULL OR click_rate <= 0").count() == 0
    tagged = P.tag_events(log, P.default_taggers(spark, sf001), keep=("sessionid", "requestmode", "iseffective"))
    examples = [(set(r.tags), r.requestmode == 3) for r in tagged.where("requestmode IN (2, 3) AND iseffective = 1").collect()]
    slope = defaultdict(float)
    for tags, clicked in examples:
        miss = 1 / (1 + math.exp(-weights[None] - sum(weights[t] for t in tags))) - clicked
        for t in (None, *tags):
            slope[t] += miss / len(examples)
    assert slope.keys() == weights.keys()
    assert abs(slope.pop(None)) < 1e-6  # probabilities add up to the clicks
    assert all(abs(s + 2 * Cr.PENALTY * weights[t]) < 1e-6 for t, s in slope.items())
    again = Cr.expected_click_rates(tagged.where("requestmode = 1"), PipelineModel.load(f"{tmp_path}/model"))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, rates.collect()))


def test_no_clicks_give_no_rate(spark):
    tagged = spark.createDataFrame([("s", 2, 1, ["x"]), ("t", 1, 1, ["x"])], "sessionid string, requestmode int, iseffective int, tags array<string>")
    assert Cr.fit_click_model(tagged) is None
    assert [tuple(r) for r in Cr.expected_click_rates(tagged.where("requestmode = 1"), None).collect()] == [("t", None)]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_erased_people_leave_nothing(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    log, runs = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("ad_log", "profile_runs"))
    asked = [r.userid for r in log.where("userid <> ''").select("userid").distinct().orderBy("userid").limit(30).collect()] + ["nobody"]
    account = {r.userid: tuple(r)[1:] for r in I.erase_people(spark, base, tuple(asked), str(tmp_path)).collect()}

    persons = {tuple(r.ids): (r.person, set(r.reduced)) for r in find_persons(log).collect() if r.person}
    own_ids = defaultdict(set)
    for person, ids in persons.values():
        own_ids[person] |= ids
    rows = [(r.userid, persons.get(tuple(r.ids), (None,))[0]) for r in log.select("userid", device_ids().alias("ids")).collect()]
    stored = [(r.profile_id, r.text) for r in runs.collect()]
    gone, gone_stored = set(), set()
    for user in asked:
        people = {p for u, p in rows if u == user and p}
        ids = set().union(*[own_ids[p] for p in people])
        covered = {i for i, (u, p) in enumerate(rows) if u == user or p in people}
        profiles = {i for i, (key, text) in enumerate(stored) if key in ids or any(e[-2:] == ",0" and e[:-2] in ids for e in (text or "").split(";"))}
        assert account[user] == (len(people), len(ids), len(covered), len(profiles)), user
        gone |= covered
        gone_stored |= profiles
    assert len(account) == len(asked) and gone and gone_stored
    left, left_runs = (spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("ad_log", "profile_runs"))
    assert left.columns == log.columns and left.count() == len(rows) - len(gone)
    assert left.exceptAll(log).count() == 0
    assert Counter((r.profile_id, r.text) for r in left_runs.collect()) == Counter(s for i, s in enumerate(stored) if i not in gone_stored)
    assert all(tuple(r)[1:] == (0, 0, 0, 0) for r in I.erase_people(spark, str(tmp_path), tuple(asked)).collect())
