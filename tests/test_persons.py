"""Persons, what they saw and clicked, and whom they resemble: reference SQL, brute force and hand-worked cases."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlens.operators import components as C
from adlens.operators import persons as Pe
from adlens.operators import profiles as Pr
from adlens.plans import identity as P
from adlens.schema import LOG_SCHEMA


def _log(spark, rows):
    names = LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LOG_SCHEMA)


@pytest.fixture(scope="module")
def busy_log():
    """Made-up rows: one person on two devices has most of them, many within the same second, some without a usable time."""
    rng = random.Random(5)
    rows = []
    for i in range(900):
        person = 0 if rng.random() < 0.7 else rng.randrange(1, 6)
        ids = rng.choice([{"imei": f"i{person}"}, {"mac": f"m{person}"}, {"imei": f"i{person}", "mac": f"m{person}"}])
        time = f"2026-11-0{rng.randrange(1, 4)} 10:0{rng.randrange(3)}:{rng.randrange(60):02d}" if rng.random() < 0.95 else "2026/11/01"
        rows.append({**(ids if rng.random() < 0.95 else {}), "sessionid": f"s{rng.randrange(800):03d}", "advertisersid": rng.randrange(2),
                     "requestmode": rng.choice([1, 2, 2, 3]), "iseffective": int(rng.random() < 0.9), "requestdate": time})
    for p in range(6):  # a row with both ids links the two devices
        rows.append({"sessionid": "link", "advertisersid": 9, "requestmode": 1, "iseffective": 1, "imei": f"i{p}", "mac": f"m{p}"})
    return rows


def _person(row):
    own = row.get("imei") or row.get("mac")
    return f"MC: m{own[1:]}" if own else None


def test_clicks_go_to_the_latest_impression(spark, busy_log):
    log = _log(spark, busy_log)
    expected = []
    usable = [r for r in busy_log if r["iseffective"] == 1 and r["requestmode"] in (2, 3)]

    def seconds(r):
        day, clock = r["requestdate"].split(" ") if " " in r["requestdate"] else (None, None)
        return day and int(day[-2:]) * 86400 + sum(int(x) * u for x, u in zip(clock.split(":"), (3600, 60, 1)))

    for c in (r for r in usable if r["requestmode"] == 3):
        found = [(seconds(i), i["sessionid"]) for i in usable if i["requestmode"] == 2 and i["advertisersid"] == c["advertisersid"]
                 and _person(i) and _person(i) == _person(c) and seconds(i) and seconds(c) and seconds(i) <= seconds(c)]
        at, session = max(found, default=(None, None))
        expected.append((c["sessionid"], c["advertisersid"], _person(c), session, None if at is None else seconds(c) - at))
    got = [tuple(r) for r in Pe.attribute_clicks(log, Pe.find_persons(log)).collect()]
    assert Counter(got) == Counter(expected)
    assert sum(r[3] is not None for r in expected) > 100


def test_reach_adds_up_to_the_impressions(spark, busy_log):
    log = _log(spark, busy_log)
    seen = Counter((r["advertisersid"], _person(r)) for r in busy_log if r["requestmode"] == 2 and r["iseffective"] == 1 and _person(r))
    expected = Counter((advertiser, n) for (advertiser, _), n in seen.items())
    got = {(r.advertisersid, r.frequency): r.people for r in Pe.reach_frequency(log, Pe.find_persons(log)).collect()}
    assert got == expected
    assert sum(n * people for (_, n), people in got.items()) == sum(seen.values())


def test_a_placeholder_id_makes_no_person(spark):
    # Made-up devices that share an all-zero imei; two of them share a mac too.
    rows = [{"sessionid": f"s{i}", "imei": "000", "mac": f"m{max(i, 1):03d}"} for i in range(130)] + [{"sessionid": "x", "imei": "000"}, {"sessionid": "y"}]
    persons = {tuple(r.ids): (r.reduced, r.person) for r in Pe.find_persons(_log(spark, rows)).collect()}
    assert persons[("TM: 000",)] == ([], None)
    assert persons[("TM: 000", "MC: m001")] == (["MC: m001"], "MC: m001")
    assert len({p for _, p in persons.values() if p}) == 129


def test_lookalikes_by_hand(spark):
    rows = [("a", "x", 3), ("a", "y", 4), ("a", "id", 0), ("b", "x", 2), ("c", "y", 1), ("c", "z", 1), ("d", "z", 5), ("e", "x", 6), ("e", "y", 8)]
    profiles = spark.createDataFrame(rows, "profile_id string, tag string, weight bigint")
    seeds = spark.createDataFrame([("a",)], "profile_id string")
    got = {r.profile_id: r.score for r in Pe.lookalikes(profiles, seeds).collect()}
    expected = {"b": 0.6, "c": 4 / (5 * math.sqrt(2)), "d": 0.0, "e": 1.0}
    assert got.keys() == expected.keys() and all(math.isclose(got[k], v) for k, v in expected.items())
    assert Pe.lookalikes(profiles, seeds.limit(0)).count() == 0


def test_repeated_rows_change_no_lookalike(spark, sf001, tmp_path):
    for name in ("app_lines", "stop_words", "area_cache"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    log = spark.read.parquet(f"{sf001}/ad_log.parquet")
    log.unionByName(log.limit(300)).write.parquet(f"{tmp_path}/ad_log.parquet")
    once, twice = ({r.profile_id: round(r.score, 9) for r in P.lookalike_audience(spark, base).collect()} for base in (sf001, str(tmp_path)))
    assert once == twice


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_joins_of_a_large_hub_are_split(spark, tmp_path):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    edges = [("m-hub", f"n{i:06d}") for i in range(20_000)] + [(f"a{i:06d}", "m-hub") for i in range(20_000)]
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)

        def stored(df, name):
            df.repartition(8).write.parquet(f"{tmp_path}/{name}")
            return spark.read.parquet(f"{tmp_path}/{name}")

        e = stored(spark.createDataFrame(edges, "a string, b string"), "edges")
        large = C.large_star(e, stored(C.lowest_neighbours(e), "lowest"))
        assert "skew=true" in _final_plan(large)
        core, leaves = C.split_leaves(e, stored(C.degrees(e), "degrees"))
        assert "skew=true" in _final_plan(leaves) and core.count() == 0
        centres = stored(e.groupBy("b").agg(F.min("a").alias("m"), F.lit(False).alias("incoming")), "centres")
        assert "skew=true" in _final_plan(C.small_star(e.withColumn("changed", F.lit(False)), centres))
        assert C.connected_components(e.toDF("src", "dst")).select("component").distinct().collect() == [("a000000",)]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_packed_text_is_in_order_across_ranges(spark):
    tags = ["K a", "K aa", "TM: 12345678", "TM: 1234", "", "TM: 12345", "移动 D0003", "\U0001F600 smile", "x;y,z", "TM: 12345677"] + [f"MC: {i:05x}" for i in range(3000)]
    rows = [("p", t, i) for i, t in enumerate(tags)] + [("q", "only", 2)]
    random.Random(1).shuffle(rows)
    got = {r.profile_id: r.text for r in Pr.pack_profiles(spark.createDataFrame(rows, "profile_id string, tag string, weight bigint")).collect()}
    ordered = sorted(((t, w) for p, t, w in rows if p == "p"), key=lambda e: e[0].encode())
    assert got == {"p": ";".join(f"{t},{w}" for t, w in ordered), "q": "only,2"}


def test_persons_store_no_pairs_of_ids_as_text(spark, sf001, stored):
    Pe.find_persons(P.read_log(spark, sf001))
    names = [name for name, kinds in stored if kinds.count("string") > 1]
    assert names == ["components"]


def test_lookalikes_store_profiles_once(spark, stored):
    profiles = spark.createDataFrame([("p", "t", 1), ("q", "t", 2)], "profile_id string, tag string, weight bigint")
    assert Pe.lookalikes(profiles, profiles.where("profile_id = 'p'").select("profile_id")).count() == 1
    assert [name for name, kinds in stored if kinds[:3] == ["string", "string", "bigint"]] == ["marked"]
