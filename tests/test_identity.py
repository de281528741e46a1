"""Identity graph and profiles: reference SQL comparisons and hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from adlens.operators import components as C
from adlens.operators import identity as I
from adlens.operators import profiles as Pr
from adlens.plans import identity as P
from adlens.schema import LOG_SCHEMA

JOBS = [
    "device_ids", "filter_identified", "preferred_id", "identity_edges", "key_by_primary_id",
    "distinct_observations", "primary_id_profiles", "pack_profiles", "connected_components",
    "component_sizes", "hub_ids", "unified_profiles", "unified_profiles_without_hubs",
    "top_tags_per_profile", "audience_by_tag", "profile_run_compare", "profile_history",
]


def _log(spark, rows):
    """Log rows from dicts of the columns that matter; the rest stay NULL."""
    names = LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LOG_SCHEMA)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_components_match_union_find_on_a_long_chain(spark):
    n = 1000
    ids = [f"id{i:05d}" for i in range(n)]
    chain = [(ids[i + 1], ids[i]) for i in range(0, n - 1, 2)] + [(ids[i], ids[i + 1]) for i in range(1, n - 1, 2)]
    extra = [("Aa", "Aa"), ("BB", "BB"), ("x9", "x1"), ("x1", "x5")]
    edges = spark.createDataFrame(chain + extra, "src string, dst string")
    got = {r["id"]: r["component"] for r in C.connected_components(edges).collect()}
    assert got == _union_find(chain + extra)


def test_components_fail_instead_of_returning_partial_labels(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(200)], "src string, dst string")
    with pytest.raises(C.ComponentsDidNotConverge):
        C.connected_components(edges, max_rounds=1)


def test_components_of_an_empty_graph(spark):
    assert C.connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_hand_worked_profiles(spark):
    # Device ids below are made up for the test.
    rows = [
        {"sessionid": "1", "imei": "A", "mac": "B", "keywords": "x"},
        {"sessionid": "2", "imei": "A", "mac": "B", "keywords": "x"},
        {"sessionid": "3", "imei": "A", "keywords": "x|y"},
        {"sessionid": "4", "mac": "B", "idfa": "C", "keywords": "x"},
        {"sessionid": "5", "idfa": "C", "keywords": "z"},
        {"sessionid": "6", "androidid": "D", "openudid": "E", "keywords": "w|w"},
        {"sessionid": "7", "keywords": "q"},
    ]
    log = _log(spark, rows)
    from adlens.operators.tags import keyword_tagger, tag_events
    words = spark.createDataFrame([("the",)], "word string")
    tagged = tag_events(log, [keyword_tagger(words)], keep=("sessionid", *I.ID_COLUMN_NAMES)).select(
        "sessionid", I.device_ids().alias("ids"), "tags")
    obs = Pr.distinct_observations(tagged)
    assert obs.count() == 5
    primary = {(r.profile_id, r.tag): r.weight for r in Pr.primary_id_profiles(obs).collect()}
    assert primary[("TM: A", "K x")] == 2 and primary[("TM: A", "K y")] == 1
    assert primary[("TM: A", "MC: B")] == 0 and primary[("MC: B", "K x")] == 1
    assert primary[("AOD: D", "K w")] == 2 and primary[("AOD: D", "OD: E")] == 0
    comps = C.connected_components(I.edges_from_ids(tagged))
    unified = {(r.profile_id, r.tag): r.weight for r in Pr.unified_profiles(obs, comps).collect()}
    assert unified[("ID: C", "K x")] == 3 and unified[("ID: C", "K y")] == 1 and unified[("ID: C", "K z")] == 1
    pref = {r.sessionid: r.p for r in log.select("sessionid", I.preferred_id().alias("p")).collect()}
    assert pref["6"] == "OD: E" and pref["7"] is None
    total_primary = sum(primary.values())
    assert total_primary == sum(unified.values())


def test_hash_colliding_ids_stay_apart(spark):
    # "Aa" and "BB" share a 32-bit Java string hash; they must stay separate devices.
    log = _log(spark, [{"sessionid": "1", "imei": "Aa"}, {"sessionid": "2", "imei": "BB"}])
    comps = {r.id: r.component for r in C.connected_components(I.identity_edges(log)).collect()}
    assert comps == {"TM: Aa": "TM: Aa", "TM: BB": "TM: BB"}


def test_removing_hub_ids_keeps_order(spark):
    df = spark.createDataFrame([(["TM: 0", "MC: b", "ID: c"],), (["TM: 0"],)], "ids array<string>")
    hubs = spark.createDataFrame([("TM: 0",)], "id string")
    got = sorted(r.ids for r in I.remove_ids(df, hubs).collect())
    assert got == [[], ["MC: b", "ID: c"]]


def test_top_tags_split_by_salt_equals_plain_ranking(spark):
    rows = [("p1", f"t{i:03d}", (i * 37) % 11) for i in range(300)] + [("p2", "a", 1), ("p2", "b", 1)]
    df = spark.createDataFrame(rows, "profile_id string, tag string, weight bigint")
    got = [tuple(r) for r in Pr.top_tags_per_profile(df, k=5, salt=7).orderBy("profile_id", "rank").collect()]
    expected = []
    for p in ("p1", "p2"):
        cand = sorted([(t, w) for q, t, w in rows if q == p and w > 0], key=lambda x: (-x[1], x[0]))[:5]
        expected += [(p, i + 1, t, w) for i, (t, w) in enumerate(cand)]
    assert got == expected


def test_placeholder_hub_fuses_devices_until_removed(spark):
    # Made-up devices: 150 rows share one all-zero imei placeholder, each with its own mac.
    rows = [{"sessionid": f"s{i:03d}", "imei": "000000000000000", "mac": f"m{i:03d}", "keywords": f"k{i % 7}"}
            for i in range(150)]
    log = _log(spark, rows)
    from adlens.operators.tags import keyword_tagger, tag_events
    words = spark.createDataFrame([], "word string")
    tagged = tag_events(log, [keyword_tagger(words)], keep=("sessionid", *I.ID_COLUMN_NAMES)).select(
        "sessionid", I.device_ids().alias("ids"), "tags")
    hubs = I.hub_ids(log, 100).collect()
    assert [(r.id, r.linked) for r in hubs] == [("TM: 000000000000000", 150)]
    fused = Pr.unified_profiles(Pr.distinct_observations(tagged), C.connected_components(I.edges_from_ids(tagged)))
    assert fused.select("profile_id").distinct().count() == 1
    reduced = I.remove_ids(tagged, I.hub_ids(log, 100).select("id"))
    split = Pr.unified_profiles(Pr.distinct_observations(reduced), C.connected_components(I.edges_from_ids(reduced)))
    assert split.select("profile_id").distinct().count() == 150
    assert split.agg(F.sum("weight")).first()[0] == 150


def test_empty_log_gives_empty_profiles(spark):
    log = _log(spark, [])
    from adlens.operators.tags import keyword_tagger, tag_events
    tagged = tag_events(log, [keyword_tagger(spark.createDataFrame([], "word string"))],
                        keep=("sessionid", *I.ID_COLUMN_NAMES)).select("sessionid", I.device_ids().alias("ids"), "tags")
    obs = Pr.distinct_observations(tagged)
    assert Pr.primary_id_profiles(obs).count() == 0
    assert Pr.pack_profiles(Pr.primary_id_profiles(obs)).count() == 0
    assert Pr.unified_profiles(obs, C.connected_components(I.edges_from_ids(tagged))).count() == 0


def test_profile_history_by_hand(spark):
    rows = [("1", "a", "x"), ("1", "a", "x"), ("2", "a", "x"), ("3", "a", "X"), ("1", "b", "y"), ("3", "b", "y"), ("2", "c", "z"), ("3", "c", None)]
    got = Pr.profile_history(spark.createDataFrame(rows, "run_ts string, profile_id string, text string"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        ("a", "1", "new", None, "x"), ("a", "3", "changed", "x", "X"),
        ("b", "1", "new", None, "y"), ("b", "2", "gone", "y", None), ("b", "3", "new", None, "y"),
        ("c", "2", "new", None, "z"), ("c", "3", "gone", "z", None)]


def test_ids_with_equal_numbers_stay_apart(spark, monkeypatch):
    number = C._number
    monkeypatch.setattr(C, "_number", lambda text, draw: number(text, draw) if draw > 1 else F.length(text).cast("bigint"))
    edges = spark.createDataFrame([("a1", "a2"), ("b1", "b2"), ("c", "c")], "src string, dst string")
    assert {r.id: r.component for r in C.connected_components(edges).collect()} == {"a1": "a1", "a2": "a1", "b1": "b1", "b2": "b1", "c": "c"}


def test_removing_many_ids_equals_removing_few(spark, monkeypatch):
    df = spark.createDataFrame([(["TM: 0", "MC: b", "ID: c"],), (["TM: 0"],), (["MC: d"],), ([],)], "ids array<string>")
    hubs = spark.createDataFrame([("TM: 0",), (None,)], "id string")
    few = sorted(r.ids for r in I.remove_ids(df, hubs).collect())
    monkeypatch.setattr(I, "MAX_LISTED_IDS", 0)
    assert few == sorted(r.ids for r in I.remove_ids(df, hubs).collect()) == [[], [], ["MC: b", "ID: c"], ["MC: d"]]


def _unfolds_last(profiles):
    """Whether observations find their component before their entries are unfolded (plans list the last step first)."""
    plan = profiles._jdf.queryExecution().optimizedPlan().toString()
    return plan.index("Generate inline") < plan.index("Join")


def test_unified_profiles_unfold_entries_last(spark, sf001):
    assert _unfolds_last(P.unified_profiles(spark, sf001))


def test_profiles_without_hubs_unfold_entries_last(spark, sf001):
    assert _unfolds_last(P.unified_profiles_without_hubs(spark, sf001))


def test_top_tags_per_profile_unfolds_entries_last(spark, sf001):
    assert _unfolds_last(P.top_tags_per_profile(spark, sf001))


def test_audience_by_tag_unfolds_entries_last(spark, sf001):
    assert _unfolds_last(P.audience_by_tag(spark, sf001))
