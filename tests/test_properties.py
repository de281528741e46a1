"""Properties that must hold whatever the data: idempotence, row-count preservation, totals."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.operators import components as C
from adlens.operators import profiles as Pr
from adlens.plans import cleaning, geo, identity
from adlens.sources.tables import read_log
from tests.test_identity import _union_find


def test_duplicating_the_log_leaves_profiles_unchanged(spark, odd_dir):
    log = read_log(spark, odd_dir)
    once = identity.primary_id_profiles(spark, odd_dir, log)
    twice = identity.primary_id_profiles(spark, odd_dir, log.unionByName(log))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_lookups_keep_the_row_count(spark, odd_dir):
    n = read_log(spark, odd_dir).count()
    assert cleaning.enrich_app_names(spark, odd_dir).count() == n
    assert geo.enrich_areas(spark, odd_dir).count() == n


def test_primary_and_unified_profiles_carry_the_same_weight(spark, odd_dir):
    tagged = identity.tagged_ids(spark, odd_dir)
    obs = Pr.distinct_observations(tagged)
    comps = C.connected_components(identity.I.edges_from_ids(tagged))
    a = Pr.primary_id_profiles(obs).agg(F.sum("weight")).first()[0]
    b = Pr.unified_profiles(obs, comps).agg(F.sum("weight")).first()[0]
    assert a == b


edges_strategy = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edges_strategy)
def test_components_equal_union_find(spark, edges):
    named = [(f"n{a:02d}", f"n{b:02d}") for a, b in edges]
    df = spark.createDataFrame(named, "src string, dst string")
    got = {r.id: r.component for r in C.connected_components(df).collect()}
    assert got == _union_find(named)
