"""Connected components of the identity graph, as DataFrame iterations.

Alternating *large-star* and *small-star* steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) shrink every component to a star whose centre is its
smallest id, in a number of rounds logarithmic in the graph size rather than linear in its
diameter. Each step is one aggregate (the minimum neighbour of each id, computed with a
map-side partial aggregate) and one join on the id. The aggregate is written as a table before
the join reads it, so both sides are shuffled for the join alone and adaptive execution can
split the neighbourhood of an id with very many neighbours over several tasks. The tables lie in
the shared checkpoint folder, so the plan never grows and a lost executor repeats one step at most.

The steps run on a number per id, which is a fraction of its text to shuffle and store. Numbers are
hashes, checked to differ for all ids of the graph and drawn anew if two ids share one, so they can
never merge unrelated devices. At the end each component is named by its smallest id in binary
(UTF-8 byte) order.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import RoundTables

DEFAULT_MAX_ROUNDS = 64


class ComponentsDidNotConverge(RuntimeError):
    """The iteration reached its round limit; no partial labelling is returned."""


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def lowest_neighbours(e: DataFrame) -> DataFrame:
    """``u, m``: each id with the smallest id among itself and its neighbours."""
    return _both_ways(e).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def large_star(e: DataFrame, lowest: DataFrame) -> DataFrame:
    """Link every neighbour larger than ``u`` to the smallest id of ``u``'s neighbourhood.

    ``lowest`` is the table of ``lowest_neighbours``. ``changed`` marks an edge that was re-pointed
    (``u`` was not its neighbourhood's minimum).
    """
    out = _both_ways(e).where(F.col("v") > F.col("u")).join(lowest, "u")
    return out.select(F.col("m").alias("a"), F.col("v").alias("b"), (F.col("m") != F.col("u")).alias("changed"))


def small_star(e: DataFrame, centres: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them.

    ``centres`` has each ``b`` with its smallest neighbour ``m``. Rewired edges are changes. Each
    group's centre edge also carries the largest ``incoming`` change flag, so a change made by the
    preceding large-star step is still visible.
    """
    rewired = e.join(centres.select("b", "m"), "b").where(F.col("a") != F.col("m")).select(
        F.col("m").alias("a"), F.col("a").alias("b"), F.lit(True).alias("changed"))
    return rewired.unionByName(centres.select(F.col("m").alias("a"), "b", F.col("incoming").alias("changed")))


def _round(e: DataFrame, store: RoundTables, n: int) -> tuple[DataFrame, int]:
    """One large-star and one small-star step; returns the new edges and the change count."""
    large = store.write(large_star(e, store.write(lowest_neighbours(e), f"lowest-{n:03d}")), f"large-{n:03d}")
    centres = store.write(large.groupBy("b").agg(F.min("a").alias("m"), F.max("changed").alias("incoming")), f"centres-{n:03d}")
    flagged = store.write(small_star(large, centres).groupBy("a", "b").agg(F.max("changed").alias("changed")), f"round-{n:03d}")
    store.remove_all_but_last()
    return flagged, flagged.where(F.col("changed")).count()


def _iterate(core: DataFrame, max_rounds: int, store: RoundTables) -> DataFrame:
    """``id, component`` for the nodes of ``core`` (canonical edges ``a < b``)."""
    e = core
    for n in range(max_rounds):
        flagged, changes = _round(e, store, n)
        e = flagged.select("a", "b")
        if changes == 0:
            break
    else:
        raise ComponentsDidNotConverge(f"identity components did not converge in {max_rounds} rounds")
    leaves = e.select(F.col("b").alias("id"), F.col("a").alias("component"))
    centres = e.select(F.col("a").alias("id"), F.col("a").alias("component"))
    return leaves.unionByName(centres).groupBy("id").agg(F.min("component").alias("component"))


def degrees(und: DataFrame) -> DataFrame:
    """``u, d``: each id with its number of neighbours."""
    return _both_ways(und).groupBy("u").agg(F.count(F.lit(1)).alias("d"))


def split_leaves(und: DataFrame, degree: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Core edges (both ends of degree two or more) and ``anchor, leaf`` edges.

    A leaf is an id with exactly one neighbour, its anchor. An edge between two leaves (a
    component of two ids) takes the smaller id as anchor.
    """
    da = degree.select(F.col("u").alias("a"), F.col("d").alias("da"))
    db = degree.select(F.col("u").alias("b"), F.col("d").alias("db"))
    marked = und.join(da, "a").join(db, "b")
    core = marked.where((F.col("da") > 1) & (F.col("db") > 1)).select("a", "b")
    leafy = marked.where((F.col("da") == 1) | (F.col("db") == 1))
    b_is_leaf = F.col("db") == 1
    leaf_edges = leafy.select(F.when(b_is_leaf, F.col("a")).otherwise(F.col("b")).alias("anchor"),
                              F.when(b_is_leaf, F.col("b")).otherwise(F.col("a")).alias("leaf"))
    return core, leaf_edges


def smallest_linked(links: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS, results: RoundTables | None = None) -> DataFrame:
    """``id, component`` for every end of ``links`` (``src, dst``): the smallest id linked to it, directly or not.

    Ids with a single neighbour (most digests and many raw ids) are set aside first; only
    the remaining core runs the large-star and small-star rounds, which cuts the data shuffled
    in every round. Each leaf then takes its anchor's label, and every component's label is
    lowered to its smallest leaf where that is smaller.

    The loop stops after a round in which neither step changed an edge: the core is then a
    set of stars, each centred on its component's smallest id. Raises
    ``ComponentsDidNotConverge`` rather than returning a partial result. The labels are
    written once, as ``linked`` among the caller's ``results`` if given.
    """
    tables = RoundTables(links.sparkSession, "identity-components")
    und = tables.write(_undirected(links), "undirected")
    core, leaf_edges = split_leaves(und, tables.write(degrees(und), "degrees"))
    leaf_edges = tables.write(leaf_edges, "leaf-edges")
    rounds = RoundTables(links.sparkSession, "identity-components-rounds")
    core_labels = tables.write(_iterate(tables.write(core, "core"), max_rounds, rounds), "core-labels").withColumnRenamed("component", "label")

    in_core = core_labels.withColumnRenamed("id", "anchor")
    leaves = tables.write(leaf_edges.join(in_core, "anchor", "left").select(
        "anchor", "leaf", F.coalesce("label", "anchor").alias("label"), F.col("label").isNull().alias("outside")), "leaves")
    lowest_leaf = tables.write(leaves.groupBy("label").agg(F.min("leaf").alias("lowest_leaf")), "lowest-leaves")
    labelled = core_labels.unionByName(leaves.select(F.col("leaf").alias("id"), "label")).unionByName(
        leaves.where("outside").select(F.col("anchor").alias("id"), "label").distinct())
    final = labelled.join(lowest_leaf, "label", "left").select("id", F.least("label", "lowest_leaf").alias("component"))
    result = (results or RoundTables(links.sparkSession, "linked")).write(final, "linked")
    rounds.remove_all_except()
    tables.remove_all_except()
    return result


def _number(text: str, draw: int) -> Column:
    return F.xxhash64(F.lit(draw), F.col(text))


def _draw_without_clash(ids: DataFrame) -> int:
    """The first draw of numbers in which all ``ids`` (distinct, column ``id``) differ."""
    return next(draw for draw in count() if ids.groupBy(_number("id", draw)).count().where(F.col("count") > 1).isEmpty())


def connected_components(edges: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS, results: RoundTables | None = None,
                         store_edges: bool = True) -> DataFrame:
    """``id, component`` for every id in ``edges`` (``src, dst``), direction ignored.

    Each id is labelled with the smallest id of its whole component; an id without links is its own.
    Raises ``ComponentsDidNotConverge`` rather than returning a partial result. The labels are
    written once, as ``components`` among the caller's ``results`` if given, so every consumer
    reads a table instead of re-running the assembly. The edges are read twice, and stored for that
    unless ``store_edges`` is off, which suits edges that are a mere projection of a table.
    """
    tables = RoundTables(edges.sparkSession, "identity-names")
    base = tables.write(edges.select("src", "dst"), "edges") if store_edges else edges
    ids = tables.write(base.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), "ids")
    draw = _draw_without_clash(ids)
    links = base.where(F.col("src") != F.col("dst")).select(_number("src", draw).alias("src"), _number("dst", draw).alias("dst"))
    linked = smallest_linked(links, max_rounds, tables).select(F.col("id").alias("number"), "component")
    members = tables.write(ids.withColumn("number", _number("id", draw)).join(linked, "number", "left").select(
        "id", F.coalesce("component", "number").alias("members_of")), "members")
    names = tables.write(members.groupBy("members_of").agg(F.min("id").alias("component")), "names")
    result = (results or RoundTables(edges.sparkSession, "components")).write(
        members.join(names, "members_of").select("id", "component"), "components")
    tables.remove_all_except()
    return result


def component_sizes(components: DataFrame, first_ids: DataFrame) -> DataFrame:
    """``component, ids, rows``: ids per component and log rows whose first id falls in it.

    ``first_ids`` has one ``profile_id`` per log row. Rows are counted per first id before the
    join (a partial aggregate), so a placeholder id on many rows joins as a single row.
    """
    per_id = first_ids.groupBy("profile_id").agg(F.count(F.lit(1)).alias("n"))
    rows = components.join(per_id, components["id"] == per_id["profile_id"]).groupBy("component").agg(
        F.sum("n").alias("rows"))
    ids = components.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    return ids.join(rows, "component", "left").select(
        "component", "ids", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
