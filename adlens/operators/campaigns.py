"""Planning and billing of campaigns: win curves of auctions, statements per delivery day, and reach plans."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import is_blank
from adlens.functions.times import request_time
from adlens.operators.identity import device_ids
from adlens.operators.persons import add_person
from adlens.session import RoundTables
from adlens.sources.raw_log import parse_fields

PLAN_LENGTH = 20  # apps in a reach plan
CANDIDATES = 12  # apps whose overlaps are counted together

_LEVEL = ["adplatformproviderid", "level", "min_bidprice", "max_bidprice", "bids", "wins"]
_LEVEL_TYPES = "adplatformproviderid int, level int, min_bidprice double, max_bidprice double, bids long, wins long"


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring price ranges, given in order, until the win rate rises from each to the next."""
    curves: dict[int | None, list[tuple[float, float, int, int]]] = {}
    for batch in batches:
        for platform, _, low, high, bids, wins in zip(*[batch.column(c).to_pylist() for c in _LEVEL]):
            curve = curves.setdefault(platform, [])
            while curve and curve[-1][3] * bids >= wins * curve[-1][2]:
                low, _, more_bids, more_wins = curve.pop()
                bids, wins = bids + more_bids, wins + more_wins
            curve.append((low, high, bids, wins))
    rows = [(platform, level, *own) for platform, curve in curves.items() for level, own in enumerate(curve, 1)]
    kinds = [pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], _LEVEL)


def win_curves(log: DataFrame) -> DataFrame:
    """``adplatformproviderid, level, min_bidprice, max_bidprice, bids, wins, win_rate``: how bids win by price.

    A platform's curve is the one that never falls with the price and has the least squared error over
    all its bids (isotonic regression by pooling neighbours). Bids are counted per price first. Ranges
    of prices are pooled in parallel, which never joins prices that the whole curve keeps apart; a
    second pass per platform then reads only the levels left, whose win rates rise within each range.
    Bids without a price (NULL or NaN) are left out.
    """
    tables = RoundTables(log.sparkSession, "win-curves")
    priced = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1) & F.col("bidprice").isNotNull() & ~F.isnan("bidprice")
    won = (F.col("iswin") == 1) & (F.col("adorderid") != 0)
    prices = log.where(priced).groupBy("adplatformproviderid", "bidprice").agg(F.count(F.lit(1)).alias("bids"), F.count_if(won).alias("wins"))
    prices = tables.write(prices.select("adplatformproviderid", F.lit(0).alias("level"), F.col("bidprice").alias("min_bidprice"),
                                        F.col("bidprice").alias("max_bidprice"), "bids", "wins"), "prices")
    order = ["adplatformproviderid", "min_bidprice"]
    ranges = prices.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pool, _LEVEL_TYPES)
    levels = ranges.repartition("adplatformproviderid").sortWithinPartitions(*order).mapInArrow(_pool, _LEVEL_TYPES)
    result = tables.write(levels.withColumn("win_rate", F.col("wins") / F.col("bids")), "levels")
    tables.remove_all_but_last()
    return result


def billing_statements(lines: DataFrame) -> DataFrame:
    """``statement_day, advertisersid, request_day, wins, dsp_spend, dsp_cost`` of delivered log lines.

    The statement day is that of the delivery (``dt=`` in ``source_file``), so requests that arrive late
    correct earlier days in a later statement and no statement ever changes. Lines that share
    ``source_file`` and ``line_no`` were delivered again and are billed once. Days are NULL where the text holds no
    valid one. Only billed lines, reduced to what is summed, are shuffled to find the copies.
    """
    billed = parse_fields(lines, ["advertisersid", "adorderid", "iswin", "winprice", "adpayment", "requestdate", "iseffective", "isbilling"],
                          keep=["source_file", "line_no"]).where((F.col("iseffective") == 1) & (F.col("isbilling") == 1))
    day = F.regexp_extract("source_file", "dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    rows = billed.select("source_file", "line_no", "advertisersid", request_time(F.col("requestdate")).cast("date").alias("request_day"),
                         ((F.col("iswin") == 1) & (F.col("adorderid") != 0)).alias("won"), "winprice", "adpayment")
    once = rows.groupBy("source_file", "line_no").agg(*[F.max(c).alias(c) for c in rows.columns[2:]])  # copies are equal
    rows = once.withColumn("statement_day", request_time(F.concat(day, F.lit(" 00:00:00"))).cast("date"))
    return rows.groupBy("statement_day", "advertisersid", "request_day").agg(
        F.count_if("won").alias("wins"), F.sum(F.col("winprice") / 1000).alias("dsp_spend"), F.sum(F.col("adpayment") / 1000).alias("dsp_cost"))


def plan_reach(log: DataFrame, persons: DataFrame, apps: int = PLAN_LENGTH) -> DataFrame:
    """``step, appid, people, added_people, total_people``: apps in the order in which each adds most persons.

    Persons who use the same apps are counted together, once. The next apps to take are then nearly
    always among the ``CANDIDATES`` that add most now, so their overlaps are counted in one go: people
    per combination of candidates, at most ``2**CANDIDATES`` rows. Apps are taken from these counts as
    long as no other app could add more, and the rest starts over on the persons not reached yet.
    Ties go to the smallest ``appid``; blank ones are no app.
    """
    tables = RoundTables(log.sparkSession, "reach-plan")
    used = log.where(~is_blank(F.col("appid"))).select(device_ids().alias("ids"), "appid").distinct()
    used = add_person(used, persons).where(F.col("person").isNotNull())
    groups = tables.write(used.groupBy("person").agg(F.sort_array(F.collect_set("appid")).alias("apps"))
                          .groupBy("apps").agg(F.count(F.lit(1)).alias("people")), "groups")

    def reached(by: DataFrame) -> DataFrame:
        return by.select(F.explode("apps").alias("appid"), "people").groupBy("appid").agg(F.sum("people").alias("people"))

    taken: dict[str, int] = {}  # people that each app adds, in order
    left = groups
    while len(taken) < apps:
        best = reached(left).orderBy(F.desc("people"), "appid").limit(CANDIDATES + 1).collect()
        if not best:
            break
        names, others = [r["appid"] for r in best[:CANDIDATES]], [(-r["people"], r["appid"]) for r in best[CANDIDATES:]]
        combination = sum((F.when(F.array_contains("apps", name), 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))
        overlaps = left.groupBy(combination.alias("of")).agg(F.sum("people").alias("people")).collect()
        while len(taken) < apps:
            added = [(-sum(r["people"] for r in overlaps if r["of"] >> i & 1), name, i) for i, name in enumerate(names)]
            minus_people, name, i = min(added)
            if minus_people == 0 or (others and (minus_people, name) > others[0]):
                break
            taken[name] = -minus_people
            overlaps = [r for r in overlaps if not r["of"] >> i & 1]
        left = groups.where(~F.arrays_overlap("apps", F.lit(list(taken))))
    steps = [(step, name, added, total) for step, ((name, added), total) in enumerate(zip(taken.items(), accumulate(taken.values())), 1)]
    plan = log.sparkSession.createDataFrame(steps, "step int, appid string, added_people long, total_people long")
    all_people = reached(groups).join(F.broadcast(plan), "appid")  # as many rows as the plan has steps
    result = tables.write(all_people.select("step", "appid", "people", "added_people", "total_people"), "plan")
    tables.remove_all_but_last()
    return result
