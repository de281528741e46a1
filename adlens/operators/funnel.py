"""The nine funnel measures, in two definitions.

*Independent* (the SQL reports): each measure tests its own condition.
*Exclusive* (the first-match rules of the nightly app report): requests need a known
processing stage (1 to 3), and a win or money is counted only for a row that did not also bid.

Let billed mean ``iseffective = 1 AND isbilling = 1``. Counts are numbers of matching rows
(``bigint``, 0 when nothing matches); money is ``winprice / 1000`` and ``adpayment / 1000``
summed over matching rows (``double``, 0.0 when nothing matches). Every measure is a
conditional aggregate, so a report is a single hash aggregate with map-side partial
aggregation: a hot group is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "impressions", "clicks", "dsp_spend", "dsp_cost",
]

COUNT_MEASURES = MEASURES[:7]

INDEPENDENT = "independent"
EXCLUSIVE = "exclusive"

# Columns any funnel needs; reports select only these plus their keys.
FUNNEL_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]


def _conditions(kind: str) -> dict[str, Column]:
    c = F.col
    request = c("requestmode") == 1
    billed = (c("iseffective") == 1) & (c("isbilling") == 1)
    if kind == INDEPENDENT:
        return {
            "raw_requests": request & (c("processnode") >= 1),
            "valid_requests": request & (c("processnode") >= 2),
            "ad_requests": request & (c("processnode") == 3),
            "bids": billed & (c("isbid") == 1),
            "wins": billed & (c("iswin") == 1) & (c("adorderid") != 0),
            "impressions": (c("requestmode") == 2) & (c("iseffective") == 1),
            "clicks": (c("requestmode") == 3) & (c("iseffective") == 1),
            "money": billed,
        }
    if kind == EXCLUSIVE:
        won_without_bid = billed & (c("iswin") == 1) & (c("isbid") != 1)
        return {
            "raw_requests": request & c("processnode").isin(1, 2, 3),
            "valid_requests": request & c("processnode").isin(2, 3),
            "ad_requests": request & (c("processnode") == 3),
            "bids": billed & (c("isbid") == 1),
            "wins": won_without_bid & (c("adorderid") != 0),
            "impressions": (c("requestmode") == 2) & (c("iseffective") == 1),
            "clicks": (c("requestmode") == 3) & (c("iseffective") == 1),
            "money": won_without_bid,
        }
    raise ValueError(f"unknown funnel definition: {kind}")


def funnel_measures(kind: str = INDEPENDENT) -> list[Column]:
    """The nine aggregate expressions, named as in ``MEASURES``."""
    cond = _conditions(kind)
    counts = [F.count_if(F.coalesce(cond[m], F.lit(False))).alias(m) for m in COUNT_MEASURES]
    money = cond["money"]
    spend = F.coalesce(F.sum(F.when(money, F.col("winprice") / 1000.0)), F.lit(0.0)).alias("dsp_spend")
    cost = F.coalesce(F.sum(F.when(money, F.col("adpayment") / 1000.0)), F.lit(0.0)).alias("dsp_cost")
    return counts + [spend, cost]


def funnel(log: DataFrame, by: list[str | Column], kind: str = INDEPENDENT) -> DataFrame:
    """Group ``log`` by ``by`` and compute the nine measures.

    With no keys the result is exactly one row, also for an empty log.
    """
    if not by:
        return log.agg(*funnel_measures(kind))
    return log.groupBy(*by).agg(*funnel_measures(kind))


def funnel_totals(log: DataFrame, kind: str = INDEPENDENT) -> DataFrame:
    return funnel(log, [], kind)
