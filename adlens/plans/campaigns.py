"""Campaign jobs: auction win curves, billing statements, reach plans and expected click rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import campaigns as Ca
from adlens.operators import click_rate as Cr
from adlens.operators.persons import find_persons
from adlens.operators.tags import tag_events
from adlens.plans.tags import default_taggers
from adlens.session import scratch_path
from adlens.sources.tables import read_log, read_table


def bid_landscape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad platform, how the chance of winning an auction rises with the bid price."""
    return Ca.win_curves(read_log(spark, base_dir))


def billing_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each advertiser's ads cost per delivery day, late requests as corrections to earlier days."""
    return Ca.billing_statements(read_table(spark, base_dir, "raw_log"))


def reach_plan(spark: SparkSession, base_dir: str, apps: int = Ca.PLAN_LENGTH) -> DataFrame:
    """Which apps to advertise in, in the order in which each adds the most people not yet reached."""
    log = read_log(spark, base_dir)
    return Ca.plan_reach(log, find_persons(log), apps)


def click_rate_prediction(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """The expected click rate of every ad request, by a model of which tags bring clicks.

    The model is stored under ``out_root`` (by default a new folder under the shared checkpoint folder):
    ``model`` can be loaded to score later requests, ``weights`` lists the intercept and tag weights.
    """
    out_root = out_root or scratch_path(spark, "click-model")
    tagged = tag_events(read_log(spark, base_dir), default_taggers(spark, base_dir), keep=("sessionid", "requestmode", "iseffective"))
    model = Cr.fit_click_model(tagged)
    if model is not None:
        model.save(f"{out_root}/model")
        Cr.tag_weights(model, tagged).write.parquet(f"{out_root}/weights")
    return Cr.expected_click_rates(tagged.where(F.col("requestmode") == 1), model)
