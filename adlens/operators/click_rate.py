"""Expected click rates of ad requests, learnt from the tags of ads that were shown and clicked."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.persons import CLICK, IMPRESSION
from adlens.session import RoundTables

PENALTY = 0.005  # on the sum of the squared tag weights
TOLERANCE = 1e-12
MAX_STEPS = 2_000


def fit_click_model(tagged: DataFrame, penalty: float = PENALTY) -> PipelineModel | None:
    """A logistic model of clicks from rows with ``requestmode, iseffective, tags``; None without both outcomes.

    Examples are effective impressions and clicks. Those with the same tags and outcome are counted
    first and weigh as many, so each pass over the examples reads every combination once. The model
    holds one weight for each distinct tag.
    """
    tables = RoundTables(tagged.sparkSession, "click-examples")
    shown = tagged.where(F.col("requestmode").isin(IMPRESSION, CLICK) & (F.col("iseffective") == 1))
    examples = tables.write(shown.groupBy(F.sort_array(F.array_distinct("tags")).alias("tags"),
                                          (F.col("requestmode") == CLICK).cast("double").alias("clicked")).agg(
        F.count(F.lit(1)).cast("double").alias("n")), "examples")
    if examples.select("clicked").distinct().count() < 2:
        return None
    known = examples.select(F.explode("tags")).distinct().count()
    counts = CountVectorizer(inputCol="tags", outputCol="features", vocabSize=max(known, 1), binary=True).fit(examples)
    # The library halves its penalty.
    regression = LogisticRegression(labelCol="clicked", weightCol="n", regParam=2 * penalty, standardization=False, tol=TOLERANCE,
                                    maxIter=MAX_STEPS).fit(counts.transform(examples))
    tables.remove_all_except()
    return PipelineModel([counts, regression])


def tag_weights(model: PipelineModel, like: DataFrame) -> DataFrame:
    """``tag, weight`` of a click model; the intercept has the tag NULL. Made in the session of ``like``."""
    counts, regression = model.stages
    rows = [(None, regression.intercept), *zip(counts.vocabulary, regression.coefficients.toArray().tolist())]
    return like.sparkSession.createDataFrame(rows, "tag string, weight double")


def expected_click_rates(tagged: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``sessionid, click_rate``: expected clicks per impression of rows with ``sessionid, tags``; NULL without a model."""
    if model is None:
        return tagged.select("sessionid", F.lit(None).cast("double").alias("click_rate"))
    scored = model.transform(tagged.select("sessionid", "tags"))
    return scored.select("sessionid", F.exp(F.get(vector_to_array("rawPrediction"), 1)).alias("click_rate"))
