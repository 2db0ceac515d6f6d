"""Which known customers are likely to stop buying, from recency, frequency and spend.

A customer has churned if nothing was bought in the last 90 days. The score comes from a
logistic regression on how customers stood before those days. It is cross-fitted: customers
are dealt into folds by a hash of their id, and each fold is scored by a model of the other
folds, so no customer's own outcome enters the score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_running_total
from tillroll.session import cut_lineage

WATCHED_HOURS = 90 * 24
FOLDS = 5
_FEATURES = ["_recent", "_often", "_often_recent", "_spent"]


def customer_standing(known: DataFrame, at: Column) -> DataFrame:
    """Recency in days, orders and spend of each customer with a dated line at or before a time."""
    before = known.where(F.col("invoicedate") <= at)
    since = F.timestamp_diff("HOUR", F.max("invoicedate"), at)
    return before.groupBy("customer_id").agg(
        F.floor(since / 24).cast("bigint").alias("recency"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("revenue").cast("double").alias("monetary"),
    )


def _assembled(customers: DataFrame) -> DataFrame:
    recent, often = F.log1p(F.col("recency").cast("double")), F.log(F.col("frequency").cast("double"))
    spent = F.log1p(F.greatest(F.col("monetary"), F.lit(0.0)))
    columns = dict(zip(_FEATURES, (recent, often, recent * often, spent)))
    return VectorAssembler(inputCols=_FEATURES, outputCol="_x").transform(customers.withColumns(columns)).drop(*_FEATURES)


def _scored(train: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers with their churn score from a model of the training customers; their churned share if all ended alike."""
    share = train.agg(F.avg(F.col("churned").cast("double"))).first()[0]
    if share is None or share in (0.0, 1.0):
        return customers.withColumn("churn_score", F.lit(0.5 if share is None else share))
    labelled = train.withColumn("_label", F.col("churned").cast("double"))
    model = LogisticRegression(featuresCol="_x", labelCol="_label", regParam=0.01, predictionCol="_class").fit(labelled)
    chance = vector_to_array(F.col("probability"))[1]
    return model.transform(customers).withColumn("churn_score", chance).drop("rawPrediction", "probability", "_class")


def churn_scores(known: DataFrame, folds: int = FOLDS) -> DataFrame:
    """One row per customer seen before the last 90 days: their standing then, whether they churned, and their score."""
    dated = known.where(F.col("invoicedate").isNotNull()).select("customer_id", "invoice", "invoicedate", "revenue")
    cutoff = dated.agg((F.max("invoicedate") - F.make_dt_interval(F.lit(0), F.lit(WATCHED_HOURS))).alias("t")).scalar()
    later = dated.where(F.col("invoicedate") > cutoff).select("customer_id").distinct().withColumn("_back", F.lit(True))
    customers = customer_standing(dated, cutoff).join(later, "customer_id", "left")
    customers = customers.withColumn("churned", F.col("_back").isNull()).drop("_back")
    fold = F.pmod(F.xxhash64("customer_id"), F.lit(folds)).alias("_fold")
    customers = cut_lineage(_assembled(customers).select("*", fold))
    scored = None
    for i in range(folds):
        part = _scored(customers.where(F.col("_fold") != i), customers.where(F.col("_fold") == i))
        scored = part if scored is None else scored.unionByName(part)
    return scored.select("customer_id", "recency", "frequency", "monetary", "churned", "churn_score")


def current_churn_risk(known: DataFrame, scores: DataFrame) -> DataFrame:
    """Score all known customers as they stand at the latest purchase, with a model of all outcomes so far."""
    dated = known.where(F.col("invoicedate").isNotNull())
    latest = dated.agg(F.max("invoicedate")).scalar()
    scored = _scored(_assembled(scores.drop("churn_score")), _assembled(customer_standing(dated, latest)))
    return scored.select("customer_id", "recency", "frequency", "monetary", "churn_score")


def ranking_quality(scores: DataFrame, score: str = "churn_score") -> DataFrame:
    """Share of pairs of a churned and another customer in which the churned one scores higher; ties count half.

    Customers with equal scores are counted together, so the running total goes over distinct scores.
    """
    per = scores.groupBy(F.col(score).alias("_score")).agg(
        F.count_if("churned").alias("_churned"), F.count_if(~F.col("churned")).alias("_stayed")
    )
    ranked = with_running_total(per, ["_score"], "_stayed", (), "_below")
    wins = F.sum(F.col("_churned") * (F.col("_below") - F.col("_stayed") / 2))
    return ranked.agg((wins / F.nullif(F.sum("_churned") * F.sum("_stayed"), F.lit(0))).alias("quality"))
