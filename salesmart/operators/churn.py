"""The risk that a customer stays away, learned from who did after an earlier date."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import line_amount
from salesmart.operators.aggregates import days_between
from salesmart.sources.tables import checkpointed

#: What the model learns from; on a logarithmic scale, as a tenth purchase says less than a second.
_LOGGED = ("recency", "frequency", "monetary")


def customers_then_and_now(silver: DataFrame, horizon_days: int) -> DataFrame:
    """Every customer's recency, frequency and spend at the latest purchase of all and ``horizon_days`` before it.

    Both come from one pass over the lines.  ``stayed_away`` tells of the
    earlier moment whether the customer has bought since.
    """
    now = silver.select(F.max("invoice_date")).scalar()
    cut = now - F.expr(f"INTERVAL '{int(horizon_days)}' DAY")
    early = F.col("invoice_date") <= cut
    per = silver.where(F.col("invoice_date").isNotNull()).groupBy("customer_id").agg(
        F.max("invoice_date").alias("last"), F.count("*").alias("lines"), F.sum(line_amount()).alias("spend"),
        F.max(F.when(early, F.col("invoice_date"))).alias("last_early"), F.count_if(early).alias("lines_early"), F.sum(F.when(early, line_amount())).alias("spend_early"),
    )
    moments = F.array(
        F.struct(
            cut.alias("as_of"), days_between(F.col("last_early"), cut).alias("recency"), F.col("lines_early").alias("frequency"),
            F.col("spend_early").alias("monetary"), (F.col("last") <= cut).alias("stayed_away"),
        ),
        F.struct(
            now.alias("as_of"), days_between(F.col("last"), now).alias("recency"), F.col("lines").alias("frequency"),
            F.col("spend").alias("monetary"), F.lit(None).cast("boolean").alias("stayed_away"),
        ),
    )
    return per.select("customer_id", F.explode(moments).alias("at")).select("at.as_of", "customer_id", "at.recency", "at.frequency", "at.monetary", "at.stayed_away").where("frequency > 0")


def churn_risk(silver: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Each customer's risk of buying nothing for ``horizon_days``, at the latest purchase and that long before.

    A logistic regression learns from the earlier moment and scores both.  It
    has no penalty on its level, so its mean risk is the share that stayed away.
    Should it order the customers worse than their frequency alone does, as it
    may with few of them, it learns from frequency only.  Where all or none
    stayed away, that is everyone's risk; without customers then, it is 0.5.
    """
    customers = checkpointed(customers_then_and_now(silver, horizon_days))
    known = customers.where(F.col("stayed_away").isNotNull())
    n, away = known.agg(F.count("*"), F.count_if("stayed_away")).first()
    if away in (0, n):
        return customers.withColumn("risk", F.lit(away / n if n else 0.5))
    value = {c: F.coalesce(F.log1p(F.greatest(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))), F.lit(0.0)) for c in _LOGGED}
    points = customers.withColumns({f"_{c}": v for c, v in value.items()}).withColumn("label", F.col("stayed_away").cast("double"))
    learnt = points.where(F.col("label").isNotNull())

    def fitted(columns: list[str]):
        steps = [VectorAssembler(inputCols=columns, outputCol="features"), LogisticRegression(regParam=1e-6, maxIter=200, tol=1e-9)]
        model = Pipeline(stages=steps).fit(learnt)
        return model, BinaryClassificationEvaluator(numBins=0).evaluate(model.transform(learnt))

    (model, order), (simple, simple_order) = fitted([f"_{c}" for c in _LOGGED]), fitted(["_frequency"])
    scored = (model if order >= simple_order else simple).transform(points)
    return scored.select(*customers.columns, vector_to_array("probability")[1].alias("risk"))
