"""Learning jobs on Spark ML: customer segments, a late-delivery classifier and a
monthly revenue forecast.

Features are built with DataFrame aggregations; models are Spark ML estimators, which
train with distributed passes over the feature rows (no row leaves the executors).
Estimators and evaluators read their rows many times, so each job stores its features
once, below the session's work folder, and trains on the stored rows: the joins behind
them run once, however many passes a model takes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.calendar import days_between
from lodestar.functions.money import money_sum
from lodestar.jobs.reports import _star
from lodestar.plans import reports as R
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.tables import table_store


# -- customer segments ------------------------------------------------------------

def rfm_features(w: Warehouse) -> DataFrame:
    """Per person: days since the last purchase (to the last purchase in the data),
    distinct orders, and spend on valid items of those orders. The persons are stored."""
    persons = (w.raw.customers.where(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
               .select("customer_id", "customer_unique_id").distinct())
    orders = (w.raw.orders.where(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id", "order_purchase_timestamp").distinct())
    spend = w.staging.order_items.groupBy("order_id").agg(money_sum(F.col("price")).alias("spend"))
    per_order = orders.join(persons, "customer_id").join(spend, "order_id", "left")
    persons = table_store(w.spark, None, "segments").replace("persons", per_order.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("monetary"),
    ))
    last = persons.agg(F.max("last_purchase")).scalar()
    return persons.select(
        "customer_unique_id", days_between(last, F.col("last_purchase")).alias("recency_days"), "frequency", "monetary")


def customer_segments_kmeans(spark: SparkSession, raw_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Persons grouped into ``k`` segments by standardised recency, frequency and
    log spend; one row per person with its features and segment."""
    feats = rfm_features(Warehouse(spark, raw_dir)).withColumn("log_monetary", F.log1p("monetary"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "frequency", "log_monetary"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "customer_unique_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment"))


# -- late delivery ----------------------------------------------------------------

def delivery_examples(w: Warehouse) -> DataFrame:
    """One row per delivered order (first row of a repeated id is not assumed: every
    row with both dates counts) with its features and whether it arrived late."""
    o = w.staging.orders.where(
        F.col("order_id").isNotNull() & F.col("purchased_at").isNotNull()
        & F.col("delivered_to_customer_at").isNotNull() & F.col("estimated_delivery_at").isNotNull())
    items = w.staging.order_items
    products = w.dim_product.groupBy("product_id").agg(F.max("weight_g").alias("weight_g"))
    per_order = (items.join(products, "product_id", "left").groupBy("order_id").agg(
        F.count("*").alias("n_items"),
        F.sum("price").alias("order_price"),
        F.sum("freight_value").alias("order_freight"),
        F.coalesce(F.sum("weight_g"), F.lit(0.0)).alias("order_weight_g"),
        F.count_distinct("seller_id").alias("n_sellers"),
    ))
    states = w.staging.customers.groupBy("customer_id").agg(F.max("state").alias("state"))
    return (o.join(per_order, "order_id").join(states, "customer_id", "left")
            .select(
                "order_id",
                F.coalesce("state", F.lit("?")).alias("state"),
                F.month("purchased_at").cast("double").alias("purchase_month"),
                F.dayofweek("purchased_at").cast("double").alias("purchase_weekday"),
                days_between(F.col("estimated_delivery_at"), F.col("purchased_at")).alias("promised_days"),
                F.col("n_items").cast("double"), "order_price", "order_freight", "order_weight_g",
                F.col("n_sellers").cast("double"),
                (F.col("delivered_to_customer_at") > F.col("estimated_delivery_at")).cast("double").alias("label"),
            ))


def late_delivery_model(spark: SparkSession, raw_dir: str, seed: int = 11) -> DataFrame:
    """Train a logistic model of late delivery on 80% of delivered orders and score
    the held-out 20%: one row per split with rows, late rows, AUC and accuracy."""
    ex = table_store(spark, None, "late-delivery").replace("examples", delivery_examples(Warehouse(spark, raw_dir)))
    train, test = ex.randomSplit([0.8, 0.2], seed=seed)
    numeric = ["purchase_month", "purchase_weekday", "promised_days", "n_items", "order_price",
               "order_freight", "order_weight_g", "n_sellers"]
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="state", outputCol="state_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_ix"], outputCols=["state_vec"]),
        VectorAssembler(inputCols=numeric + ["state_vec"], outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", maxIter=50, regParam=0.01),
    ])
    positives = train.agg(F.avg("label")).scalar()
    balance = F.when(F.col("label") == 1.0, 1.0 - positives).otherwise(positives)
    model = pipe.fit(train.withColumn("w", balance))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    out = []
    for name, part in (("train", train), ("test", test)):
        scored = model.transform(part.withColumn("w", F.lit(1.0)))
        auc = F.lit(evaluator.evaluate(scored))
        out.append(scored.agg(
            F.count("*").alias("rows"), F.sum("label").cast("long").alias("late_rows"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        ).select(F.lit(name).alias("split"), "rows", "late_rows", auc.alias("auc"), "accuracy"))
    return out[0].unionByName(out[1])


# -- revenue forecast -------------------------------------------------------------

def monthly_revenue_forecast(spark: SparkSession, raw_dir: str, horizon: int = 6, holdout: int = 3) -> DataFrame:
    """Forecast monthly revenue for ``horizon`` months after the last purchase month
    with a log-linear trend fitted by Spark ML.

    A last month that the data covers only in part (its last purchase date is before
    the month's end) is shown but left out of the fit. The fit is also backtested on
    the last ``holdout`` complete months, fitted without them (``backtest`` rows).
    """
    w = Warehouse(spark, raw_dir)
    trend = table_store(spark, None, "forecast").replace(
        "monthly_revenue", R.monthly_trend(_star(w)).select("month", "revenue"))
    first, last_month, last_date = trend.agg(
        F.min("month"), F.max("month"), F.max(F.last_day("month"))).first()
    covered_to = w.dim_date.agg(F.max("full_date")).first()[0]
    series = trend.select(
        "month", "revenue", F.months_between("month", F.lit(first)).cast("double").alias("t"),
    ).where(F.col("revenue") > 0)
    complete = series.where(F.col("month") < F.lit(last_month)) if covered_to < last_date else series
    assembler = VectorAssembler(inputCols=["t"], outputCol="features")

    def fit(rows: DataFrame):
        return LinearRegression(featuresCol="features", labelCol="y").fit(
            assembler.transform(rows.withColumn("y", F.log("revenue"))))

    full = fit(complete)
    last_t = series.agg(F.max("t")).first()[0]
    last_fit_t = complete.agg(F.max("t")).first()[0]
    future = spark.range(1, horizon + 1).select(
        F.add_months(F.lit(first), (F.col("id") + F.lit(last_t)).cast("int")).alias("month"),
        F.lit(None).cast("double").alias("revenue"),
        (F.col("id") + F.lit(last_t)).cast("double").alias("t"))
    past = fit(complete.where(F.col("t") <= F.lit(last_fit_t - holdout)))
    back = complete.where(F.col("t") > F.lit(last_fit_t - holdout))

    def predict(model, rows, kind):
        return model.transform(assembler.transform(rows)).select(
            F.lit(kind).alias("kind"), "month", "revenue", F.exp("prediction").alias("forecast"))

    return (predict(full, series, "history").unionByName(predict(full, future, "forecast"))
            .unionByName(predict(past, back, "backtest")).orderBy("kind", "month"))
