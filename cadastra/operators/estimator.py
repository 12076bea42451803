"""Listing price estimation from area, rooms, kind, town and energy label.

A Spark ML pipeline: categorical columns are indexed (unknown values kept in
their own bucket) and one-hot encoded, then a linear model is fitted on the log
price.  The split between training and held-out listings is a hash of the
listing link, so it is deterministic and the same listing never lands on both
sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("type_bien", "ville", "lab_dpe")
NUMERIC = ("surf_hab_m2", "nb_piece")


def model_frame(clean: DataFrame, holdout_pct: int = 20) -> DataFrame:
    rows = clean.where(F.col("prix").isNotNull() & (F.col("prix") > 0) & F.col("surf_hab_m2").isNotNull()
                       & (F.col("surf_hab_m2") > 0) & F.col("nb_piece").isNotNull())
    rows = rows.select("export_file", "seq", "lien", "prix", *NUMERIC,
                       *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORICAL])
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("lien"), F.concat_ws("#", "export_file", "seq"))), F.lit(100))
    return rows.withColumn("split", F.when(bucket < holdout_pct, F.lit("test")).otherwise(F.lit("train"))) \
        .withColumn("log_prix", F.log(F.col("prix").cast("double"))) \
        .withColumn("log_surf", F.log(F.col("surf_hab_m2").cast("double")))


def price_pipeline(reg_param: float = 0.01) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["log_surf", "nb_piece", *[f"{c}_vec" for c in CATEGORICAL]],
                          outputCol="features", handleInvalid="skip")
    lr = LinearRegression(featuresCol="features", labelCol="log_prix", regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=[*idx, enc, vec, lr])


def fit_price_model(frame: DataFrame) -> PipelineModel:
    return price_pipeline().fit(frame.where(F.col("split") == "train"))


def estimate_prices(clean: DataFrame, holdout_pct: int = 20) -> DataFrame:
    """Per listing: split, asking price and estimated price from a model fitted
    on the training split only."""
    frame = model_frame(clean, holdout_pct)
    model = fit_price_model(frame)
    pred = model.transform(frame)
    return pred.select("export_file", "seq", "lien", "split", "type_bien", "ville", "prix",
                       F.round(F.exp("prediction")).cast("bigint").alias("prix_estime"))


def estimation_quality(predictions: DataFrame) -> DataFrame:
    """Per split: rows, median absolute percentage error and RMSE of log prices."""
    err = F.abs(F.col("prix_estime") - F.col("prix")) / F.col("prix")
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(err, 0.5, 1000).alias("median_ape"),
        F.sqrt(F.avg(F.pow(F.log("prix_estime") - F.log("prix"), 2))).alias("rmse_log"))
