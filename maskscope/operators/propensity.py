"""A model of how likely an impression is to carry a masked cookie id.

Training never touches single rows on the driver: impressions are first
aggregated to one row per feature combination (bucket set, country, hour),
which a map-side partial aggregate makes cheap however large the log is. A
logistic regression (Spark ML) is fitted on those combinations, each row
weighted by how many impressions it stands for, and its prediction is used
as the prior of a beta-binomial estimate per combination:

    p = (masked + m * prior) / (rows + m)

so sparse combinations lean on the main effects the regression learnt, and
well-populated ones follow their own observed share.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskscope.functions.flags import BUCKETS, bucket_flags, bucket_names, masked_flag, utc_hour
from maskscope.operators.breakdowns import country_key
from maskscope.sources.session import stored

# Pseudo-count of the prior in the per-combination estimate.
PRIOR_WEIGHT = 20.0

FEATURE_KEYS = ("buckets", "country", "hour")


def feature_counts(impressions: DataFrame) -> DataFrame:
    """Rows and masked rows per (bucket set, country, UTC hour) of training impressions.

    Training rows are impressions with a user id and a time, repeats included.
    """
    flags = bucket_flags()
    return (
        impressions.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
        .select(
            bucket_names().alias("buckets"),
            country_key().alias("country"),
            utc_hour("time").alias("hour"),
            *[flags[b].cast("double").alias(f"f_{b}") for b in BUCKETS],
            masked_flag().alias("is_masked"),
        )
        .groupBy(*FEATURE_KEYS, *[f"f_{b}" for b in BUCKETS])
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_masked").alias("masked"))
    )


def _weighted_labels(combos: DataFrame) -> DataFrame:
    """Two training rows per combination: label 1 weighted by masked, 0 by the rest."""
    return combos.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit(1.0).alias("label"), F.col("masked").cast("double").alias("weight")),
                F.struct(F.lit(0.0).alias("label"), (F.col("rows") - F.col("masked")).cast("double").alias("weight")),
            )
        ).alias("lw"),
    ).select("*", "lw.label", "lw.weight").drop("lw").where(F.col("weight") > 0)


def fit_propensity(combos: DataFrame, reg: float = 1e-4, max_iter: int = 100):
    """Fit the logistic regression on weighted combinations; returns the fitted pipeline."""
    country_idx = StringIndexer(inputCol="country", outputCol="country_idx", handleInvalid="keep")
    hour_idx = StringIndexer(inputCol="hour_s", outputCol="hour_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["country_idx", "hour_idx"], outputCols=["country_vec", "hour_vec"])
    assemble = VectorAssembler(
        inputCols=[f"f_{b}" for b in BUCKETS] + ["country_vec", "hour_vec"], outputCol="features"
    )
    lr = LogisticRegression(weightCol="weight", regParam=reg, maxIter=max_iter, labelCol="label")
    train = _weighted_labels(combos.withColumn("hour_s", F.col("hour").cast("string")))
    return Pipeline(stages=[country_idx, hour_idx, onehot, assemble, lr]).fit(train)


def masked_propensity(impressions: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Predicted masked probability per feature combination seen in training."""
    combos = stored(impressions.sparkSession, feature_counts(impressions), "feature-counts")
    model = fit_propensity(combos)
    scored = model.transform(combos.withColumn("hour_s", F.col("hour").cast("string")))
    prior = vector_to_array("probability")[1]
    out = scored.select(
        *FEATURE_KEYS,
        "rows",
        ((F.col("masked") + F.lit(prior_weight) * prior) / (F.col("rows") + F.lit(prior_weight))).alias("p"),
    )
    return out.select(
        "buckets",
        "country",
        F.col("hour").cast("int"),
        F.col("rows").cast("bigint"),
        F.least(F.greatest(F.col("p"), F.lit(0.0)), F.lit(1.0)).cast("double").alias("p"),
    )
