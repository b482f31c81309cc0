"""A log-linear model of job run time, fitted with Spark MLlib.

``log(time) = sum of per-level effects`` of script, dataset, cores, k and
starting threshold, each one-hot encoded.  The fit is MLlib's distributed
least squares, so it scales with the log; predictions are ``exp`` of the
linear predictor and therefore always positive.  Levels never seen in
training (a new script, a missing core count) fall into a shared extra
level instead of failing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ugraph.operators.runs import normalize_runs

FEATURES = ("script_name", "dataset_f", "cores_f", "k_f", "threshold_f")


def model_features(normalized: DataFrame) -> DataFrame:
    """Categorical features; ``script_name`` is the script file name without folder or extension."""
    base = F.regexp_extract(F.col("script"), r"([^/]*)$", 1)
    return normalized.withColumns({
        "script_name": F.substring_index(base, ".", 1),
        "dataset_f": F.coalesce(F.col("dataset"), F.lit("none")),
        "cores_f": F.coalesce(F.col("cores").cast("string"), F.lit("none")),
        "k_f": F.coalesce(F.col("k").cast("string"), F.lit("none")),
        "threshold_f": F.coalesce(F.col("threshold").cast("string"), F.lit("none")),
    })


def fit_runtime_model(runs: DataFrame, reg_param: float = 1e-4) -> PipelineModel:
    """Fit on successful timed runs (exit code null or 0, time present)."""
    n = model_features(normalize_runs(runs, keep_script=True))
    train = (n.filter(F.col("time_sec").isNotNull() & (F.col("time_sec") > 0)
                      & (F.col("exit_code").isNull() | (F.col("exit_code") == 0)))
             .withColumn("label", F.log("time_sec")))
    stages = []
    for f in FEATURES:
        stages.append(StringIndexer(inputCol=f, outputCol=f + "_i", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f + "_i" for f in FEATURES],
                                outputCols=[f + "_v" for f in FEATURES], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f + "_v" for f in FEATURES], outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                   elasticNetParam=0.0))
    return Pipeline(stages=stages).fit(train)


def predict_runtimes(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """``run_id, predicted_time_sec`` for every distinct run of the log."""
    n = model_features(normalize_runs(runs, keep_script=True))
    return model.transform(n).select("run_id", F.exp("prediction").alias("predicted_time_sec"))
