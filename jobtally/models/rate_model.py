"""Logistic regression on hashed tokens, for rates such as applications per click.

Feature hashing keeps the model size fixed regardless of the number of jobs, tags or words, and
tokens not seen in training have no effect.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, posexplode

from jobtally.sources.scratch import materialize_with_metrics, staging_folder

NUM_HASHED_FEATURES = 2**15

# A prior of 0.5 successes and 0.5 failures keeps the model defined on small or single-class data.
_PRIOR_SQL = (
    "SELECT CAST(array() AS array<string>) AS tokens, 0.5D AS successes, 1D AS trials"
)


def build_feature_tokens(**values: Column) -> Column:
    """Build one ``name=value`` token per feature; null is treated as its own category."""
    return array(*[concat_ws("=", lit(name), value) for name, value in values.items()])


def train_rate_model(examples: DataFrame, model_path: str, l2_penalty: float) -> None:
    """Fit ``successes`` out of ``trials`` on ``tokens``, and save the model to a new folder.

    ``l2_penalty`` shrinks each token's coefficient towards 0. The penalty does not scale with the
    amount of data, so it only matters for rare tokens.
    """
    spark = examples.sparkSession
    label_counts = array(col("trials") - col("successes"), "successes")
    labelled = (
        examples.unionByName(spark.sql(_PRIOR_SQL))
        .select("tokens", posexplode(label_counts).alias("label", "weight"))
        .filter(col("weight") > 0)
    )
    with staging_folder(spark) as staging:
        labelled, metrics = materialize_with_metrics(
            labelled, staging, weight=F.sum("weight")
        )
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=l2_penalty / metrics["weight"],
            standardization=False,
            tol=1e-5,
        )
        Pipeline(stages=[hashing_tf, regression]).fit(labelled).save(model_path)


def with_predicted_rate(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Replace the ``tokens`` column with ``output_col``, the rate predicted by the saved model."""
    scored = PipelineModel.load(model_path).transform(df)
    rate = vector_to_array("probability")[1]
    return scored.select(*df.drop("tokens").columns, rate.alias(output_col))
