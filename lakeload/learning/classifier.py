"""Shared binary classifier: logistic regression on hashed term features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from lakeload.session import pin

# Size of the hashed feature space. Hashing uses every term, regardless of vocabulary size.
NUM_FEATURES = 1 << 18


def train(
    df: DataFrame, terms: Column, label: Column, penalty: float, iterations: int
) -> PipelineModel:
    """Fit a classifier on rows with a non-null boolean ``label``, using the ``terms`` array as features.

    Rows with the same terms and label are first aggregated into one weighted example, so each training
    iteration scans the distinct examples rather than the full table.
    """
    labelled_df = df.where(label.isNotNull()).withColumns(
        {"_terms": terms, "_label": label.cast("double")}
    )
    training_df = pin(
        labelled_df.groupBy("_terms", "_label").agg(count("*").alias("_weight"))
    )
    if training_df.isEmpty():
        raise ValueError("There are no labelled rows to learn from.")
    stages = [
        HashingTF(
            inputCol="_terms",
            outputCol="_features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol="_weight",
            probabilityCol="_probability",
            predictionCol="",
            rawPredictionCol="",
            family="binomial",
            regParam=penalty,
            standardization=False,
            maxIter=iterations,
        ),
    ]
    return Pipeline(stages=stages).fit(training_df)


def score(model: PipelineModel, df: DataFrame, terms: Column) -> DataFrame:
    """Add a ``score`` column with the predicted probability of the positive class."""
    scored_df = model.transform(df.withColumn("_terms", terms))
    return scored_df.select(
        *df.columns, vector_to_array(col("_probability"))[1].alias("score")
    )
