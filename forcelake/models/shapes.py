"""Clustering and classification of force curves by shape."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, concat, lit

from forcelake.analytics.curves import add_valid_sample_columns
from forcelake.functions import curves
from forcelake.functions.labels import KNOWN_LABELS
from forcelake.operators.spread import spread
from forcelake.schemas import get_quoted_columns
from forcelake.session import sql_settings
from forcelake.storage import materialize

MIN_SAMPLES = 10

# K-means caches each task's vectors, at several times their size on disk, and rereads them in every iteration.
SHAPES_PER_TASK = 100_000

# Setting the open cost to a full split keeps Spark from packing files into one task, however well they compress.
_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "128m",
}


def has_usable_curve() -> Column:
    """Return whether a row's curve has at least ``MIN_SAMPLES`` valid samples and a positive peak."""
    return (curves.valid_count(col("samples")) >= MIN_SAMPLES) & (
        curves.peak_force(col("samples")) > 0
    )


def cluster_curves(
    measurements: DataFrame, n_clusters: int = len(KNOWN_LABELS), seed: int = 1
) -> DataFrame:
    """Cluster the usable curves by shape with k-means, to check labels against the exercises performed."""
    usable_df = add_valid_sample_columns(
        spread(
            measurements.select("measurement_id", "samples").filter(has_usable_curve())
        )
    )
    shape = curves.shape(col("valid"), col("peak"))
    shapes_df = usable_df.select(
        "measurement_id", "n_valid", "peak", shape.alias("shape")
    )
    materialized_df = materialize(
        shapes_df, "shapes", maxRecordsPerFile=str(SHAPES_PER_TASK)
    )
    features_df = materialized_df.withColumn("features", array_to_vector(col("shape")))
    if features_df.isEmpty():
        clustered_df = features_df.withColumn("cluster", lit(0))
    else:
        # Unlike the block solver, the row solver handles having fewer distinct shapes than clusters.
        kmeans = KMeans(
            k=n_clusters,
            seed=seed,
            maxIter=200,
            tol=1e-3,
            solver="row",
            predictionCol="cluster",
        )
        with sql_settings(features_df.sparkSession, _TASK_PER_FILE):
            model = kmeans.fit(features_df)
        clustered_df = model.transform(features_df)
    return clustered_df.drop("shape", "features")


def _with_type_features(df: DataFrame) -> DataFrame:
    """Add ``features``: the curve's shape, plus its length and total variation, which resampling loses."""
    valid_samples = col("valid")
    peak = col("peak")
    n_valid = col("n_valid")
    extra_features = array(
        n_valid.cast("double"), curves.total_variation(valid_samples) / peak
    )
    features = concat(curves.shape(valid_samples, peak), extra_features)
    return add_valid_sample_columns(df).select(
        *get_quoted_columns(df), features.alias("features")
    )


def train_type_classifier(
    measurements: DataFrame, seed: int = 1
) -> RandomForestClassificationModel:
    """Train a random forest on the usable curves whose raw label is a known exercise type.

    Ensemble voting makes the model robust to the few mislabelled examples.
    """
    label = array_position(lit(list(KNOWN_LABELS)), col("exercise_type")) - 1
    labelled_df = measurements.filter(col("exercise_type").isin(*KNOWN_LABELS)).select(
        label.alias("label"), "samples"
    )
    train_df = _with_type_features(
        spread(labelled_df).filter(has_usable_curve())
    ).select("label", "features")
    train_df = materialize(train_df, "examples").withColumn(
        "features", array_to_vector(col("features"))
    )
    if train_df.isEmpty():
        raise ValueError(
            "There is no usable curve with a known exercise type to learn from."
        )
    # Declaring the number of classes avoids an extra pass to infer it.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(KNOWN_LABELS)}}
    return RandomForestClassifier(numTrees=12, maxDepth=6, seed=seed).fit(
        train_df.withMetadata("label", label_metadata)
    )


def predict_types(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Return the rows with a usable curve, adding a ``predicted_type`` based only on their samples."""
    features_df = _with_type_features(df.filter(has_usable_curve()))
    predictions = model.transform(
        features_df.withColumn("features", array_to_vector(col("features")))
    )
    label = lit(list(KNOWN_LABELS))[col("prediction").cast("int")]
    return predictions.withColumn("predicted_type", label).drop(
        "features", "rawPrediction", "probability", "prediction"
    )
