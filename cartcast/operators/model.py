"""Feature assembly, gradient-boosted trees, scoring and the two experiments.

Fitting uses Spark ML's distributed trees: split statistics are aggregated
across executors, so the fitting set never passes through the driver.  The
fitting set is checkpointed into the shared checkpoint folder first, which cuts
its lineage and lets a lost executor's share be re-read instead of recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartcast.config import DEFAULT_CONFIG, PAIR, FeatureConfig
from cartcast.operators.datasets import feature_columns
from cartcast.operators.evaluation import purchase_recall
from cartcast.operators.sampling import rebalance

MISSING_FEATURE = -1.0
LABEL_META = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
# Tree settings of both experiments: 7 rounds of depth-7 trees, learning rate 0.1,
# at least 5 rows per leaf, 0.8 of the features considered per split.
TREE_PARAMS = {
    "maxDepth": 7,
    "maxIter": 7,
    "stepSize": 0.1,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.8",
    "subsamplingRate": 1.0,
    "minInfoGain": 0.0,
    "seed": 2,
}


def _flat_features(df: DataFrame, columns: Sequence[str],
                   config: FeatureConfig = DEFAULT_CONFIG) -> list[tuple[str, Column]]:
    """One double per feature: scalar columns as they are, each list column element by element.

    A list ``t_x`` holds one count per action type, so element i is named ``t{k}_x``.
    """
    out = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        if isinstance(types[c], ArrayType):
            suffix = c[len("t_"):]
            out.extend((f"t{k}_{suffix}", F.col(c)[i]) for i, k in enumerate(config.action_types))
        else:
            out.append((c, F.col(c)))
    return [(name, F.coalesce(expr.cast("double"), F.lit(MISSING_FEATURE))) for name, expr in out]


def feature_names(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    return [n for n, _ in _flat_features(df, columns or feature_columns(df))]


def assemble_features(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(user_id, product_id, features, label)``: the feature columns as one list of doubles.

    Nulls (products outside the catalogue) become -1.0, as the learner rejects nulls.
    """
    flat = [e for _, e in _flat_features(df, columns or feature_columns(df))]
    label = [F.col("label")] if "label" in df.columns else []
    return df.select(*PAIR, F.array(*flat).alias("features"), *label)


def _vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    flat = _flat_features(df, columns)
    names = [f"_f{i}" for i in range(len(flat))]
    extra = [F.col("label").cast("double").alias("label", metadata=LABEL_META)] if "label" in df.columns else []
    wide = df.select(*PAIR, *[e.alias(n) for n, (_, e) in zip(names, flat)], *extra)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(wide)
    return assembled.select(*PAIR, "features", *(["label"] if extra else []))


@dataclass
class PurchaseModel:
    """Fitted trees plus the feature columns they were fitted on."""

    trees: GBTClassificationModel
    columns: list[str]
    names: list[str]


def train_classifier(df: DataFrame, columns: Sequence[str] | None = None, checkpoint: bool = True,
                     **params) -> PurchaseModel:
    """Fits binary gradient-boosted trees on the given feature columns of a labelled set."""
    cols = list(columns or feature_columns(df))
    vectors = _vectors(df, cols)
    if checkpoint:
        vectors = vectors.checkpoint(eager=True)
    settings = {**TREE_PARAMS, **params}
    learner = GBTClassifier(featuresCol="features", labelCol="label", **settings)
    return PurchaseModel(learner.fit(vectors), cols, feature_names(df, cols))


def feature_importances(model: PurchaseModel, spark) -> DataFrame:
    """``(feature, importance)`` of a fitted model, one row per feature."""
    values = model.trees.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(model.names, [float(v) for v in values])), "feature string, importance double")


def score_pairs(model: PurchaseModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(user_id, product_id, probability, prediction[, label])``; prediction is probability > threshold."""
    vectors = _vectors(df, model.columns)
    scored = model.trees.transform(vectors)
    probability = vector_to_array(F.col("probability"))[1]
    tail = [F.col("label").cast("int").alias("label")] if "label" in df.columns else []
    return scored.select(
        *PAIR,
        probability.alias("probability"),
        (probability > F.lit(threshold)).cast("int").alias("prediction"),
        *tail,
    )


def calibrated(scored: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``probability``: ``raw`` corrected by the rising step function that fits ``labelled`` best.

    Both have ``raw``; ``labelled`` also has the true labels.  Trees fitted on few of the
    non-buyers give far too high values, in the right order; corrected ones add up to the
    expected number of orders.  Rows with equal values are fitted as one with their weight.
    """
    values = labelled.groupBy("raw").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    fitted = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="probability").fit(values)
    return fitted.transform(scored)


def predicted_purchases(scored: DataFrame, prediction: Column | None = None) -> DataFrame:
    """Rows predicted to buy."""
    return scored.where(F.col("prediction") == 1 if prediction is None else prediction)


def in_sample_experiment(training_set: DataFrame, fraction: float = 0.01, seed: int = 2,
                         with_replacement: bool = True, **params) -> DataFrame:
    """Rebalance, fit, score the same rows, and report recall with the confusion counts."""
    rows = rebalance(training_set, fraction, seed, with_replacement).checkpoint(eager=True)
    model = train_classifier(rows, checkpoint=False, **params)
    return purchase_recall(score_pairs(model, rows))


def out_of_time_experiment(fit_set: DataFrame, eval_set: DataFrame, fraction: float = 0.01, seed: int = 2,
                           with_replacement: bool = True, rebalance_eval: bool = True, **params) -> DataFrame:
    """Fit on the rebalanced earlier set, report recall on the rebalanced later set.

    ``rebalance_eval=False`` scores every row of the later set instead: recall
    is the same in expectation, and precision is no longer inflated by the
    down-sampled negatives.
    """
    # The draw depends on the cutoff: pairs in both sets must not be drawn together, or the model is tested on what it has seen.
    fit_set, eval_set = (df if "cutoff" in df.columns else df.withColumn("cutoff", F.lit(place))
                         for place, df in enumerate((fit_set, eval_set)))
    fit_rows = rebalance(fit_set, fraction, seed, with_replacement).checkpoint(eager=True)
    eval_rows = rebalance(eval_set, fraction, seed, with_replacement) if rebalance_eval else eval_set
    model = train_classifier(fit_rows, checkpoint=False, **params)
    return purchase_recall(score_pairs(model, eval_rows))
