"""The classifier: assemble the sensors, standardize them, fit a random forest.

All three stages are fitted together as one ``PipelineModel``, so scoring
reuses the training rows' statistics. A model path holds one current model: a
small file there names the folder of the model in force. Saving writes a new
folder, then changes that file in one step, so that whoever loads meanwhile
gets one whole model, the old or the new.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltrace.columns import LABEL, PREDICTION, SENSORS
from welltrace.session import delete_own, first_line, path_exists, replace_file

#: The file that names the folder of the current model.
_CURRENT = "current"

#: Most training rows in a partition.
ROWS_A_TASK = 250_000

#: Up to so many training rows all trees grow at once. A row then takes over half a kilobyte, mostly its share in every tree.
WHOLE_FOREST_ROWS = 500_000

#: Most trees that grow at once on more rows, where a row then takes under 200 bytes.
TREES_AT_ONCE = 12

#: Up to so many training rows the fit keeps each row's node in every growing tree, in up to three copies. With
#: them, more rows would outgrow the memory of a small executor and be read from disk again for every tree level.
NODE_ID_ROWS = 2_500_000

# Forest settings of the production model.
FOREST_DEFAULTS = {
    "num_trees": 120,
    "max_depth": 12,
    "seed": 42,
    "max_bins": 32,
    "impurity": "gini",
}


def assemble_features(features: Sequence[str] = SENSORS, output: str = "features_vec") -> VectorAssembler:
    """Pack the sensors, in order, into one vector; null or NaN input raises."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def standard_scaler(input_col: str = "features_vec", output: str = "features") -> StandardScaler:
    """Z-score per feature with the sample standard deviation; a constant feature maps to 0."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=True, withStd=True)


def standardize(df: DataFrame, features: Sequence[str] = SENSORS, fit_on: DataFrame | None = None,
                output: str = "scaled") -> DataFrame:
    """Add ``output``: each feature as (x - mean) / sample stddev, 0 for a constant feature.

    The statistics come from ``fit_on`` (default: ``df`` itself), one small
    aggregate brought to the driver as a fitted scaler holds it.
    """
    fit_on = df if fit_on is None else fit_on
    fitted = fit_on.agg(*(F.avg(f).alias(f"m{i}") for i, f in enumerate(features)),
                        *(F.stddev_samp(f).alias(f"s{i}") for i, f in enumerate(features))).first()
    scaled = []
    for i, f in enumerate(features):
        mean, std = fitted[f"m{i}"], fitted[f"s{i}"]
        if std is None or std == 0:
            scaled.append(F.lit(0.0))
        else:
            scaled.append((F.col(f) - F.lit(mean)) / F.lit(std))
    return df.withColumn(output, F.array(*scaled))


def random_forest(label: str = LABEL, features: str = "features", num_trees: int = 120,
                  max_depth: int = 12, seed: int = 42, max_bins: int = 32,
                  impurity: str = "gini", subsampling_rate: float = 1.0,
                  feature_subset: str = "auto", checkpoint_interval: int = 10,
                  max_memory_mb: int = 128, cache_node_ids: bool = True) -> RandomForestClassifier:
    """Multiclass forest. Labels must be integers in [0, 100).

    ``max_memory_mb`` is the memory for histograms that every running task may
    take, so an executor needs it once per core. A larger forest level is
    fitted in several passes over the data. Cached node ids (checkpointed every
    ``checkpoint_interval`` levels) save re-routing every row down each
    tree at every level, but take memory for every row and tree.
    """
    return RandomForestClassifier(
        labelCol=label, featuresCol=features, predictionCol=PREDICTION,
        numTrees=num_trees, maxDepth=max_depth, seed=seed, maxBins=max_bins,
        impurity=impurity, subsamplingRate=subsampling_rate,
        featureSubsetStrategy=feature_subset, checkpointInterval=checkpoint_interval,
        maxMemoryInMB=max_memory_mb, cacheNodeIds=cache_node_ids)


def _finite(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with infinite values replaced by the highest or lowest finite one of their column."""
    infinite = [F.abs(f) == float("inf") for f in features]
    finite = [F.when(~is_infinite, F.col(f)) for f, is_infinite in zip(features, infinite)]
    found = df.agg(*[F.struct(F.count_if(i).alias("n"), F.min(v).alias("low"), F.max(v).alias("high")) for i, v in zip(infinite, finite)]).first()
    return df.withColumns({f: F.greatest(F.least(F.col(f), F.lit(r["high"] or 0.0)), F.lit(r["low"] or 0.0)) for f, r in zip(features, found) if r["n"]})


def _fit_forest(df: DataFrame, label: str, trees_at_once: int, num_trees: int, seed: int, **forest) -> RandomForestClassificationModel:
    """Fit a forest with at most ``trees_at_once`` of its trees growing at a time, so that memory doesn't follow their number.

    The trees of a forest don't depend on each other; each part of them has a seed of its own.
    """
    parts = max(1, math.ceil(num_trees / trees_at_once))
    sizes = [num_trees // parts + (k < num_trees % parts) for k in range(parts)]
    fitted = [random_forest(label, num_trees=n, seed=seed + 1_000_003 * k, **forest).fit(df) for k, n in enumerate(sizes)]
    if parts == 1:
        return fitted[0]
    context = df.sparkSession.sparkContext
    models = context._jvm.org.apache.spark.ml.classification
    trees = context._gateway.new_array(models.DecisionTreeClassificationModel, num_trees)
    for i, tree in enumerate(tree for part in fitted for tree in part.trees):
        trees[i] = tree._java_obj
    whole = random_forest(label, num_trees=num_trees, seed=seed, **forest)
    joined = models.RandomForestClassificationModel(whole.uid, trees, fitted[0].numFeatures, fitted[0].numClasses)
    return whole._copyValues(RandomForestClassificationModel(joined))


def fit_classifier(train: DataFrame, features: Sequence[str] = SENSORS, label: str = LABEL,
                   **forest) -> PipelineModel:
    """Fit assembly, scaling and the forest on ``train`` only.

    The input is dealt round-robin, so no class, well or group of copies lands in
    one task, to one partition per core of the session, or more where
    these would exceed ``ROWS_A_TASK``; each partition adds a set of histograms to
    merge. It is persisted for the fit (the scaler pass and every tree level read
    it again) and released afterwards. On more than ``WHOLE_FOREST_ROWS`` rows the forest
    grows ``TREES_AT_ONCE`` trees at a time. An infinite sensor value has no place in the scaling; it counts as the
    most extreme finite value of its sensor, which puts it on the same side of every split.
    """
    rows = train.count()
    params = {**FOREST_DEFAULTS, "cache_node_ids": rows <= NODE_ID_ROWS, **forest}
    trees_at_once = params["num_trees"] if rows <= WHOLE_FOREST_ROWS else TREES_AT_ONCE
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_A_TASK))
    data = train.select(*features, label).repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        finite = _finite(data, features)
        scaling = Pipeline(stages=[assemble_features(features), standard_scaler()]).fit(finite)
        return PipelineModel([*scaling.stages, _fit_forest(scaling.transform(finite), label, trees_at_once, **params)])
    finally:
        data.unpersist()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (a class as a double) and the score vectors.

    Every row walks every tree; for inputs read into few partitions, pass
    them through ``prepare.spread`` first so that all cores score.
    """
    return model.transform(df)


def scored_classes(model: PipelineModel, df: DataFrame, as_int: bool = True) -> DataFrame:
    """Score and drop the intermediate vectors, keeping ``prediction``."""
    out = score(model, df).drop("features_vec", "features", "rawPrediction", "probability")
    if as_int:
        out = out.withColumn(PREDICTION, F.col(PREDICTION).cast("int"))
    return out


#: Folders that this process saved, by model path, oldest first.
_SAVED: dict[str, list[str]] = {}


def save_model(model: PipelineModel, path: str) -> str:
    """Make a model the current one at ``path``, in place of an earlier one; returns its folder.

    Of the folders that this process saved there itself, the last two stay:
    someone may be loading the one just replaced.
    """
    spark, path = SparkSession.getActiveSession(), path.rstrip("/")
    name = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    model.write().save(f"{path}/{name}")
    replace_file(spark, f"{path}/{_CURRENT}", name)
    saved = _SAVED.setdefault(path, [])
    saved.append(f"{path}/{name}")
    while len(saved) > 2:
        delete_own(spark, saved.pop(0))
    return f"{path}/{name}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The name of the folder that holds the current model; null when none was saved."""
    pointer = f"{path.rstrip('/')}/{_CURRENT}"
    return first_line(spark, pointer) if path_exists(spark, pointer) else None


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the current model saved at ``path`` (or a plain saved pipeline)."""
    if path_exists(spark, f"{path.rstrip('/')}/metadata"):
        return PipelineModel.load(path)
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved model under {path}")
    return PipelineModel.load(f"{path.rstrip('/')}/{version}")
