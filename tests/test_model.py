import os

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from welltrace.operators import model as classifier
from welltrace.operators.model import (
    assemble_features,
    current_version,
    fit_classifier,
    load_model,
    random_forest,
    save_model,
    scored_classes,
    standard_scaler,
)

SMALL_FOREST = {"num_trees": 5, "max_depth": 4}


def _separable(spark, n=300):
    # Made-up readings whose classes a small forest separates exactly.
    rows = [(i, float(i % 3) * 10 + (i % 7) * 0.1, float(i % 3), 1.0, 2.0, float(i), i % 3) for i in range(n)]
    return spark.createDataFrame(rows, "line_no long, p_tpt double, t_tpt double, p_mon_ckp double, "
                                       "t_jus_ckp double, p_jus_ckgl double, label int")


def test_scaler_uses_sample_std_and_zero_for_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    model = Pipeline(stages=[assemble_features(["a", "b"]), standard_scaler()]).fit(df)
    got = [r[0] for r in model.transform(df).select(vector_to_array("features")).collect()]
    assert [[round(x, 9) for x in v] for v in got] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_forest_learns_separable_classes(spark):
    df = _separable(spark)
    model = fit_classifier(df, label="label", **SMALL_FOREST)
    scored = scored_classes(model, df)
    assert scored.where(F.col("prediction") != F.col("label")).count() == 0
    assert dict(scored.dtypes)["prediction"] == "int"


def test_label_out_of_range_fails(spark):
    df = _separable(spark).withColumn("label", F.when(F.col("line_no") == 0, 101).otherwise(F.col("label")))
    with pytest.raises(Exception):
        fit_classifier(df, label="label", **SMALL_FOREST)


def test_infinite_sensors_can_be_learned_from(spark):
    """Class 2 is told by its highest value, here partly infinite."""
    df = _separable(spark).withColumn("p_tpt", F.when(F.col("line_no") % 30 == 2, float("inf")).otherwise(F.col("p_tpt")))
    scored = scored_classes(fit_classifier(df, label="label", **SMALL_FOREST), df)
    assert scored.where(F.col("prediction") != F.col("label")).count() == 0


def test_histograms_of_all_cores_fit_an_executor(spark):
    """Four tasks that run at once take half a gigabyte together."""
    assert 4 * random_forest().getMaxMemoryInMB() <= 512


@pytest.mark.parametrize("given", [1, 60])
def test_partitions_of_a_fit_follow_the_rows(spark, monkeypatch, given):
    seen, finite = [], classifier._finite
    monkeypatch.setattr(classifier, "ROWS_A_TASK", 300 // (spark.sparkContext.defaultParallelism + 2))
    monkeypatch.setattr(classifier, "_finite", lambda df, features: seen.append(df.rdd.glom().map(len).collect()) or finite(df, features))
    fit_classifier(_separable(spark).repartition(given), label="label", num_trees=1, max_depth=1)
    assert sum(seen[0]) == 300 and len(seen[0]) < 60
    assert len(seen[0]) > spark.sparkContext.defaultParallelism


def test_node_ids_are_kept_for_few_rows_only(spark, monkeypatch):
    monkeypatch.setattr(classifier, "NODE_ID_ROWS", 200)
    few, many = (fit_classifier(_separable(spark, n), label="label", num_trees=1, max_depth=1) for n in (200, 201))
    assert few.stages[-1].getCacheNodeIds() and not many.stages[-1].getCacheNodeIds()


def test_rows_with_node_ids_fit_an_executor():
    """A row takes about 120 bytes, and for every tree 4 for its draws and 4 for each of three copies of its node."""
    assert classifier.NODE_ID_ROWS * (120 + 4 * (16 + 4 * classifier.TREES_AT_ONCE)) <= 2**30


def test_few_trees_grow_at_once_on_many_rows(spark, monkeypatch, scratch):
    """The parts make one forest, which can be saved, and no two of its trees are the same draw."""
    grown = []
    monkeypatch.setattr(classifier, "WHOLE_FOREST_ROWS", 299)
    monkeypatch.setattr(classifier, "TREES_AT_ONCE", 3)
    monkeypatch.setattr(classifier.RandomForestClassifier, "fit", lambda self, df, fit=classifier.RandomForestClassifier.fit: grown.append(self.getNumTrees()) or fit(self, df))
    df = _separable(spark)
    model = fit_classifier(df, label="label", num_trees=7, max_depth=4)
    assert grown == [3, 2, 2]
    save_model(model, f"{scratch}/parts")
    for whole in (model, load_model(spark, f"{scratch}/parts")):
        assert whole.stages[-1].getNumTrees == 7 and len({t.toDebugString.split("\n", 1)[1] for t in whole.stages[-1].trees}) == 7
        assert scored_classes(whole, df).where(F.col("prediction") != F.col("label")).count() == 0


def test_null_feature_fails_assembly(spark):
    df = _separable(spark).withColumn("p_tpt", F.when(F.col("line_no") == 0, None).otherwise(F.col("p_tpt")))
    with pytest.raises(Exception):
        fit_classifier(df, label="label", **SMALL_FOREST)


def test_saving_replaces_the_model_in_one_step(spark, scratch):
    df = _separable(spark)
    models = [fit_classifier(df.withColumn("label", (F.col("label") + k) % 3), label="label", **SMALL_FOREST) for k in range(4)]
    path = f"{scratch}/model"
    for model in models:
        before = current_version(spark, path)
        save_model(model, path)
        assert current_version(spark, path) != before
        if before:  # a reader that looked just before the change can still load
            PipelineModel.load(f"{path}/{before}")
    os.makedirs(f"{path}/v9999999999999-0")  # as a save that died leaves it
    assert len([name for name in os.listdir(path) if name.startswith("v")]) == 3
    loaded = load_model(spark, path)
    a = scored_classes(models[-1], df).select("line_no", "prediction").collect()
    b = scored_classes(loaded, df).select("line_no", "prediction").collect()
    assert sorted(a) == sorted(b)


def test_load_of_missing_model_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        load_model(spark, f"{scratch}/nothing")
