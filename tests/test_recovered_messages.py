"""Messages that scoring drops, but that can still be put to use."""

import os

import pytest
from pyspark.sql import functions as F
from welltrace.functions.messages import object_fields, repaired_sensor
from welltrace.plans import readings, training

INF = float("inf")
POSITION = ["partition", "offset"]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(autouse=True)
def small_forests(monkeypatch):
    monkeypatch.setitem(training.FOREST_DEFAULTS, "num_trees", 4)
    monkeypatch.setattr(training, "_MODELS", {})


# Values made up for the test, with the sensor P-TPT that can be read from each.
@pytest.mark.parametrize("value, expected", [
    ('{"P-TPT": 1.5}', 1.5), ('{"P-TPT": " -2.5e1 "}', -25.0), ('{"p-tpt": 3}', 3.0), ('{"p-Tpt": "4"}', 4.0),
    ('{"p-tpt": 3, "P-tpt": 4}', None), ('{"p-tpt": 3, "P-TPT": null}', None), ('{"p-tpt": 3, "P-TPT": "5"}', 5.0),
    ('{"P-TPT": "1,5"}', None), ('{"P-TPT": ""}', None), ('{"P-TPT": "0x1"}', None), ('{"P-TPT": "01"}', None), ('{"P-TPT": "1d"}', None),
    ('{"P-TPT": Infinity}', INF), ('{"P-TPT": -Infinity}', -INF), ('{"P-TPT": "-Infinity"}', None), ('{"P-TPT": NaN}', None),
    ('{"P-TPT": [1]}', None), ('{"P-TPT": true}', None), ('[{"P-TPT": 1}]', None), ('{"P-TPT": 1} 2', None), ("7", None), ("", None), (None, None),
])
def test_sensor_of_a_message_with_mistakes(spark, value, expected):
    fields = spark.createDataFrame([(value,)], "value string").select(object_fields(F.col("value")).alias("fields"))
    assert fields.select(repaired_sensor(F.col("fields"), "p_tpt")).first()[0] == expected


def test_delay_of_detection_on_unseen_wells(spark, folder):
    small = {"num_trees": 3, "max_depth": 4}
    found = training.detection_delay(spark, folder, **small).collect()
    assert sum(r.rows for r in found) == readings.clean_training_rows(spark, folder).count()
    assert len({(r.well_code, r.event_start, r.label) for r in found}) == len(found)
    assert all(r.event_start <= r.first_at for r in found)
    assert all(r.delay_s is None if r.detected_at is None else r.delay_s == (r.detected_at - r.first_at).total_seconds() >= 0 for r in found)
    wells = training.unseen_well_accuracy(spark, folder, **small).collect()
    assert {r.well_code for r in wells if r.correct} == {r.well_code for r in found if r.detected_at}
