"""The store of the prediction log: folds add new files only, also after an interruption."""

import datetime as dt

import pytest

from welltrace.sources import log_store
from welltrace.sources.log_store import fold_log, stored_counts, stored_rows
from welltrace.sources.prediction_log import FILE_SCHEMA, parse_log

HEADER = "timestamp_envio,P-TPT,T-TPT,P-MON-CKP,T-JUS-CKP,P-JUS-CKGL,prediction,classe_real\n"


def listing(spark, files):
    """Log files made up for the test, as {name: (minute written, lines)}."""
    start = dt.datetime(2026, 3, 1, 12)
    rows = [(f"file:/log/{name}", start + dt.timedelta(minutes=at), len(text), (HEADER + text).encode()) for name, (at, text) in files.items()]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def line(day, prediction, actual):
    return f"{day and f'2026-03-{day:02d} 23:59:59'},1,2,3,4,5,{prediction}.0,{actual}\n"


def same(store, files):
    """Whether rows and counts in the store equal those of the files read anew."""
    rows, fresh = stored_rows(files, store).drop("sent_date"), parse_log(files)
    counts = {(r.batch_id, r.classe_real, r.prediction): r.n for r in stored_counts(files, store).collect()}
    anew = {(r.batch_id, r.classe_real, r.prediction): r["count"] for r in fresh.groupBy("batch_id", "classe_real", "prediction").count().collect()}
    return rows.exceptAll(fresh).isEmpty() and fresh.exceptAll(rows).isEmpty() and counts == anew


def test_folds_take_in_new_and_rewritten_files_only(spark, scratch):
    store = f"{scratch}/store"
    files = {"batch_0/part-0.csv": (0, line(1, 3, 3) * 2 + line(2, 3, "")), "batch_1/part-0.csv": (1, line("", 4, 3)),
             "batch_2/part-0.csv": (2, "cut off"), "batch_2/_SUCCESS": (2, ""), "batch_99999999999999999999/part-0.csv": (2, line(1, 1, 1))}
    assert fold_log(listing(spark, files), store) == 3 and same(store, listing(spark, files))
    assert fold_log(listing(spark, files), store) == 0 and same(store, listing(spark, files))
    dates = {str(r.sent_date): r["count"] for r in stored_rows(listing(spark, files), store).groupBy("sent_date").count().collect()}
    assert dates == {"2026-03-01": 2, "2026-03-02": 1, "None": 1}

    # An old file whose content changed unnoticed shows that it isn't opened again.
    spoilt = files | {"batch_0/part-0.csv": (0, "spoilt"), "batch_3/part-0.csv": (3, line(2, 5, 5))}
    assert fold_log(listing(spark, spoilt), store) == 1
    files["batch_3/part-0.csv"] = spoilt["batch_3/part-0.csv"]
    assert same(store, listing(spark, files))

    files["batch_0/part-0.csv"] = (4, line(7, 1, 1))
    del files["batch_1/part-0.csv"]
    assert fold_log(listing(spark, files), store) == 1 and same(store, listing(spark, files))


@pytest.mark.parametrize("broken", ["pair_counts", "replace_file"])
def test_interrupted_fold_is_made_up_for(spark, scratch, monkeypatch, broken):
    store, files = f"{scratch}/store", listing(spark, {"batch_0/part-0.csv": (0, line(1, 3, 3)), "batch_1/part-0.csv": (1, line(1, 3, 4))})

    def fail(*_, **__):
        raise RuntimeError("the process died")

    with monkeypatch.context() as patched:
        patched.setattr(log_store, broken, fail)
        with pytest.raises(RuntimeError):
            fold_log(files, store)
    assert stored_rows(files, store).isEmpty()
    assert fold_log(files, store) == 2 and same(store, files)
