"""Nothing is lost silently: bad values, missing stamps and added columns."""

import datetime as dt

import pytest
from strata.session import new_work_dir
from strata.sources.layers import LayerStore
from strata.sources.typed import read_typed


def test_bad_values_fail_whatever_is_selected(spark):
    raw = spark.createDataFrame([("1", "a"), ("x", "b"), ("\\N", "c")], "number string, name string")
    typed = read_typed(raw, {"number": "int"})
    for query in (typed, typed.select("name")):
        with pytest.raises(Exception, match="number"):
            query.collect()
    with pytest.raises(Exception, match="number"):
        typed.count()
    assert [r.number for r in read_typed(raw.filter("name <> 'b'"), {"number": "int"}).orderBy("name").collect()] == [1, None]


def test_rows_without_a_stamp_are_refused(spark):
    store = LayerStore(spark, new_work_dir(spark, "stamps"), "stamps_")
    rows = spark.createDataFrame([(1, None)], "id long, ingestion_timestamp timestamp")
    bronze = store.bronze("t")
    bronze.create(rows.schema)
    with pytest.raises(ValueError, match="stamp"):
        bronze.append_batches(rows)
