import datetime as dt
import os

import pytest

from strata.plans import layer_jobs, marts_sql, pipeline_sql
from strata.sources import layers
from strata.sources.landing import LandingZone
from strata.sources.layers import LayerStore
from tests.conftest import data_root
from tests.oracle import assert_same_rows, rows_of_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_catchup_matches_sql(spark, scale):
    source = os.path.join(data_root(), scale)
    assert_same_rows(layer_jobs.silver_catchup(spark, source), source,
                     pipeline_sql.SILVER_CATCHUP_SQL)


def _land(spark, folder, **days) -> LandingZone:
    """A landing zone with one row for each of a table's days."""
    for name, stamps in days.items():
        (spark.createDataFrame([(day, dt.datetime(2026, 1, day)) for day in stamps], "id int, extract_ts timestamp")
              .write.parquet(str(folder / f"{name}.parquet")))
    return LandingZone(spark, str(folder))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_added_columns_match_sql(spark, scale):
    source = os.path.join(data_root(), scale)
    silver = layer_jobs.silver_added_columns(spark, source)
    assert silver.filter("processed_timestamp IS NULL").isEmpty()
    assert_same_rows(silver.drop("processed_timestamp"), source, pipeline_sql.SILVER_ADDED_COLUMNS_SQL)


def test_published_marts_match_sql(spark, sf0001):
    rows = {r.mart: (r.rows, r.total, r.version) for r in layer_jobs.gold_refresh(spark, sf0001).collect()}
    assert rows.keys() == {"most_awarded_drivers", "most_pole_position_drivers"}
    for mart, sql, total in (("most_awarded_drivers", marts_sql.WINS_MART_SQL, "total_wins"), ("most_pole_position_drivers", marts_sql.POLES_MART_SQL, "total_pole_positions")):
        assert rows[mart] == (*rows_of_sql(sf0001, f"SELECT count(*), sum({total})::BIGINT FROM ({sql})")[0], 0)


def test_current_view_holds_the_newest_drivers(spark, sf0001):
    newest = "SELECT driverId, arg_max(forename, extract_ts) AS forename, arg_max(coalesce(surname, '-'), extract_ts) AS surname FROM drivers GROUP BY driverId"
    assert_same_rows(layer_jobs.current_view(spark, sf0001).fillna("-"), sf0001, newest)


def test_first_upserts_write_each_row_once(spark, tmp_path):
    # Made up for the test: key 1 comes again on day 2; day 3 has two rows for key 2 and is rejected.
    day = lambda d: dt.datetime(2026, 1, d)
    rows = [(1, "a", day(1)), (1, "a", day(1)), (2, "b", day(1)), (None, "n", day(1)), (1, "c", day(2)),
            (2, "x", day(3)), (2, "y", day(3)), (3, "d", day(4))]
    silver = LayerStore(spark, str(tmp_path)).silver("things", ["id"])
    feed = spark.createDataFrame(rows, "id long, name string, stamp timestamp")
    silver.create(feed.schema)
    found = silver.upsert_batches(feed, "stamp")
    assert [(o.status, o.rows_inserted, o.rows_updated, o.rows_null_key, o.rows_total) for o in found] == [
        ("applied", 3, 0, 1, 3), ("applied", 0, 1, 0, 3), ("rejected", 0, 0, 0, 0), ("applied", 1, 0, 0, 4)]
    names = lambda version=None: sorted(r.name for r in silver.read(version).collect())
    assert (names(1), names(2), names()) == (["a", "b", "n"], ["b", "c", "n"], ["b", "c", "d", "n"])
    assert [p.name for p in (tmp_path / "silver/things/snapshots").iterdir()] == ["version=0"]
    silver.upsert(spark.createDataFrame([(3, "e", day(5))], feed.schema), batch_stamp=day(5))
    assert names() == ["b", "c", "e", "n"] and names(2) == ["b", "c", "n"]


def test_large_batches_are_written_where_they_are_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "ROWS_PER_FILE", 50)
    rows = spark.range(0, 120, 1, 3).selectExpr("id", "timestamp'2026-01-01' + make_interval(0, 0, 0, CAST(id >= 100 AS int)) AS ingestion_timestamp")
    bronze = LayerStore(spark, str(tmp_path)).bronze("things")
    bronze.create(rows.schema)
    assert [n for _, n in bronze.append_batches(rows)] == [100, 20]
    assert sorted(r.id for r in bronze.read().collect()) == list(range(120))
    files = [len(list(p.glob("*.parquet"))) for p in sorted((tmp_path / "bronze/things/data").glob("batch_id=*"))]
    assert files == [3, 1]


def test_upserts_sort_a_bounded_number_of_rows_in_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "ROWS_PER_SORT", 50)
    silver = LayerStore(spark, str(tmp_path)).silver("things", ["id"])
    rows = spark.range(1000).selectExpr("id", "id % 7 AS value")
    silver.create(rows.schema)
    silver.upsert(rows, batch_stamp=dt.datetime(2026, 1, 1))
    assert len(list((tmp_path / "silver/things/upserts/version=1").glob("*.parquet"))) == 20
    assert sorted(r.id for r in silver.read().collect()) == list(range(1000))
