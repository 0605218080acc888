"""Stream jobs whose extracts come in several parts, with a stop in between."""

import datetime as dt
from pathlib import Path

import pytest

from strata.session import new_work_dir
from strata.sources.layers import LayerStore, VersionedTable
from strata.streaming import jobs
from strata.streaming.championship import keep_championship

SCHEMA = "id long, value string, extract_ts timestamp"
MONDAY, TUESDAY = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


@pytest.fixture
def feed(spark):
    """A folder, a function that adds one file to its feed, and one that reads the
    feed as a stream with one file in each micro-batch."""
    root = new_work_dir(spark, "parts")

    def add(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/feed")

    def stream():
        return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/feed")

    return root, add, stream


def test_every_part_of_an_extract_is_ingested_once(spark, feed):
    root, add, stream = feed
    for part in range(5):
        add(*[(part * 3 + i, "x", MONDAY) for i in range(4)], (None, "x", MONDAY))
        if part in (2, 4):
            jobs.ingest_distinct(stream(), f"{root}/out", ["id"])
    rows = spark.read.parquet(f"{root}/out/bronze").collect()
    assert sorted(r.id for r in rows if r.id is not None) == list(range(16)) and len(rows) == 17
    assert {r.ingestion_timestamp for r in rows} == {MONDAY}


def test_rows_near_the_new_ones_are_compared_with_those_held(spark, feed):
    root, add, stream = feed
    # Made up for the test: the value is the group that many rows share.
    for rows in ([(1, "a", MONDAY), (2, "b", MONDAY), (3, None, MONDAY)],
                 [(1, "a", MONDAY), (4, "a", MONDAY), (3, None, MONDAY), (3, None, MONDAY), (2, "b", TUESDAY)]):
        add(*rows)
        jobs.ingest_distinct(stream(), f"{root}/out", ["value", "id"], near="value")
    rows = spark.read.parquet(f"{root}/out/bronze").collect()
    assert sorted((r.id, r.extract_ts) for r in rows) == [(1, MONDAY), (2, MONDAY), (2, TUESDAY), (3, MONDAY), (4, MONDAY)]


def test_a_later_part_takes_back_a_key_that_it_makes_ambiguous(spark, feed):
    root, add, stream = feed
    store = LayerStore(spark, f"{root}/layers", "parts_")
    run = lambda: jobs.upsert_stream(stream(), store, "t", ["id"], f"{root}/out")
    held = lambda: {r.id: r.value for r in store.silver("t", ["id"]).read().collect()}
    add((1, "old", MONDAY), (2, "old", MONDAY), (None, "no key", MONDAY))
    add((1, "new", TUESDAY), (3, "new", TUESDAY), (4, "new", TUESDAY))
    run()
    assert held() == {1: "new", 2: "old", 3: "new", 4: "new"}
    # 1 goes back to Monday's row, 3 has no other; 4 is an exact repeat.
    add((1, "other", TUESDAY), (3, "other", TUESDAY), (4, "new", TUESDAY))
    add((5, "new", TUESDAY))
    run()
    assert held() == {1: "old", 2: "old", 4: "new", 5: "new"}
    run()
    assert held() == {1: "old", 2: "old", 4: "new", 5: "new"}
    conflicts = spark.read.parquet(f"{root}/out/conflicts").collect()
    assert sorted((r.id, r.extract_ts) for r in conflicts) == [(1, TUESDAY), (3, TUESDAY)]


RESULT = "resultId long, raceId long, driverId long, position string, points double, extract_ts timestamp"
# Made-up extracts: Tuesday corrects 1 and 2, moves 3 to another driver and race, and holds two rows for 4.
EXTRACTS = [
    (1, 10, 1, "1", 25.0, MONDAY), (2, 10, 2, "2", 18.0, MONDAY), (3, 10, 3, "3", 15.5, MONDAY), (4, 11, 2, "1", 25.0, MONDAY), (5, 12, 9, "1", 25.0, MONDAY),
    (1, 10, 1, "D", 0.0, TUESDAY), (2, 10, 2, "1", 25.0, TUESDAY), (3, 11, 4, "2", 18.0, TUESDAY), (4, 11, 2, "3", 1.0, TUESDAY), (4, 11, 2, "4", 2.0, TUESDAY), (6, 20, 1, "1", 0.1, TUESDAY)]
STANDING = {(2024, 1): (0.0, 0, 3), (2024, 2): (50.0, 2, 1), (2024, 4): (18.0, 0, 2), (2025, 1): (0.1, 1, 1)}


@pytest.mark.parametrize("cuts", [[11], [4, 9, 11], [3, 5, 8, 11]], ids=["at once", "two rows of a key apart", "with a stop"])
def test_championship_is_the_same_however_extracts_arrive(spark, cuts, monkeypatch):
    root = new_work_dir(spark, "championship")
    store = LayerStore(spark, f"{root}/layers", "titles_")
    races = spark.createDataFrame([(10, 2024), (11, 2024), (20, 2025)], "raceId long, year long")

    def add(rows):
        spark.createDataFrame(rows, RESULT).coalesce(1).write.mode("append").parquet(f"{root}/feed")

    def run():
        stream = spark.readStream.schema(RESULT).option("maxFilesPerTrigger", 1).parquet(f"{root}/feed")
        return {(r.year, r.driverId): (r.points, r.wins, r.place) for r in keep_championship(stream, races, store, f"{root}/out").collect()}

    for a, z in zip([0, *cuts], cuts):
        add(EXTRACTS[a:z])
    if len(cuts) == 4:
        # The job stops once after gold has taken a change and before silver has.
        apply, stops = VersionedTable.apply_changes, []

        def stop_once(table, *args, **given):
            if table.layer == "silver" and table.head() == 1 and not stops:
                stops.append(table.name)
                raise RuntimeError("made-up stop")
            return apply(table, *args, **given)

        monkeypatch.setattr(VersionedTable, "apply_changes", stop_once)
        with pytest.raises(Exception, match="made-up stop"):
            run()
        assert stops
    assert run() == STANDING
    add(EXTRACTS[5:8])
    assert run() == STANDING


LAP = "raceId long, driverId long, lap int, position int, time string, milliseconds int, extract_ts timestamp"


def test_running_order_settles_touched_races_from_stored_laps(spark):
    root = new_work_dir(spark, "order")
    row = lambda driver, lap, position, day, race=1: (race, driver, lap, position, "1:30.000", 90000, day)
    # Made up for the test: driver 1 loses lap 3 to a second row, driver 2 has no clear lap left.
    for rows in ([row(1, 2, 5, MONDAY), row(1, 3, 4, MONDAY), row(2, 1, 1, MONDAY), row(3, 1, 2, MONDAY, race=2)],
                 [row(1, 3, 9, MONDAY), row(2, 1, 7, MONDAY), row(4, 1, 3, MONDAY), row(4, 1, 3, MONDAY)],
                 [row(1, 2, 6, TUESDAY), row(1, 1, 8, TUESDAY)]):
        spark.createDataFrame(rows, LAP).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        jobs.running_order(spark.readStream.schema(LAP).parquet(f"{root}/feed"), f"{root}/out")
    order = {}
    for r in sorted(spark.read.parquet(f"{root}/out/order").collect(), key=lambda r: r.seq):
        order[r.raceId, r.driverId] = (r.last_lap, r.position)
    assert order == {(1, 1): (2, 6), (1, 2): (None, None), (1, 4): (1, 3), (2, 3): (1, 2)}
    # Laps lie in files, so memory does not grow with the races seen.
    assert not (Path(root) / "out/checkpoint/state").exists()


def test_upserts_look_up_changed_keys_and_read_older_extracts_only_for_lost_rows(spark, feed, monkeypatch):
    root, add, stream = feed
    store, asked, read = LayerStore(spark, f"{root}/layers", "lookup_"), [], VersionedTable.read
    monkeypatch.setattr(VersionedTable, "read", lambda table, version=None, of=None: asked.append(of) or read(table, version, of))
    silver = store.silver("t", ["id"])
    before = lambda changes, silver: seen.append((sorted((r.id, r.value, r.gone) for r in changes.collect()), silver.head()))
    # Made up for the test: Tuesday holds two rows for 1, so Monday's stands and nothing changes for it.
    add((1, "old", MONDAY), (2, "old", MONDAY), (3, "old", MONDAY))
    add((1, "a", TUESDAY), (1, "b", TUESDAY), (2, "new", TUESDAY))
    seen = []
    jobs.upsert_stream(stream(), store, "t", ["id"], f"{root}/out", before=before)
    assert seen == [([(1, "old", False), (2, "old", False), (3, "old", False)], 0), ([(2, "new", False)], 1)]
    # Only the snapshot that ends the run takes the whole table.
    assert [of is None for of in asked] == [False, False, True]
    assert [r.value for r in silver.read(of=spark.range(2, 3)).collect()] == ["new"]
    assert [r.value for r in silver.read(1, of=spark.range(2, 3)).collect()] == ["old"]
