"""Readers and writers: CSV deliveries, stored points, JSON records, publishing."""

from __future__ import annotations

import csv
import json
import os
import tempfile

from pyspark.sql import functions as F

from stormlens.jobs import refresh_dashboard_results
from stormlens.plans.publish import dashboard_frames
from stormlens.sinks import json_record, latest_version, publish_records, read_published, write_csv, write_records
from stormlens.sources import read_reports, read_sub_events, read_table, typed_damage
from tests.compare import as_multiset


def scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_csv_with_service_headers_round_trips_text(spark):
    folder = scratch("csv-")
    path = os.path.join(folder, "damage.csv")
    # Made-up rows in the labelling service's export layout, columns shuffled, one unknown column.
    header = ["where", "_unit_id", "extra", "people_or_infrastructure", "hom_many_injured_or_dead_if_people",
              "what_infrastructure_was_damaged_if_infrastructure", "latitude", "longitude", "state", "tweet"]
    rows = [
        ["Alder", "1", "x", "People dead", " 3 ", "Nan", "40.5", "-74.0", "New York", 'said "hi", then\nleft'],
        ["", "2", "y", "Nan", "", "", "", "", "", "comma, inside"],
        ["Nan", "3", "z", "People injured ", "many", "Building Nan", "1", "2", "Nan", "plain"],
    ]
    with open(path, "w", newline="") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL)
        w.writerow(header)
        for r in rows:
            w.writerow(r)
    got = typed_damage(read_reports(spark, path, "damage")).orderBy("unit_id").collect()
    assert [r["unit_id"] for r in got] == [1, 2, 3]
    assert got[0]["tweet"] == 'said "hi", then\nleft' and got[0]["people_raw"] == " 3 " and got[0]["people"] == 3
    assert got[0]["latitude"] == 40.5 and got[0]["place"] == "Alder"
    assert got[1]["tweet"] == "comma, inside" and got[1]["place"] is None and got[1]["people"] is None
    assert got[2]["damage_type"] == "People injured " and got[2]["place"] == "Nan" and got[2]["asset"] == "Building Nan"
    assert got[0]["tweet_id"] is None and "extra" not in got[0].asDict()


def test_csv_written_by_spark_reads_back_identically(spark, odd):
    for table, kind in (("advice_reports", "advice"), ("damage_reports", "damage")):
        delivered = read_table(spark, odd, table)
        out = os.path.join(scratch("csvrt-"), table)
        write_csv(delivered, out)
        back = read_reports(spark, out, kind)
        assert as_multiset(back.collect()) == as_multiset(delivered.collect())


def test_sub_events_json_array_and_lines(spark):
    folder = scratch("json-")
    points = [{"event": "flooded tunnel", "latitude": 40.5, "longitude": -74.0, "color": "#FF0000"},
              {"event": None, "latitude": None, "longitude": None, "color": "#00FF00"},
              {"latitude": 1.0, "longitude": 2.0, "color": "#0000FF"}]
    with open(os.path.join(folder, "points.json"), "w") as f:
        json.dump(points, f)
    with open(os.path.join(folder, "points.jsonl"), "w") as f:
        f.write("\n".join(json.dumps(p) for p in points))
    for fmt, name in (("json", "points.json"), ("jsonl", "points.jsonl")):
        got = [r.asDict() for r in read_sub_events(spark, os.path.join(folder, name), fmt).collect()]
        assert got == [{**{"event": None}, **p} for p in points]


def test_json_records_keep_nulls(spark):
    df = spark.createDataFrame([("a", None, 1.5)], "x string, y bigint, z double")
    assert json.loads(df.select(json_record(df)).first()[0]) == {"x": "a", "y": None, "z": 1.5}
    out = os.path.join(scratch("rec-"), "out")
    write_records(df, out)
    line = spark.read.text(out).first()[0]
    assert json.loads(line) == {"x": "a", "y": None, "z": 1.5}


def test_publish_matches_analyses_and_versions(spark, odd):
    advice = read_table(spark, odd, "advice_reports")
    damage = typed_damage(read_table(spark, odd, "damage_reports"))
    frames = dashboard_frames(advice, damage)
    root = scratch("pub-")
    publish_records(frames, f"{root}/v1")
    publish_records(frames, f"{root}/v2")
    assert latest_version(spark, root).endswith("/v2")
    got = read_published(spark, f"{root}/v2").collect()
    by_name = {}
    for r in got:
        by_name.setdefault(r["analysis"], []).append(json.loads(r["record"]))
    for name, df in frames.items():
        want = sorted((json.dumps(r.asDict(), sort_keys=True, default=str) for r in df.collect()))
        have = sorted(json.dumps(r, sort_keys=True) for r in by_name.get(name, []))
        assert [json.loads(x) for x in have] == [json.loads(x) for x in want], name


def test_refresh_job_publishes_fifteen_analyses(spark, odd):
    published = {}
    for r in refresh_dashboard_results(spark, odd).collect():
        published.setdefault(r["analysis"], []).append(json.loads(r["record"]))
    frames = dashboard_frames(read_table(spark, odd, "advice_reports"), read_table(spark, odd, "damage_reports"))
    assert len(frames) == 15
    same = lambda records: sorted(json.dumps(r, sort_keys=True) for r in records)
    for name, df in frames.items():
        want = [json.loads(r[0]) for r in df.select(json_record(df)).collect()]
        assert same(published.get(name, [])) == same(want), name


def test_deliveries_are_kept_whole_before_publishing(spark, sf0001, monkeypatch):
    from stormlens import jobs

    kept = lambda: {r.id(): (r.numCachedPartitions(), r.numPartitions()) for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()}
    before, seen = kept(), {}
    monkeypatch.setattr(jobs, "publish_records", lambda frames, out: (seen.update(kept()), publish_records(frames, out)))
    refresh_dashboard_results(spark, sf0001)
    new = [parts for key, parts in seen.items() if key not in before]
    assert len(new) == 2 and all(cached == parts for cached, parts in new)


def test_conform_matches_names_ignoring_case(spark):
    from stormlens.schema import ADVICE_SCHEMA, ADVICE_SOURCE_NAMES
    from stormlens.sources import conform

    df = spark.createDataFrame([("1", "Alder", "40.5")], "`_UNIT_ID` string, `Where` string, `Latitude` string")
    got = conform(df, ADVICE_SCHEMA, ADVICE_SOURCE_NAMES).first()
    assert (got["unit_id"], got["place"], got["latitude"], got["longitude"]) == (1, "Alder", 40.5, None)


def test_rerun_replaces_current_dashboard_results(spark, sf0001):
    from stormlens.jobs import current_dashboard_results

    first = refresh_dashboard_results(spark, sf0001).collect()
    second = refresh_dashboard_results(spark, sf0001).collect()
    current = current_dashboard_results(spark).collect()
    def key(rows):
        return sorted((r["analysis"], json.dumps(json.loads(r["record"]), sort_keys=True)) for r in rows)

    assert key(first) == key(second) == key(current)


def test_csv_and_parquet_deliveries_load_alike_in_any_time_zone(spark, sf0001):
    from stormlens import jobs

    folder = scratch("delivery-")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for kind, load in (("damage", jobs.load_damage_reports), ("advice", jobs.load_advice_reports)):
            table = spark.read.parquet(f"{sf0001}/{kind}_reports.parquet")
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            plain = table.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") for c in ("posted_at", "judged_at")})
            write_csv(plain, f"{folder}/{kind}_reports.csv")
            spark.conf.set("spark.sql.session.timeZone", "America/New_York")
            from_csv, from_parquet = load(spark, folder), load(spark, sf0001)
            assert from_csv.schema == from_parquet.schema
            assert from_csv.exceptAll(from_parquet).count() == from_parquet.exceptAll(from_csv).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_times_and_unread_values(spark):
    import datetime as dt

    from stormlens.sources.reports import unread_values

    path = os.path.join(scratch("times-"), "damage.csv")
    times = ["10/29/2012 14:00:00", "10/29/2012 14:00", "2012-10-29 14:00:00", "2012-10-29T10:00:00-04:00", "2012-10-29T14:00:00Z", "soon", ""]
    with open(path, "w") as f:
        f.write("unit_id,posted_at\n" + "".join(f"{i},{t}\n" for i, t in enumerate(times)) + "x,\n")
    got = {r.unit_id: r.posted_at for r in read_reports(spark, path, "damage").collect()}
    at = dt.datetime(2012, 10, 29, 14)
    assert got == {**dict.fromkeys(range(5), at), 5: None, 6: None, None: None}
    lost = {r["column"]: r["count"] for r in unread_values(spark, path, "damage").collect()}
    assert {c: n for c, n in lost.items() if n} == {"unit_id": 1, "posted_at": 1}


def test_an_analysis_without_rows_gets_an_empty_folder(spark):
    out = scratch("published-") + "/v1"
    some = spark.createDataFrame([(1,)], "n int")
    publish_records({"some": some, "none": some.limit(0)}, out)
    assert os.path.isdir(f"{out}/analysis=none")
    assert [tuple(r) for r in read_published(spark, out).collect()] == [("some", '{"n":1}')]
