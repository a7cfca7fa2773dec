"""Raw queue records, live and across restarts.  The records are made up for these tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tagflow.plans import message_jobs
from tagflow.session import table_path
from tagflow.sources import messages as msg
from tagflow.sources import queue

NOW = dt.datetime(2026, 3, 2, 9)
SCHEMA = "topic string, offset long, timestamp timestamp, value binary, key string"
GOOD = '{"epc": "T1", "observationTime": "2026-03-02T08:00:00Z", "toZone": "Café", "jobName": "J", "extra": 1}'.encode()


def _rows(df):
    return {(r.feed, r.seq): (r.epc_nbr, r.event_time, r.to_zone, r.reason, r.body) for r in df.collect()}


def test_records_become_events_or_rejects(spark):
    broken = GOOD.replace("é".encode(), b"\xff")
    rows = [("location", 1, NOW, GOOD), ("crossing", 1, NOW, GOOD), ("location", 2, NOW, b"\xff\xfe"), ("location", 3, NOW, None),
            ("crossing", 4, NOW, b'{"epc": "T1"}'), ("location", 5, NOW, b'{"epc": ""}'), ("location", 6, NOW, broken), ("other", 7, NOW, GOOD)]
    got = _rows(queue.typed_records(spark.createDataFrame([(*r, None) for r in rows], SCHEMA)))
    eight = dt.datetime(2026, 3, 2, 8)
    assert got == {
        ("location", 1): ("T1", eight, "Café", None, None), ("crossing", 1): ("T1", eight, "Café", None, None),
        ("location", 2): (None, None, None, "malformed", "��"), ("location", 3): (None, None, None, "malformed", None),
        ("crossing", 4): (None, None, None, "no_time", '{"epc": "T1"}'), ("location", 5): (None, None, None, "no_epc", '{"epc": ""}'),
        ("location", 6): ("T1", eight, "Caf�", None, None)}


@pytest.mark.parametrize("feed,time", [("location", "obsv_time"), ("crossing", "observation_time")])
def test_events_equal_those_of_the_feed_s_own_parser(spark, sf0001, feed, time):
    rows = spark.read.parquet(table_path(sf0001, f"{feed}_msgs"))
    records = rows.select(F.lit(feed).alias("topic"), F.col("seq").alias("offset"), F.col("arrived_at").alias("timestamp"), F.encode("body", "UTF-8").alias("value"))
    typed = queue.typed_records(records)
    columns = ["seq", "arrived_at", "epc_nbr", F.col("event_time").alias(time), "from_zone", "to_zone", "job_id", "job_name"]
    events = getattr(message_jobs, f"parse_{feed}_messages")(spark, sf0001).select(*[c if isinstance(c, str) else time for c in columns])
    accepted = typed.where("reason is null").select(columns)
    assert accepted.exceptAll(events).count() == 0 and accepted.count() == events.count() > 0
    assert typed.count() == rows.count()


def test_text_folder_is_a_live_source_and_a_restart_repeats_nothing(spark, tmp_path):
    folder, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    os.mkdir(folder)
    for part in range(2):
        lines = [GOOD.decode().replace("T1", f"T{part}{i}") for i in range(3)] + ["ping"]
        with open(f"{folder}/{part}.txt", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        stream = queue.text_records(spark, folder, "location")
        assert stream.isStreaming
        queue.start_queue_ingest(stream, out, checkpoint, {"availableNow": True}).awaitTermination()
    got = spark.read.parquet(out)
    assert sorted(r.epc_nbr or r.reason for r in got.collect()) == ["T00", "T01", "T02", "T10", "T11", "T12", "malformed", "malformed"]
    assert got.where("arrived_at is null").count() == 0
    assert msg.read_location_events(spark, folder, "text", streaming=True).isStreaming
    assert msg.read_location_events(spark, folder, "text").count() == 6
