import pytest

JOBS = ["parse_location_messages", "parse_crossing_messages", "split_rejects", "batch_audit",
        "filter_location_events", "report_latency_by_job", "duplicate_message_rate"]


def test_feed_readers_from_json_lines(spark, tmp_path):
    from tagflow.sources import messages as msg
    # Made-up message bodies: one good report and crossing, one line that is not JSON, one without a tag.
    lines = ['{"epc":"E1","toZone":"Z1","toX":1.5,"observationTime":"2026-03-02T10:00:00Z"}',
             'not json', '{"toZone":"Z2","observationTime":"2026-03-02T10:00:01Z"}']
    path = tmp_path / "feed.txt"
    path.write_text("\n".join(lines) + "\n")
    loc = msg.read_location_events(spark, str(path), fmt="text").collect()
    assert [(r["epc_nbr"], r["to_zone"], r["to_x"], r["to_y"]) for r in loc] == [("E1", "Z1", 1.5, 0.0)]
    cro = ['{"epc":"E1","threshold":"D1","toZone":"OUT","observationTime":"2026-03-02T10:00:00Z"}']
    cpath = tmp_path / "crossings.txt"
    cpath.write_text("\n".join(cro) + "\n")
    rows = msg.read_crossings(spark, str(cpath), fmt="text").collect()
    assert [(r["epc_nbr"], r["threshold"], r["confidence"]) for r in rows] == [("E1", "D1", 0.0)]
