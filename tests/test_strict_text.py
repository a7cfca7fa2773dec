"""A trailing line break, a repeated key and a large number in otherwise good text."""

from pyspark.sql import functions as F

from tagflow.functions import identifiers as ident
from tagflow.functions.times import parse_iso_time
from tagflow.sources import messages as msg


def _parse(spark, bodies, parse):
    df = spark.createDataFrame(list(enumerate(bodies)), "seq long, body string").withColumn("arrived_at", F.lit(None).cast("timestamp"))
    return parse(df)


def test_trailing_line_break_is_no_part_of_a_value(spark):
    good = {"hex": "30340789000C0E42DFDC1C35", "uri": "0614141.112345.400", "time": "2026-03-02T10:00:00Z", "number": "31.7"}
    for end, want in (("", True), ("\n", False)):
        row = spark.createDataFrame([{k: v + end for k, v in good.items()}]).select(
            F.col("hex").rlike(ident.HEX_24), F.col("number").rlike(msg.NUMBER_TEXT),
            parse_iso_time(F.col("time")).isNotNull()).first()
        assert list(row) == [want] * 3


def test_object_with_repeated_key_is_accepted(spark):
    # Made-up message that names its zone twice.
    body = '{"epc":"E1","toZone":"A","toZone":"B","observationTime":"2026-03-02T10:00:00Z"}'
    assert [r.to_zone for r in _parse(spark, [body], msg.parse_location_messages).collect()] == ["B"]


def test_large_threshold_id_is_exact(spark):
    body = '{"epc":"E1","thresholdId":9007199254740993,"observationTime":"2026-03-02T10:00:00Z"}'
    assert [r.threshold_id for r in _parse(spark, [body], msg.parse_crossing_messages).collect()] == [9007199254740993]
