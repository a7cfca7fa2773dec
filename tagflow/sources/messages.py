"""Raw feed messages: read them, parse the JSON, and set bad ones aside.

Both feeds carry one JSON object per message.  Keys match exactly; unknown
keys are ignored.  Numbers may arrive as JSON numbers or as text, and a
missing, null or unusable number becomes 0.  Times are ISO-8601; an offset is
converted to UTC and text without one is taken as UTC.

A message is accepted when its body is a JSON object with a non-empty string
``epc`` and a parseable ``observationTime``; otherwise it is rejected with
the first failing reason: ``malformed``, ``no_epc`` or ``no_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import schemas
from tagflow.functions.times import parse_iso_time
from tagflow.operators.lookup import spread

# A decimal number written as text, as the feeds send some coordinates.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

LOCATION_TEXT_FIELDS = [("epc_nbr", "epc"), ("tag_id", "tagId"), ("job_id", "jobId"),
                        ("from_zone", "fromZone"), ("from_floor", "fromFloor"),
                        ("to_zone", "toZone"), ("to_floor", "toFloor"),
                        ("from_fac", "fromFacility"), ("to_fac", "toFacility")]
LOCATION_NUMBER_FIELDS = [("from_x", "fromX"), ("from_y", "fromY"), ("to_x", "toX"), ("to_y", "toY")]

CROSSING_TEXT_FIELDS = [("epc_nbr", "epc"), ("from_zone", "fromZone"), ("to_zone", "toZone"),
                        ("threshold", "threshold"), ("job_id", "jobId"), ("job_name", "jobName")]


def _get(v: Column, key: str, typ: str = "string") -> Column:
    return F.call_function("try_variant_get", v, F.lit(f"$.{key}"), F.lit(typ))


def _number(v: Column, key: str, typ: str = "double", null_as_zero: bool = True) -> Column:
    text = _get(v, key)
    value = F.when(text.rlike(NUMBER_TEXT), text.try_cast(typ))
    return F.coalesce(value, F.lit(0).cast(typ)) if null_as_zero else value


def _reason(v: Column, body: Column) -> tuple[Column, Column]:
    """(reject reason or null, parsed observation time) of a message."""
    is_object = v.isNotNull() & body.rlike(r"^\s*\{")
    epc_type = F.call_function("schema_of_variant", F.call_function("variant_get", v, F.lit("$.epc")))
    epc = _get(v, "epc")
    has_epc = F.coalesce((epc_type == "STRING") & (epc != ""), F.lit(False))
    time = parse_iso_time(_get(v, "observationTime"))
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), "malformed")
              .when(~has_epc, "no_epc")
              .when(time.isNull(), "no_time"))
    return reason, time


def _parsed(msgs: DataFrame, fields) -> DataFrame:
    """Parse each body once and derive every output field and the reject
    reason in one projection.

    The row is passed through ``inline`` (a generator), which keeps Spark
    from pushing the accept/reject filter beneath the projection and so
    from parsing the JSON again inside the filter."""
    # An object that repeats a key is still an object; its last value counts.
    msgs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    d = spread(msgs).withColumn("_v", F.call_function("try_parse_json", F.col("body")))
    v = F.col("_v")
    reason, time = _reason(v, F.col("body"))
    out = [F.col(c) for c in msgs.columns] + [e.alias(n) for n, e in fields(v, time)] + [reason.alias("_reason")]
    return d.select(F.inline(F.array(F.struct(*out))))


def _location_fields(zero_missing: bool):
    def fields(v: Column, time: Column):
        cols = [(name, _get(v, key)) for name, key in LOCATION_TEXT_FIELDS]
        cols += [(name, _number(v, key, null_as_zero=zero_missing)) for name, key in LOCATION_NUMBER_FIELDS]
        return cols + [("obsv_time", time), ("job_name", _get(v, "jobName"))]
    return fields


def _crossing_fields(v: Column, time: Column):
    cols = [(name, _get(v, key)) for name, key in CROSSING_TEXT_FIELDS]
    return cols + [("observation_time", time), ("confidence", _number(v, "confidence")),
                   ("threshold_id", _threshold_id(v))]


def parse_location_messages(msgs: DataFrame, zero_missing: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Accepted location messages as typed events (``schemas.LOCATION_EVENT``).

    ``zero_missing=False`` keeps missing coordinates as null instead of 0;
    ``keep`` names raw columns (such as ``body``) to carry along.
    """
    d = _parsed(msgs, _location_fields(zero_missing)).where(F.col("_reason").isNull())
    return d.select(*schemas.LOCATION_EVENT_COLUMNS, *(keep or []))


def parse_crossing_messages(msgs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted crossing messages as typed events (``schemas.CROSSING_EVENT``);
    missing confidence and threshold id become 0."""
    d = _parsed(msgs, _crossing_fields).where(F.col("_reason").isNull())
    return d.select(*schemas.CROSSING_EVENT_COLUMNS, *(keep or []))


def _threshold_id(v: Column) -> Column:
    """An integer id from a JSON number or numeric text; anything else is 0."""
    text = _get(v, "thresholdId")
    as_dec = F.when(text.rlike(NUMBER_TEXT), text.try_cast("decimal(38,9)"))
    return F.coalesce(as_dec.try_cast("long"), F.lit(0).cast("long"))


def parse_with_reasons(msgs: DataFrame, feed: str) -> DataFrame:
    """Every message with its raw columns, the parsed event fields, and
    ``_reason`` (null when accepted): one parse for all of a feed's sinks."""
    return _parsed(msgs, _location_fields(True) if feed == "location" else _crossing_fields)


def parse_common(msgs: DataFrame) -> DataFrame:
    """Every message of either feed with its raw columns, the fields that both
    feeds have (the time as ``event_time``), and ``_reason``."""
    shared = [("epc_nbr", "epc"), ("from_zone", "fromZone"), ("to_zone", "toZone"), ("job_id", "jobId"), ("job_name", "jobName")]
    return _parsed(msgs, lambda v, time: [*((name, _get(v, key)) for name, key in shared), ("event_time", time)])


def accepted_events(parsed: DataFrame, feed: str) -> DataFrame:
    cols = schemas.LOCATION_EVENT_COLUMNS if feed == "location" else schemas.CROSSING_EVENT_COLUMNS
    return parsed.where(F.col("_reason").isNull()).select(*cols)


def rejected_messages(parsed: DataFrame, feed: str) -> DataFrame:
    return parsed.where(F.col("_reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "seq", "arrived_at", "body", F.col("_reason").alias("reason"))


def _checked(msgs: DataFrame) -> DataFrame:
    return _parsed(msgs, lambda v, time: [])


def rejects(msgs: DataFrame, feed: str) -> DataFrame:
    """Messages a feed's parser does not accept, with the raw text and reason."""
    d = _checked(msgs).where(F.col("_reason").isNotNull())
    return d.select(F.lit(feed).alias("feed"), "seq", "arrived_at", "body", F.col("_reason").alias("reason"))


def split_rejects(msgs: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(accepted events, rejected messages) of one feed."""
    parse = parse_location_messages if feed == "location" else parse_crossing_messages
    return parse(msgs), rejects(msgs, feed)


def accepted_flag(msgs: DataFrame) -> DataFrame:
    """Messages with a boolean ``accepted`` column, without extracting fields."""
    return _checked(msgs).select(*msgs.columns, F.col("_reason").isNull().alias("accepted"))


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw messages (seq, arrived_at, body), as a batch or a stream.

    ``fmt="text"`` reads one JSON body per line, without arrival time.  In a
    batch the line's position is its ``seq``; a stream has no positions, so
    ``seq`` is null there.  See ``sources/queue`` for records of a queue.
    """
    if fmt == "text":
        r = spark.readStream if streaming else spark.read
        if streaming and max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        seq = F.lit(None).cast("long") if streaming else F.monotonically_increasing_id()
        return r.format("text").load(path).select(seq.alias("seq"), F.lit(None).cast("timestamp").alias("arrived_at"), F.col("value").alias("body"))
    if streaming:
        r = spark.readStream.schema(schemas.MESSAGE)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.format(fmt).load(path)
    return spark.read.schema(schemas.MESSAGE).format(fmt).load(path)


def read_location_events(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The location feed read from ``path`` (a batch or a stream) as accepted, typed events."""
    return parse_location_messages(read_messages(spark, path, fmt, streaming, max_files_per_trigger))


def read_crossings(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The crossing feed read from ``path`` (a batch or a stream) as accepted, typed events."""
    return parse_crossing_messages(read_messages(spark, path, fmt, streaming, max_files_per_trigger))
