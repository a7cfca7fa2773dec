"""Both feeds live off a message queue: raw records in, typed events and rejects out.

A record has ``topic``, ``offset``, ``timestamp`` and ``value`` (bytes), as
Spark's Kafka source gives them.  A folder of text files with one message per
line can stand in for a queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagflow.plans import settings
from tagflow.sources import messages as msg

TOPICS = ("location", "crossing")


def text_records(spark: SparkSession, path: str, topic: str, streaming: bool = True) -> DataFrame:
    """Lines of the text files in a folder, and of those that arrive there later, as records of one topic.

    A line's time is its file's; lines have no offset."""
    reader = spark.readStream if streaming else spark.read
    lines = reader.format("text").load(path)
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("long").alias("offset"),
                        F.col("_metadata.file_modification_time").alias("timestamp"), F.col("value").cast("binary").alias("value"))


def as_messages(records: DataFrame) -> DataFrame:
    """Records as raw messages: seq is the offset, arrived_at the record's time.

    Bytes that are not UTF-8 become replacement characters."""
    body = F.make_valid_utf8(F.col("value").cast("string"))
    return records.select("topic", F.col("offset").alias("seq"), F.col("timestamp").alias("arrived_at"), body.alias("body"))


def typed_records(records: DataFrame, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """One row per record of these topics: what both feeds have in common, or the reason for its rejection.

    Both feeds use the same names for tag, time, zones and job, so each record
    is parsed once, whatever its topic.  A rejected record keeps its raw text
    in ``body``; an accepted one has none."""
    told = as_messages(records.where(F.col("topic").isin(*topics)))
    parsed = msg.parse_common(told)
    ok = F.col("_reason").isNull()
    fields = ("epc_nbr", "event_time", "from_zone", "to_zone", "job_id", "job_name")
    return parsed.select(F.col("topic").alias("feed"), "seq", "arrived_at", *(F.when(ok, F.col(c)).alias(c) for c in fields),
                         F.col("_reason").alias("reason"), F.when(~ok, F.col("body")).alias("body"))


def start_queue_ingest(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each record of a stream once, typed or rejected, to the Parquet folder ``out``.

    The folder's own log and the checkpoint see to it that a restart neither
    loses nor repeats a record.  A batch is cut every 25 s unless ``trigger``
    says otherwise."""
    w = typed_records(records).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": f"{settings.FLUSH_SECONDS} seconds"})).start()
