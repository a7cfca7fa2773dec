"""Jobs over the raw feeds: parsing, rejects, filters and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import audit
from tagflow.operators import filters as flt
from tagflow.plans import settings
from tagflow.sources import messages as msg
from tagflow.sources.tables import Tables


def parse_location_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted location messages as typed events."""
    return msg.parse_location_messages(Tables(spark, root).location_msgs)


def parse_crossing_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted crossing messages as typed events."""
    return msg.parse_crossing_messages(Tables(spark, root).crossing_msgs)


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages of both feeds, with raw text and reason."""
    t = Tables(spark, root)
    return msg.rejects(t.location_msgs, "location").unionByName(msg.rejects(t.crossing_msgs, "crossing"))


def batch_audit(spark: SparkSession, root: str, period_s: int = settings.FLUSH_SECONDS,
                origin: str = settings.BATCH_ORIGIN) -> DataFrame:
    """Received, accepted and rejected messages per arrival batch and feed."""
    t = Tables(spark, root)
    return (audit.batch_audit(msg.accepted_flag(t.location_msgs), "location", period_s, origin)
            .unionByName(audit.batch_audit(msg.accepted_flag(t.crossing_msgs), "crossing", period_s, origin)))


def filter_location_events(spark: SparkSession, root: str, to_fac: str = "STORE-0117", epc_prefix: str = "3034",
                           **settings_) -> DataFrame:
    """Accepted location events matching the location filter settings."""
    events = msg.parse_location_messages(Tables(spark, root).location_msgs)
    return flt.filter_location_events(events, to_fac=to_fac, epc_prefix=epc_prefix, **settings_)


def report_latency_by_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact delivery delay of location messages per reading job."""
    return audit.latency_by_job(msg.parse_location_messages(Tables(spark, root).location_msgs))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery-delay percentiles per reading job."""
    return audit.latency_percentiles(msg.parse_location_messages(Tables(spark, root).location_msgs))


def duplicate_message_rate(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered bodies and repeated events per feed and arrival hour."""
    t = Tables(spark, root)
    loc = msg.parse_location_messages(t.location_msgs, keep=["body"])
    cro = msg.parse_crossing_messages(t.crossing_msgs, keep=["body"])
    return (audit.duplicate_rates(loc, "location", "obsv_time")
            .unionByName(audit.duplicate_rates(cro, "crossing", "observation_time")))
