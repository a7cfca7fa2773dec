"""Event filters.  An empty setting means no filter; a null value never
matches a set filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _equal_filters(df: DataFrame, settings: dict[str, str | None]) -> DataFrame:
    for column, value in settings.items():
        if value:
            df = df.where(F.col(column) == F.lit(value))
    return df


def filter_location_events(df: DataFrame, job_id: str | None = None, from_zone: str | None = None,
                           to_zone: str | None = None, from_fac: str | None = None, to_fac: str | None = None,
                           epc_prefix: str | None = None, min_distance: float = 0.0,
                           transitions_only: bool = False) -> DataFrame:
    """Keep location events matching every set filter.

    Equalities are exact (case-sensitive, no trimming); ``epc_prefix`` keeps
    ids starting with it; ``min_distance`` > 0 keeps moves at least that long;
    ``transitions_only`` keeps changes of zone.
    """
    df = _equal_filters(df, {"job_id": job_id, "from_zone": from_zone, "to_zone": to_zone,
                             "from_fac": from_fac, "to_fac": to_fac})
    if epc_prefix:
        df = df.where(F.col("epc_nbr").startswith(epc_prefix))
    if min_distance and min_distance > 0:
        df = min_distance_moves(df, min_distance)
    if transitions_only:
        df = zone_transitions_only(df)
    return df


def move_distance(df_from_x="from_x", from_y="from_y", to_x="to_x", to_y="to_y"):
    return F.sqrt((F.col(to_x) - F.col(df_from_x)) ** 2 + (F.col(to_y) - F.col(from_y)) ** 2)


def min_distance_moves(df: DataFrame, distance: float) -> DataFrame:
    """Keep moves from the previous to the current position of at least
    ``distance`` metres; 0 disables the filter.  Rows with a null coordinate
    go."""
    if not distance:
        return df
    return df.where(move_distance() >= F.lit(float(distance)))


def zone_transitions_only(df: DataFrame) -> DataFrame:
    """Keep changes of zone: exact text, a null against a value is a change,
    two nulls are not."""
    return df.where(~F.col("from_zone").eqNullSafe(F.col("to_zone")))


def filter_crossings(df: DataFrame, threshold: str | None = None, job_id: str | None = None) -> DataFrame:
    """Keep crossings of a door and job, exact text."""
    return _equal_filters(df, {"threshold": threshold, "job_id": job_id})
