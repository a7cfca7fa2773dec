"""Fixed schemas of the feeds, histories, state and lookup tables."""

from pyspark.sql import types as T

S, D, TS, L, I = T.StringType(), T.DoubleType(), T.TimestampType(), T.LongType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw queue messages of either feed.
MESSAGE = _struct(("seq", L), ("arrived_at", TS), ("body", S))

# Location history: one row per tag report, key (epc_nbr, obsv_time).
LOCATION_HISTORY = _struct(
    ("epc_nbr", S), ("tag_id", S), ("job_id", S),
    ("from_zone", S), ("from_floor", S), ("to_zone", S), ("to_floor", S),
    ("from_fac", S), ("to_fac", S),
    ("from_x", D), ("from_y", D), ("to_x", D), ("to_y", D),
    ("obsv_time", TS))
LOCATION_COLUMNS = [f.name for f in LOCATION_HISTORY.fields]

# Parsed location message: the history columns plus arrival data and job name.
LOCATION_EVENT = _struct(("seq", L), ("arrived_at", TS), *[(f.name, f.dataType) for f in LOCATION_HISTORY.fields],
                         ("job_name", S))
LOCATION_EVENT_COLUMNS = [f.name for f in LOCATION_EVENT.fields]

# Crossing history: one row per doorway crossing, key (epc_nbr, observation_time).
CROSSING_HISTORY = _struct(
    ("epc_nbr", S), ("observation_time", TS), ("from_zone", S), ("to_zone", S),
    ("threshold", S), ("confidence", D), ("job_id", S), ("job_name", S))
CROSSING_COLUMNS = [f.name for f in CROSSING_HISTORY.fields]

CROSSING_EVENT = _struct(("seq", L), ("arrived_at", TS), *[(f.name, f.dataType) for f in CROSSING_HISTORY.fields],
                         ("threshold_id", L))
CROSSING_EVENT_COLUMNS = [f.name for f in CROSSING_EVENT.fields]

# Tag state: the master and its updates; ``source`` tells which feed set it.
TAG_STATE = _struct(
    ("epc_nbr", S), ("last_obsv_time", TS), ("tag_id", S), ("zone_name", S), ("floor", S),
    ("facility", S), ("x_coord", D), ("y_coord", D), ("last_updt_time", TS), ("source", S))
STATE_COLUMNS = [f.name for f in TAG_STATE.fields]

TAG_MASTER = _struct(
    ("epc_nbr", S), ("last_obsv_time", TS), ("tag_id", S), ("zone_name", S), ("floor", S),
    ("facility", S), ("x_coord", D), ("y_coord", D), ("last_updt_time", TS), ("upc_nbr", S))
MASTER_COLUMNS = [f.name for f in TAG_MASTER.fields]
MASTER_WITH_SOURCE = MASTER_COLUMNS + ["source"]

INVENTORY = _struct(("upc_nbr", S), ("floor", S), ("zone_name", S), ("facility", S),
                    ("qty", L), ("last_updt_time", TS))
INVENTORY_KEY = ["upc_nbr", "floor", "zone_name", "facility"]
INVENTORY_COLUMNS = [f.name for f in INVENTORY.fields]

SMOOTHED = _struct(
    ("epc_nbr", S),
    ("from_x_ma", D), ("from_y_ma", D), ("to_x_ma", D), ("to_y_ma", D),
    ("from_x_wma", D), ("from_y_wma", D), ("to_x_wma", D), ("to_y_wma", D),
    ("calc_time", TS))
SMOOTHED_COLUMNS = [f.name for f in SMOOTHED.fields]

ITEM = _struct(("upc_nbr", S), ("dept_nbr", I), ("retail_price", D), ("item_cost", D), ("item_nbr", L),
               ("avg_rate_of_sale", D), ("item_desc", S), ("mfg_name", S), ("shelf_qty", I), ("on_hand", I))
DEPT = _struct(("dept_nbr", I), ("dept_desc", S), ("zone_name", S), ("floor", S), ("facility", S))

# The product-prefix catalog file: two columns, no header.
CATALOG_FILE = _struct(("description", S), ("upc", S))
CATALOG = _struct(("upc", S), ("priority", L), ("description", S))

REJECT = _struct(("feed", S), ("seq", L), ("arrived_at", TS), ("body", S), ("reason", S))
