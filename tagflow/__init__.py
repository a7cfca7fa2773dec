"""tagflow: RFID item tracking and inventory on Spark.

Batch and streaming jobs over tag location events and doorway crossings:
parse raw feeds, keep each tag's last known place, resolve tags to products,
count stock per product and place, smooth noisy coordinates, apply retention,
and archive or export the results.  Every operator is a DataFrame -> DataFrame
function built from Spark's own operators.
"""

__all__ = ["session", "schemas"]
