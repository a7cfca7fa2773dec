import pytest
from pyspark.sql import functions as F


# Hand-worked ids: hex, URI body, inventory upc, gtin14.
VECTORS = [
    ("30340789000C0E42DFDC1C35", "1.0123456.012345.12345678901", "123456123458", "00123456123458"),
    ("3034F4E4E40C0E4000000001", "1.4012345.012345.1", "4012345123456", "04012345123456"),
    ("3074257BF7194E4000001A85", "3.0614141.812345.6789", "6141418123456", "80614141123458"),
    ("302039324330843FFFFFFFFF", "1.061414100001.0.274877906943", "614141000012", "00614141000012"),
    ("30203932433085C000000000", "1.061414100001.7.0", "614141000012", "70614141000011"),
    ("30383BF9806DB64000000005", "1.061414.0112345.5", "614141123452", "00614141123452"),
    ("3037FFFFFFFFFFC000000000", "1.16777215.1048575.0", "1677721510485754", None),
]


def test_barcode_vectors(spark):
    cases = [("96385074", "valid"), ("036000291452", "valid"), ("4012345123456", "valid"), ("80614141123458", "valid"),
             ("036000291453", "bad_check"), ("12345", "bad_length"), ("03600029145X", "bad_chars")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "upc_nbr string")
    from tagflow.functions.identifiers import barcode_status
    got = [r.s for r in df.select(barcode_status(F.col("upc_nbr")).alias("s")).collect()]
    assert got == [s for _, s in cases]
