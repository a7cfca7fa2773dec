"""Product codes for tags: SGTIN-96 decoding or the product-prefix catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions import identifiers as ids
from tagflow.operators.lookup import small_side

# Prefix lengths a catalog code may have; other lengths never match.
PREFIX_LENGTHS = (4, 7, 9, 11)
FALLBACK_LENGTH = 11


def catalog_from_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct prefix code: priority = its earliest line number,
    description from that line.  Input columns: line_no, description, upc."""
    best = (lines.where(F.col("upc").isNotNull())
            .groupBy("upc")
            .agg(F.min(F.struct(F.col("line_no").cast("long").alias("p"), "description")).alias("_b")))
    return best.select("upc", F.col("_b.p").alias("priority"), F.col("_b.description").alias("description"))


def match_catalog(df: DataFrame, catalog: DataFrame, id_col: str = "epc_nbr",
                  code_col: str = "code", line_col: str = "matched_line") -> DataFrame:
    """Add the catalog product code of each id.

    Candidates are catalog codes equal to the id's first 4, 7, 9 or 11
    characters; the one with the smallest priority (earliest line) wins, so
    file order beats prefix length.  Without a candidate the code is the id's
    first 11 characters and the matched line is null.  One size-checked
    broadcast equi-join per prefix length: no shuffle of ``df``.
    """
    # One lookup side for all four joins: an n-character prefix can only
    # equal an n-character code, so the side needs no per-length filter, and
    # Spark builds and broadcasts it once (the later joins reuse it).
    side = small_side(catalog.select(F.col("upc").alias("_cat_upc"),
                                     F.struct(F.col("priority").alias("p"), F.col("upc").alias("u")).alias("_cat_m")))
    out = df
    picks = []
    for n in PREFIX_LENGTHS:
        s = side.alias(f"_c{n}")
        out = out.join(s, (F.length(F.col(id_col)) >= n) & (F.substring(F.col(id_col), 1, n) == F.col(f"_c{n}._cat_upc")), "left")
        out = out.select(*[F.col(c) for c in df.columns], *picks, F.col(f"_c{n}._cat_m").alias(f"_m{n}"))
        picks.append(F.col(f"_m{n}"))
    best = F.least(*picks)
    out = out.withColumn("_best", best)
    out = out.withColumn(code_col, F.coalesce(F.col("_best.u"), F.substring(F.col(id_col), 1, FALLBACK_LENGTH)))
    out = out.withColumn(line_col, F.col("_best.p"))
    return out.drop("_best", *[f"_m{n}" for n in PREFIX_LENGTHS])


def resolve_products(df: DataFrame, catalog: DataFrame, id_col: str = "epc_nbr", mode: str = "auto",
                     upc_col: str = "upc_nbr", method_col: str | None = "method") -> DataFrame:
    """Give each row a product code.

    ``auto``: the decoded UPC for valid SGTIN-96 hex ids, otherwise the
    catalog match.  ``sgtin_only``: decoded ids only; other rows are dropped.
    ``catalog_only``: always the catalog match.
    """
    if mode not in ("auto", "catalog_only", "sgtin_only"):
        raise ValueError(f"unknown product mode {mode!r}")
    d = ids.with_sgtin_fields(df, id_col, "rp", uri=False)
    valid = F.col("_rp_valid_hex")
    if mode == "sgtin_only":
        out = ids.with_inventory_upc(d.where(valid), "rp", upc_col)
    else:
        d = ids.with_inventory_upc(d, "rp", "_rp_upc")
        matched = match_catalog(d, catalog, id_col, code_col="_code", line_col="_line")
        use_hex = valid if mode == "auto" else F.lit(False)
        out = matched.withColumn(upc_col, F.when(use_hex, F.col("_rp_upc")).otherwise(F.col("_code")))
    if method_col:
        out = out.withColumn(method_col, F.when(valid if mode != "catalog_only" else F.lit(False), "sgtin")
                             .otherwise("catalog"))
    return out.drop(*[c for c in out.columns if c.startswith("_rp_")], "_code", "_line")
