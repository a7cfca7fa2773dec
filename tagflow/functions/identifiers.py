"""SGTIN-96 tag ids and product barcodes as built-in column expressions.

An SGTIN-96 tag id is 96 bits, from the top: header 8 (always 48), filter 3,
partition 3, company and item together 44, serial 38.  The partition p
splits the 44 bits between company and item; the company has 12 - p decimal
digits and the item p + 1.  Ids come as 24 hex characters or as the URI
``[urn:epc:tag:sgtin-96:]filter.company.item.serial``.

Everything here stays inside the JVM: ``conv``, bit shifts and masks,
``regexp_extract`` and string padding, so decoding runs in generated code.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

SGTIN_HEADER = 48
URI_PREFIX = "urn:epc:tag:sgtin-96:"
SERIAL_LIMIT = 1 << 38

# Company bits for partitions 0..6; the item gets the rest of the 44 bits.
COMPANY_BITS = [40, 37, 34, 30, 27, 24, 20]
ITEM_BITS = [44 - b for b in COMPANY_BITS]

HEX_24 = r"^[0-9A-Fa-f]{24}\z"
URI_SHAPE = r"^(urn:epc:tag:sgtin-96:)?([^.]*)\.([^.]*)\.([^.]*)\.([^.]*)\z"

GTIN_LENGTHS = (8, 12, 13, 14)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def by_partition(p: Column, values: list[int]) -> Column:
    """Pick a per-partition constant; null outside 0..6."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), p.cast("int") + 1)


def shift_right(x: Column, n: Column) -> Column:
    return F.call_function("shiftright", x, n.cast("int"))


def shift_left(x: Column, n: Column) -> Column:
    return F.call_function("shiftleft", x, n.cast("int"))


def pad_at_least(s: Column, n) -> Column:
    """Left-pad with zeros to at least n characters; never truncates."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.lpad(s, F.greatest(F.length(s), n.cast("int")), "0")


def pad_exactly(s: Column, n) -> Column:
    """Left-pad with zeros to n characters; null when s is wider."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.when(F.length(s) <= n, F.lpad(s, n.cast("int"), "0"))


def check_digit(digits: Column) -> Column:
    """GS1 check digit: left-pad to 13, weights 3,1,3,... from the left over
    the first 13 digits, then (10 - sum mod 10) mod 10."""
    d = pad_at_least(digits, 13)
    total = None
    for i in range(13):
        term = F.substring(d, i + 1, 1).try_cast("int") * F.lit(3 if i % 2 == 0 else 1)
        total = term if total is None else total + term
    return ((F.lit(10) - total % 10) % 10).cast("string")


# ---------------------------------------------------------------- hex form

def hex_top60(h: Column) -> Column:
    """The first 15 hex characters (60 bits) as a long."""
    return F.conv(F.substring(h, 1, 15), 16, 10).cast("long")


def hex_fields(h) -> dict[str, Column]:
    """Fields of a 24-hex SGTIN-96; meaningful only where is_valid_hex holds."""
    h = _c(h)
    top = hex_top60(h)
    low36 = F.conv(F.substring(h, 16, 9), 16, 10).cast("long")
    header = shift_right(top, F.lit(52))
    filt = shift_right(top, F.lit(49)).bitwiseAND(F.lit(7))
    part = shift_right(top, F.lit(46)).bitwiseAND(F.lit(7))
    ci = shift_right(top, F.lit(2)).bitwiseAND(F.lit((1 << 44) - 1))
    item_bits = by_partition(part, ITEM_BITS)
    company = shift_right(ci, item_bits)
    item = ci.bitwiseAND(shift_left(F.lit(1).cast("long"), item_bits) - 1)
    serial = shift_left(top.bitwiseAND(F.lit(3)), F.lit(36)).bitwiseOR(low36)
    return {"header": header.cast("int"), "filter": filt.cast("int"), "partition": part.cast("int"),
            "company": company, "item": item, "serial": serial}


def is_hex_24(h) -> Column:
    return F.coalesce(_c(h).rlike(HEX_24), F.lit(False))


def is_valid_hex(h) -> Column:
    """24 hex characters in either case, header 48, partition 0-6."""
    h = _c(h)
    f = hex_fields(h)
    return F.when(is_hex_24(h), (f["header"] == SGTIN_HEADER) & (f["partition"] <= 6)).otherwise(F.lit(False))


# ---------------------------------------------------------------- URI form

def uri_parts(u) -> dict[str, Column]:
    u = _c(u)
    return {k: F.regexp_extract(u, URI_SHAPE, i) for k, i in
            (("filter", 2), ("company", 3), ("item", 4), ("serial", 5))}


def _digits(s: Column) -> Column:
    return s.rlike(r"^[0-9]+\z")


def uri_checks(u) -> dict[str, Column]:
    """The URI validity tests, in the order they are reported."""
    u = _c(u)
    p = uri_parts(u)
    shaped = F.coalesce(u.rlike(URI_SHAPE), F.lit(False))
    filter_ok = _digits(p["filter"]) & (p["filter"].try_cast("decimal(38,0)") <= 7)
    digits_ok = (p["company"].rlike(r"^[0-9]{6,12}\z") & _digits(p["item"]) & _digits(p["serial"])
                 & ((F.length(p["company"]) + F.length(p["item"])) == 13))
    serial_ok = F.coalesce(p["serial"].try_cast("decimal(38,0)") < F.lit(SERIAL_LIMIT), F.lit(False))
    return {"shaped": shaped, "filter_ok": F.coalesce(filter_ok, F.lit(False)),
            "digits_ok": F.coalesce(digits_ok, F.lit(False)), "serial_ok": serial_ok}


def is_valid_uri(u) -> Column:
    c = uri_checks(u)
    return c["shaped"] & c["filter_ok"] & c["digits_ok"] & c["serial_ok"]


def uri_fields(u) -> dict[str, Column]:
    p = uri_parts(u)
    return {"filter": p["filter"].try_cast("int"),
            "partition": (F.length(p["item"]) - 1).cast("int"),
            "company": p["company"].try_cast("long"),
            "item": p["item"].try_cast("long"),
            "serial": p["serial"].try_cast("long")}


# ---------------------------------------------------------------- status

def tag_status(c) -> tuple[Column, Column]:
    """(status, reason) of a tag id, untrimmed: 'hex', 'uri' or 'invalid'.

    Invalid ids get the first failing reason of: null, empty, not_hex,
    bad_header, bad_partition, bad_filter, bad_digits, serial_range, bad_form.
    """
    c = _c(c)
    f = hex_fields(c)
    u = uri_checks(c)
    valid_hex = is_valid_hex(c)
    valid_uri = is_valid_uri(c)
    status = (F.when(valid_hex, "hex").when(valid_uri, "uri").otherwise("invalid"))
    is24 = F.length(c) == 24
    reason = (F.when(valid_hex | valid_uri, "")
              .when(c.isNull(), "null")
              .when(c == "", "empty")
              .when(is24 & ~is_hex_24(c), "not_hex")
              .when(is24 & (f["header"] != SGTIN_HEADER), "bad_header")
              .when(is24 & (f["partition"] == 7), "bad_partition")
              .when(u["shaped"] & ~u["filter_ok"], "bad_filter")
              .when(u["shaped"] & ~u["digits_ok"], "bad_digits")
              .when(u["shaped"] & ~u["serial_ok"], "serial_range")
              .otherwise("bad_form"))
    return status, reason


def decoded_fields(c) -> dict[str, Column]:
    """filter, partition, company, item, serial of a valid hex or URI id."""
    c = _c(c)
    h, u = hex_fields(c), uri_fields(c)
    valid_hex = is_valid_hex(c)
    return {k: F.when(valid_hex, h[k]).otherwise(u[k]) for k in ("filter", "partition", "company", "item", "serial")}


# ---------------------------------------------------------------- outputs

def company_text(company: Column, p: Column) -> Column:
    return pad_at_least(company.cast("string"), F.lit(12) - p)


def item_text(item: Column, p: Column) -> Column:
    return pad_at_least(item.cast("string"), p + 1)


def tag_uri(filt: Column, company: Column, item: Column, serial: Column, p: Column) -> Column:
    """Canonical URI body filter.company.item.serial (company, item padded)."""
    return F.concat_ws(".", filt.cast("string"), company_text(company, p), item_text(item, p), serial.cast("string"))


def inventory_upc(company: Column, item: Column, p: Column) -> Column:
    """Product code used as the inventory key: company padded to at least
    11 - p digits, then (if p > 0) item padded to at least p digits, then the
    check digit.  Not the standard GTIN when the item has an indicator digit."""
    body = F.concat(pad_at_least(company.cast("string"), F.lit(11) - p),
                    F.when(p > 0, pad_at_least(item.cast("string"), p)).otherwise(F.lit("")))
    return F.concat(body, check_digit(body))


def gtin14(company: Column, item: Column, p: Column) -> Column:
    """Standard GTIN-14: indicator (item's first digit), company, the other
    item digits, check digit.  Null when a field is wider than its digits."""
    ct = pad_exactly(company.cast("string"), F.lit(12) - p)
    it = pad_exactly(item.cast("string"), p + 1)
    body = F.concat(F.substring(it, 1, 1), ct, F.substring(it, 2, 7))
    return F.when(ct.isNotNull() & it.isNotNull(), F.concat(body, check_digit(body)))


def hex_upc(h) -> Column:
    """Inventory product code of a valid 24-hex id."""
    f = hex_fields(h)
    return inventory_upc(f["company"], f["item"], f["partition"])


def encode_hex(filt: Column, p: Column, company: Column, item: Column, serial: Column) -> Column:
    """24 upper-case hex characters of an SGTIN-96."""
    item_bits = by_partition(p, ITEM_BITS)
    top58 = (shift_left(F.lit(SGTIN_HEADER).cast("long"), F.lit(50))
             .bitwiseOR(shift_left(filt.cast("long"), F.lit(47)))
             .bitwiseOR(shift_left(p.cast("long"), F.lit(44)))
             .bitwiseOR(shift_left(company.cast("long"), item_bits))
             .bitwiseOR(item.cast("long")))
    hi = shift_left(top58, F.lit(2)).bitwiseOR(shift_right(serial, F.lit(36)))
    lo = serial.bitwiseAND(F.lit((1 << 36) - 1))
    return F.concat(F.lpad(F.hex(hi), 15, "0"), F.lpad(F.hex(lo), 9, "0"))


# ---------------------------------------------------------------- barcodes

def barcode_status(code) -> Column:
    """'valid', 'bad_chars', 'bad_length' or 'bad_check' for a barcode, untrimmed."""
    code = _c(code)
    n = F.length(code)
    digits_only = code.rlike(r"^[0-9]*\z")
    body = F.substring(code, 1, n - 1)
    last = F.substring(code, n, 1)
    return (F.when(~digits_only, "bad_chars")
            .when(~n.isin(*GTIN_LENGTHS), "bad_length")
            .when(last == check_digit(body), "valid")
            .otherwise("bad_check"))


# ---------------------------------------------------------------- staged forms
# The expressions above nest deeply: a product code repeats its body once per
# check-digit term.  For whole tables the steps below add one column per
# stage instead, so every stage is computed once and generated code stays
# small.

def _tmp(prefix: str, name: str) -> str:
    return f"_{prefix}_{name}"


def with_check_digit(df, src: str, out: str, prefix: str = "cd"):
    """Add ``out`` = check digit of the digit text in column ``src``."""
    p13 = _tmp(prefix, "p13")
    d = df.withColumn(p13, pad_at_least(F.col(src), 13))
    total = None
    for i in range(13):
        term = F.substring(F.col(p13), i + 1, 1).try_cast("int") * F.lit(3 if i % 2 == 0 else 1)
        total = term if total is None else total + term
    return d.withColumn(out, ((F.lit(10) - total % 10) % 10).cast("string")).drop(p13)


def with_sgtin_fields(df, id_col: str, prefix: str = "sg", uri: bool = True):
    """Add ``_<prefix>_valid_hex``, ``_valid_uri`` (when ``uri``) and the
    decoded filter, partition, company, item and serial of valid ids."""
    c = F.col(id_col)
    t = partial(_tmp, prefix)
    d = (df.withColumn(t("hex24"), is_hex_24(c))
         .withColumns({t("top"): F.when(F.col(t("hex24")), hex_top60(c)),
                       t("low"): F.when(F.col(t("hex24")), F.conv(F.substring(c, 16, 9), 16, 10).cast("long"))}))
    top, low = F.col(t("top")), F.col(t("low"))
    hp = shift_right(top, F.lit(46)).bitwiseAND(F.lit(7))
    d = d.withColumn(t("valid_hex"), F.coalesce(F.col(t("hex24")) & (shift_right(top, F.lit(52)) == SGTIN_HEADER)
                                               & (hp <= 6), F.lit(False)))
    vh = F.col(t("valid_hex"))
    ci = shift_right(top, F.lit(2)).bitwiseAND(F.lit((1 << 44) - 1))
    ib = by_partition(hp, ITEM_BITS)
    hex_vals = {"filter": shift_right(top, F.lit(49)).bitwiseAND(F.lit(7)).cast("int"), "partition": hp.cast("int"),
                "company": shift_right(ci, ib), "item": ci.bitwiseAND(shift_left(F.lit(1).cast("long"), ib) - 1),
                "serial": shift_left(top.bitwiseAND(F.lit(3)), F.lit(36)).bitwiseOR(low)}
    fields = ("filter", "partition", "company", "item", "serial")
    if uri:
        d = d.withColumn(t("valid_uri"), ~vh & is_valid_uri(c))
        u = uri_fields(c)
        vu = F.col(t("valid_uri"))
        d = d.withColumns({t(k): F.when(vh, hex_vals[k]).when(vu, u[k]) for k in fields})
    else:
        d = d.withColumns({t(k): F.when(vh, hex_vals[k]) for k in fields})
    return d.drop(t("hex24"), t("top"), t("low"))


def with_inventory_upc(df, prefix: str, out: str):
    """Add the inventory product code from staged fields of ``prefix``."""
    t = partial(_tmp, prefix)
    p = F.col(t("partition"))
    body = F.concat(pad_at_least(F.col(t("company")).cast("string"), F.lit(11) - p),
                    F.when(p > 0, pad_at_least(F.col(t("item")).cast("string"), p)).otherwise(F.lit("")))
    d = with_check_digit(df.withColumn(t("upc_body"), F.when(F.col(t("company")).isNotNull(), body)), t("upc_body"),
                         t("upc_cd"), prefix + "u")
    return d.withColumn(out, F.concat(F.col(t("upc_body")), F.col(t("upc_cd")))).drop(t("upc_body"), t("upc_cd"))


def with_gtin14(df, prefix: str, out: str):
    t = partial(_tmp, prefix)
    p = F.col(t("partition"))
    ct = pad_exactly(F.col(t("company")).cast("string"), F.lit(12) - p)
    it = pad_exactly(F.col(t("item")).cast("string"), p + 1)
    body = F.when(ct.isNotNull() & it.isNotNull(), F.concat(F.substring(it, 1, 1), ct, F.substring(it, 2, 7)))
    d = with_check_digit(df.withColumn(t("g_body"), body), t("g_body"), t("g_cd"), prefix + "g")
    return d.withColumn(out, F.concat(F.col(t("g_body")), F.col(t("g_cd")))).drop(t("g_body"), t("g_cd"))
