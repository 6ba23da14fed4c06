"""Typed ingest of the invoice export, with a quarantine for lines that fail to type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVOICE_DATE_PATTERN = "MM/dd/yy hh:mm a"  # 12-hour clock with AM/PM, two-digit year


def type_invoice_lines(raw: DataFrame) -> DataFrame:
    """Add ``invoice_ts`` (timestamp without zone), long ``customer_id``, ``is_cancellation``.

    A line is bad when its date does not parse or its customer id is not a whole
    number; ``_bad`` marks it and ``_reason`` says why. Nothing is trimmed or re-cased.
    Parsing goes through ``try_to_timestamp`` first so a bad date never raises under
    ANSI mode, and the kept value comes from ``to_timestamp_ntz`` so it does not depend
    on the session time zone.
    """
    fmt = F.lit(INVOICE_DATE_PATTERN)
    parses = F.try_to_timestamp(F.col("invoice_date"), fmt).isNotNull()
    ts = F.when(parses, F.to_timestamp_ntz(F.col("invoice_date"), fmt))
    cust = F.col("customer_id")
    number = cust.try_cast("long")
    cust_ok = cust.isNull() | F.coalesce(number.cast("double") == cust, F.lit(False))
    reason = (F.when(~parses, F.lit("invoice_date does not parse"))
              .when(~cust_ok, F.lit("customer_id is not a whole number")))
    return raw.select(
        "line_no", "invoice", "stock_code", "description", "quantity",
        ts.alias("invoice_ts"),
        "price",
        F.when(cust_ok, number).alias("customer_id"),
        F.coalesce(F.col("invoice").startswith("C"), F.lit(False)).alias("is_cancellation"),
        reason.isNotNull().alias("_bad"),
        reason.alias("_reason"),
        F.col("invoice_date").alias("_raw_invoice_date"),
        cust.alias("_raw_customer_id"),
    )


INGEST_COLUMNS = ["line_no", "invoice", "stock_code", "description", "quantity", "invoice_ts",
                  "price", "customer_id", "is_cancellation"]


def write_ingest(typed: DataFrame, out_dir: str) -> None:
    """Write the typed table and, separately, the quarantined bad lines with their raw values."""
    typed = typed.persist()
    typed.select(*INGEST_COLUMNS).write.parquet(f"{out_dir}/invoice_lines_typed")
    (typed.where("_bad")
     .select("line_no", "invoice", "stock_code", "_raw_invoice_date", "_raw_customer_id", "_reason")
     .write.parquet(f"{out_dir}/invoice_lines_quarantine"))
    typed.unpersist()
