"""Billing reports of the consolidated feed, as specs over one report function.

A line report selects the classified charges of one type code (or bucket)
and projects them onto the report's columns after the common key columns:
the invoice's period reference, the charge's account and invoice number,
and the bill date of the invoice's header.  All invoices are covered in one
pass; nothing is computed per invoice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billforge.functions.money import nz
from billforge.operators.invoices import VOICE


def _c(name: str) -> Column:
    return F.col(name)


def _trimmed(name: str) -> Column:
    return F.trim(F.col(name))


def _usage_total() -> Column:
    return (nz("amount") + nz("prev_amount")).cast("decimal(18,2)")


def _length() -> Column:
    return F.trim(F.col("circuit_length")).try_cast("decimal(18,3)")


@dataclass(frozen=True)
class LineReport:
    """One row per classified charge matching ``type_code`` (or ``bucket``)."""
    type_code: str | None
    columns: tuple[tuple[str, object], ...]
    bucket: str | None = None


KEY_COLUMNS = ("charge_id", "Bill_Period_Ref", "Source_Account_No", "Source_Invoice_No", "Billed_Date")

CURRENT_PREVIOUS = (
    ("Curr_Period_Start_Date", lambda: _c("start_date")),
    ("Curr_Period_End_Date", lambda: _c("stop_date")),
    ("Curr_Period_Usage_Total", lambda: _c("amount")),
    ("Prev_Period_Start_Date", lambda: _c("prev_start")),
    ("Prev_Period_End_Date", lambda: _c("prev_stop")),
    ("Prev_Period_Usage_Total", lambda: _c("prev_amount")),
    ("Total_Usage_Charges", _usage_total),
)

LINE_REPORTS: dict[str, LineReport] = {
    "voice_rentals": LineReport("VREN", (
        ("Period_Start_Date", lambda: _c("start_date")),
        ("Period_End_Date", lambda: _c("stop_date")),
        ("Circuit_Description", lambda: _trimmed("description")),
        ("Quantity", lambda: _c("quantity")),
        ("Net_Amount", lambda: _c("amount")))),
    "voice_call_charges": LineReport("VPST", CURRENT_PREVIOUS),
    "voice_easy_usage": LineReport("VESY", CURRENT_PREVIOUS),
    "voice_installs": LineReport("VINS", (
        ("Charge_Date", lambda: _c("charge_date")),
        ("Charge_Description", lambda: _trimmed("description")),
        ("Charge_Quantity", lambda: _c("quantity")),
        ("Charge_Amount", lambda: _c("amount")))),
    "voice_callink": LineReport("VCAL", (
        ("Charge_Start_Date", lambda: _c("start_date")),
        ("Charge_End_Date", lambda: _c("stop_date")),
        ("Charge_Description", lambda: _trimmed("description")),
        ("Charge_Amount", lambda: _c("amount")))),
    "voice_vpn": LineReport("VVPN", (
        ("Curr_Period_Start_Date", lambda: _c("start_date")),
        ("Curr_Period_End_Date", lambda: _c("stop_date")),
        ("Total_Usage_Charges", lambda: _c("amount")))),
    "voice_sundry": LineReport("VSUN", (
        ("R_Name", lambda: _trimmed("code")),
        ("Description", lambda: _trimmed("description")),
        ("Net_Amount", lambda: _c("amount")))),
    "voice_authcodes": LineReport("VATH", (
        ("Charge_Date", lambda: _c("charge_date")),
        ("Charge_Description", lambda: _trimmed("description")),
        ("Charge_Amount", lambda: _c("amount")))),
    "voice_specials": LineReport("VSPE", (
        ("Date_Raised", lambda: _c("charge_date")),
        ("Description", lambda: _trimmed("description")),
        ("Net_Amount", lambda: _c("amount")))),
    "voice_source_discounts": LineReport("VVOL", (
        ("Discount_Category", lambda: _trimmed("category")),
        ("Discount_Description", lambda: _trimmed("description")),
        ("Discount_Amount", lambda: _c("amount")))),
    "voice_easy_quarterly": LineReport(None, (
        ("Qtrly_Charge_Date", lambda: _c("charge_date")),
        ("Qtrly_Charge", lambda: _c("amount")),
        ("Qtrly_Discount_Date", lambda: _c("discount_date")),
        ("Qtrly_Discount_Amount", lambda: _c("discount"))), bucket="easy_quarterly"),
    "circuit_installs": LineReport("PINS", (
        ("Charge_Date", lambda: _c("charge_date")),
        ("Contract_Number", lambda: _c("contract_no")),
        ("Circuit_Ref", lambda: _c("circuit_ref")),
        ("Charge_Description", lambda: _trimmed("description")),
        ("Charge_Quantity", lambda: _c("quantity")),
        ("Charge_Amount", lambda: _c("amount")))),
    "circuit_sundry": LineReport("PSUN", (
        ("R_Name", lambda: _trimmed("code")),
        ("Description", lambda: _trimmed("description")),
        ("Net_Amount", lambda: _c("amount")))),
    "circuit_rentals": LineReport("PREN", (
        ("Period_Start_Date", lambda: _c("start_date")),
        ("Period_End_Date", lambda: _c("stop_date")),
        ("Circuit_Description", lambda: _trimmed("description")),
        ("A_End", lambda: _c("a_end")),
        ("B_End", lambda: _c("b_end")),
        ("Circuit_Length", _length),
        ("Net_Amount", lambda: _c("amount")),
        ("VAT_Amount", lambda: _c("rental_vat")),
        ("Total_Amount", lambda: _c("rental_total")),
        ("Circuit_Reference", lambda: _c("circuit_ref")),
        ("Contract_Number", lambda: _c("contract_no")))),
}


def line_report(classified: DataFrame, spec: LineReport) -> DataFrame:
    """Project classified charge rows onto one line report."""
    rows = classified
    if spec.type_code is not None:
        rows = rows.filter(F.col("type_code") == spec.type_code)
    if spec.bucket is not None:
        rows = rows.filter(F.col("bucket") == spec.bucket)
    key = [F.col("charge_id"), F.col("bill_ref").alias("Bill_Period_Ref"),
           F.col("account_no").alias("Source_Account_No"),
           F.col("invoice_no").alias("Source_Invoice_No"),
           F.col("header_bill_date").alias("Billed_Date")]
    return rows.select(*key, *[make().alias(name) for name, make in spec.columns])


def voice_usage(rollup_with_header: DataFrame) -> DataFrame:
    """Per voice invoice: the five usage buckets and their total."""
    r = rollup_with_header.filter(F.col("product") == VOICE)
    usage = (F.col("callink") + F.col("vpn") + F.col("call") + F.col("easy_usage")
             + F.col("authcode")).cast("decimal(18,2)")
    return r.select(
        "source_group_id", F.col("invoice_no").alias("Source_Invoice_No"),
        F.col("bill_ref").alias("Bill_Period_Ref"), F.col("account_no").alias("Source_Account_No"),
        F.col("bill_date").alias("Billed_Date"),
        F.col("callink").alias("Callink_Charges"), F.col("vpn").alias("VPN_Charges"),
        F.col("call").alias("Call_Charges"), F.col("easy_usage").alias("Easy_Usage_Charges"),
        F.col("authcode").alias("AuthCode_Charges"), usage.alias("Usage_Charges"))


def consolidated(ledger: DataFrame, product: str, local: DataFrame | None = None,
                 subtotals: bool = False) -> DataFrame:
    """Per ledger invoice of one product: buckets, adjustments, source and
    group discounts and account balances.

    With ``local`` (pivoted local data) the first two sort items name the
    sub-total levels; ``subtotals`` adds rollup rows over them (null
    invoice columns mark a sub-total row).
    """
    rows = ledger.filter(F.col("product") == product).select(
        "run_id", "source_group_id", "group_id", "period",
        F.col("invoice_no").alias("Source_Invoice_No"), F.col("account_no").alias("Source_Account_No"),
        F.col("billed").alias("Billed_Date"), F.date_format("period", "MMyy").alias("Bill_Period_Ref"),
        F.lit(product).alias("Billed_Product_Id"),
        F.col("one_off").alias("One_Off_Charges"), F.col("recurring").alias("Recurring_Charges"),
        F.col("usage").alias("Usage_Charges"), F.col("misc").alias("Misc_Charges"),
        F.col("adjustment").alias("Adjustment_Total"), F.col("source_discount").alias("Source_Disc_Total"),
        F.col("group_discount").alias("Conglom_Disc_Total"), F.col("net_balance").alias("Acct_Bal_Net_Amount"),
        F.col("vat_balance").alias("Acct_Bal_Vat_Amount"), F.col("gross_balance").alias("Acct_Bal_Amount"))
    if local is None:
        return rows
    labels = (local.filter(F.col("number").isNull())
              .groupBy("group_id", "product", F.trim("account_no").alias("Source_Account_No"))
              .agg(F.min(F.struct("report_type", "sort_item_1", "sort_item_2")).alias("l")))
    rows = (rows.join(labels.filter(F.col("product") == product).drop("product"),
                      ["group_id", "Source_Account_No"], "left")
            .withColumn("SubT_Field_1", F.col("l.sort_item_1"))
            .withColumn("SubT_Field_2", F.col("l.sort_item_2")).drop("l"))
    if not subtotals:
        return rows
    measures = ["One_Off_Charges", "Recurring_Charges", "Usage_Charges", "Misc_Charges", "Adjustment_Total",
                "Source_Disc_Total", "Conglom_Disc_Total", "Acct_Bal_Net_Amount", "Acct_Bal_Vat_Amount",
                "Acct_Bal_Amount"]
    return (rows.rollup("run_id", "SubT_Field_1", "SubT_Field_2", "Source_Invoice_No")
            .agg(*[F.sum(m).cast("decimal(18,2)").alias(m) for m in measures],
                 F.grouping_id().alias("Sub_Total_Level"))
            .filter(F.col("run_id").isNotNull()))


def invoice_download(ledger: DataFrame, local: DataFrame) -> DataFrame:
    """Every ledger invoice with its buckets, balances and five local-data
    items of its account."""
    labels = (local.filter(F.col("number").isNull())
              .groupBy("group_id", "product", F.trim("account_no").alias("account_no"))
              .agg(F.min(F.struct("report_type", *[f"item_{k}" for k in range(1, 6)])).alias("l")))
    rows = ledger.join(labels, ["group_id", "product", "account_no"], "left")
    return rows.select(
        "run_id", "group_id", "product", F.date_format("period", "MMyy").alias("Bill_Period_Ref"),
        F.col("account_no").alias("Source_Account_No"), F.col("invoice_no").alias("Source_Invoice_No"),
        F.col("billed").alias("Billed_Date"),
        *[F.col(f"l.item_{k}").alias(f"LD_Data_Item{k}") for k in range(1, 6)],
        F.col("one_off").alias("One_Off_Charges"), F.col("recurring").alias("Recurring_Charges"),
        F.col("callink").alias("Callink_Charges"), F.col("vpn").alias("VPN_Charges"),
        F.col("call").alias("Call_Charges"), F.col("easy_usage").alias("Easy_Access_Charges"),
        F.col("authcode").alias("Authcode_Charges"), F.col("usage").alias("Usage_Charges"),
        F.col("misc").alias("Misc_Charges"), F.col("adjustment").alias("Adjustment_Total"),
        F.col("source_discount").alias("Source_Disc_Total"), F.col("group_discount").alias("Conglom_Disc_Total"),
        F.col("net_balance").alias("Acct_Bal_Net_Amount"), F.col("vat_balance").alias("Acct_Bal_Vat_Amount"),
        F.col("gross_balance").alias("Acct_Bal_Amount"))


def discount_summary(account_discounts: DataFrame, slots: DataFrame, runs: DataFrame) -> DataFrame:
    """Three discount slots per voice account with the code, discountable
    value (the summed base), rate and amount of each, and their total."""
    per_code = (account_discounts.groupBy("run_id", "account_no", "code")
                .agg(F.sum("base").cast("decimal(18,2)").alias("base"),
                     F.max("rate_pct").alias("rate"), F.sum("net").cast("decimal(18,2)").alias("net")))
    out = slots
    for k in (1, 2, 3):
        p = per_code.select("run_id", "account_no", F.col("code").alias(f"code_{k}"),
                            F.col("base").alias(f"Discountable_Value{k}"), F.col("rate").alias(f"Discount_Rate{k}"))
        out = out.join(p, ["run_id", "account_no", f"code_{k}"], "left")
    voice = runs.filter(code_col("product") == VOICE).select("run_id")
    out = out.join(voice, "run_id", "left_semi")
    return out.select(
        "run_id", F.col("account_no").alias("Source_Account_No"),
        *[c for k in (1, 2, 3) for c in (F.col(f"code_{k}").alias(f"Discount_Item_Code{k}"),
                                         F.col(f"Discountable_Value{k}"), F.col(f"Discount_Rate{k}"),
                                         F.col(f"net_{k}").alias(f"Discount_Amount{k}"))],
        F.col("net").alias("Total_Amount"))


def code_col(name: str) -> Column:
    return F.upper(F.trim(F.col(name)))


def circuit_costs(classified: DataFrame, rental_vat: DataFrame, directions: DataFrame | None = None,
                  maintenance_prefix: str = "MAINT") -> DataFrame:
    """Per circuit of the source charges: rental, usage, maintenance, other,
    VAT and total, with the rental and usage date ranges.  ``directions``
    (``circuit_ref, direction``) splits outbound from inbound circuits;
    circuits without one are ``unknown``."""
    rows = (classified.filter(F.col("product") == "CIRCUIT")
            .join(rental_vat.select("charge_id", F.col("vat").alias("_vat")), "charge_id", "left"))
    maint = F.upper(F.trim(F.col("code"))).startswith(maintenance_prefix)
    agg = rows.groupBy(F.col("circuit_ref").alias("Circuit_No")).agg(
        F.sum(F.when(F.col("type_code") == "PREN", F.col("charge_amount"))).alias("Rental"),
        F.min(F.when(F.col("type_code") == "PREN", F.col("start_date"))).alias("Rental_From_Date"),
        F.max(F.when(F.col("type_code") == "PREN", F.col("stop_date"))).alias("Rental_To_Date"),
        F.sum(F.when(F.col("type_code") != "PREN", F.when(maint, F.col("charge_amount")))).alias("Maint"),
        F.sum(F.when((F.col("type_code") != "PREN") & ~F.coalesce(maint, F.lit(False)),
                     F.col("charge_amount"))).alias("Other"),
        F.sum("_vat").alias("VAT"),
        F.min("invoice_no").alias("Conglom_Invoice_Ref"), F.max("header_bill_date").alias("Inv_Date"))
    zero = F.lit(0).cast("decimal(18,2)")
    out = agg.select(
        "Conglom_Invoice_Ref", "Circuit_No", "Inv_Date",
        F.coalesce("Rental", zero).cast("decimal(18,2)").alias("Rental"), "Rental_From_Date", "Rental_To_Date",
        zero.alias("Usage"), F.lit(None).cast("date").alias("Usage_From_Date"),
        F.lit(None).cast("date").alias("Usage_To_Date"),
        F.coalesce("Maint", zero).cast("decimal(18,2)").alias("Maint"),
        F.coalesce("Other", zero).cast("decimal(18,2)").alias("Other"),
        F.coalesce("VAT", F.lit(0)).cast("decimal(18,3)").alias("VAT"))
    out = (out.withColumn("Sub_Total", (F.col("Rental") + F.col("Usage") + F.col("Maint") + F.col("Other"))
                          .cast("decimal(18,2)"))
           .withColumn("Total", (F.col("Sub_Total") + F.col("VAT")).cast("decimal(18,3)")))
    if directions is not None:
        known = directions.select(F.col("circuit_ref").alias("_circuit"), F.lower(F.trim("direction")).alias("direction"))
        out = out.join(known, code_col("Circuit_No") == F.col("_circuit"), "left").drop("_circuit")
        return out.withColumn("direction", F.coalesce("direction", F.lit("unknown")))
    return out.withColumn("direction", F.lit("unknown"))


def file_circuit_costs(file_charges: DataFrame, vat_rate) -> DataFrame:
    """The same measures over charges loaded from fixed-width invoice files."""
    amt = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))
    agg = file_charges.groupBy(F.col("circuit_ref").alias("Circuit_No")).agg(
        F.min("invoice_ref").alias("Conglom_Invoice_Ref"),
        F.sum(F.when(F.col("charge_code") == "PREN", amt)).alias("Rental"),
        F.min(F.when(F.col("charge_code") == "PREN", F.col("start_date"))).alias("Rental_From_Date"),
        F.max(F.when(F.col("charge_code") == "PREN", F.col("end_date"))).alias("Rental_To_Date"),
        F.sum(F.when(F.col("charge_code") == "PUSG", amt)).alias("Usage"),
        F.min(F.when(F.col("charge_code") == "PUSG", F.col("start_date"))).alias("Usage_From_Date"),
        F.max(F.when(F.col("charge_code") == "PUSG", F.col("end_date"))).alias("Usage_To_Date"),
        F.sum(F.when(F.col("charge_code") == "PINS", amt)).alias("Other"),
        F.max("end_date").alias("Inv_Date"))
    zero = F.lit(0).cast("decimal(18,2)")
    rate = F.lit(vat_rate).cast("decimal(6,3)")
    out = agg.select(
        "Conglom_Invoice_Ref", "Circuit_No", "Inv_Date",
        F.coalesce("Rental", zero).cast("decimal(18,2)").alias("Rental"), "Rental_From_Date", "Rental_To_Date",
        F.coalesce("Usage", zero).cast("decimal(18,2)").alias("Usage"), "Usage_From_Date", "Usage_To_Date",
        zero.alias("Maint"), F.coalesce("Other", zero).cast("decimal(18,2)").alias("Other"))
    sub = (F.col("Rental") + F.col("Usage") + F.col("Maint") + F.col("Other")).cast("decimal(18,2)")
    return (out.withColumn("Sub_Total", sub)
            .withColumn("VAT", (F.col("Sub_Total") * rate).cast("decimal(18,3)"))
            .withColumn("Total", (F.col("Sub_Total") + F.col("VAT")).cast("decimal(18,3)"))
            .withColumn("direction", F.lit("file")))
