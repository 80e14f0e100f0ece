"""Records of the data-services and the dial-up invoice feed.

Every function returns unnumbered records: the invoice's key, ``shape``, ``block``,
``order`` (texts that put the records of a block in order), ``fields`` and ``attributes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.joins import first_by
from billforge.functions.money import money
from billforge.functions.text import clean_text, code
from billforge.operators import feed
from billforge.operators.assurance import with_rate
from billforge.operators.invoices import INVOICE_KEY
from billforge.operators.rentals import exempt_groups

NO_REGION = "Unassigned"
LINES = 10


def record(shape: str, block: str, order: list[Column | str], attributes: dict[str, tuple[str, Column]] | None = None, **columns: Column) -> Column:
    """A record with its attributes (name: kind and value).  The row must hold the
    invoice's key and account_no."""
    names = dict(Customer_Reference=F.col("source_group_id"), Account_Name=F.col("account_no"), Invoice_No=F.col("invoice_no"))
    own = {} if shape in ("header", "trailer") else names
    return F.struct(
        F.lit(shape).alias("shape"), F.lit(block).alias("block"),
        F.array(*[F.lit(x) if isinstance(x, str) else x.cast("string") for x in order]).alias("order"),
        feed.fields(**own, **columns).alias("fields"),
        feed.attribute_items([(name, *of) for name, of in (attributes or {}).items()]).alias("attributes"))


def records(rows: DataFrame, *parts: Column) -> DataFrame:
    """The records made from each row."""
    made = parts[0] if len(parts) == 1 else F.explode(F.array(*parts))
    return rows.select(*INVOICE_KEY, made.alias("_record")).select(*INVOICE_KEY, "_record.*")


def place(number: str) -> Column:
    """A whole number as text that sorts like the number."""
    return F.lpad(F.col(number).cast("string"), 20, "0")


def day(value: Column) -> Column:
    """A date as the feed writes it."""
    return F.date_format(value.cast("timestamp"), feed.FEED_TIMESTAMP)


def account_texts(accounts: DataFrame) -> DataFrame:
    """Each account's currency, its record in ``text`` and those of its addresses and
    banks in ``lists``, without the invoice that they will stand in."""
    filled = {name: F.filter(name, lambda line: F.trim(line) != "").alias(name)
              for name in ("billing_address", "alternate_address", "registered_address", "main_bank", "alternate_bank")}

    def listed(shape: str, lines: str, first: str, rest: str, **columns: Column) -> Column:
        """A record for a list of lines, if any of them is filled."""
        names = ([first] if first else []) + [f"{rest}_{i}" for i in range(1, LINES + 1)]
        return F.when(F.size(lines) > 0, feed.follower(shape, **columns, **{name: F.get(lines, F.lit(i)) for i, name in enumerate(names)}))

    address = lambda kind: listed("address", f"{kind}_address", "", "Address_Line", Address_Type=F.lit(kind.capitalize()),
                                  Address_Effective_From=day(F.col("effective_from")))
    bank = lambda kind: listed("bank", f"{kind}_bank", "Bank_Name", "Bank_Address_Line", Bank_Effective_From=day(F.col("bank_from")))
    account = feed.follower(
        "account", Account_Effective_From=day(F.col("effective_from")), GL_Name=clean_text("gl_name"), GL_Code=F.col("gl_code"),
        GL_Customer_Number=F.col("gl_customer_no"), Outgoing_Currency_Code=code("currency"), Credit_Immediate=F.lit("N"),
        Billing_Contact=clean_text("billing_contact"), Billing_Customer_Name=clean_text("account_name"),
        Customer_Contact=clean_text("customer_contact"), Tax_Reference=F.col("tax_reference"))
    lists = F.array_compact(F.array(address("billing"), address("alternate"), address("registered"), bank("main"), bank("alternate")))
    return accounts.withColumns(filled).select("account_no", F.struct(
        code("currency").alias("currency"), account.alias("text"), lists.alias("lists")).alias("account"))


def known_invoices(headers: DataFrame, accounts: DataFrame, product: str) -> DataFrame:
    """Invoices of a product with their account's records in ``account``; an invoice
    whose account is unknown is left out whole."""
    known = first_by(accounts.withColumn("account_no", F.trim("account_no")), ["account_no"], [F.col("account_id")])
    # The texts are far larger than the planner takes them for, so they are not broadcast.
    texts = account_texts(known).hint("merge")
    return headers.where(F.col("product") == product).withColumn("account_no", F.trim("account_no")).join(texts, "account_no")


def frame_records(invoices: DataFrame, created_at: str) -> DataFrame:
    """Header, account with its addresses and banks, invoice total and trailer."""
    account = record("account", "account", ["0"])
    account = account.withField("fields", feed.completed(account["fields"], F.col("account.text"))).withField("attributes", F.col("account.lists"))
    issued = day(F.col("bill_date"))
    total = record("invoice_total", "total", ["0"], Issue_Date=issued, Tax_Point_Date=issued, Invoice_Total=F.col("total"),
                   Invoice_Type=F.lit("Invoice"), Billing_Currency=F.col("account.currency"))
    return records(invoices, record("header", "header", ["0"], File_Creation_Date=F.lit(created_at + ".000")), account,
                   total, record("trailer", "trailer", ["0"]))


def data_charge_section(charges: DataFrame) -> DataFrame:
    """A charge line for each division and region of an invoice, then its charges with
    their attributes.  ``charges`` has division and region."""
    lines = charges.groupBy(*INVOICE_KEY, "account_no", "division", "region").agg(
        money(F.sum("charge_amount")).alias("amount"), F.count("*").alias("charges"))
    group = ["1", F.col("division"), F.col("region")]
    names = {"Division": ("S", F.col("division")), "Billing_Region": ("S", F.col("region"))}
    line = record("invoice_line", "section", [*group, ""], {**names, "Charges": ("N", F.col("charges"))},
                  Line_Type=F.lit("Charge"), Amount=F.col("amount"), Description=F.concat_ws(" ", "division", "region"))
    detail = record("invoice_detail", "section", [*group, place("charge_id")], {
        "Bill_Period_Start_Date": ("D", F.col("start_date")), "Bill_Period_End_Date": ("D", F.col("stop_date")),
        "Service_Reference": ("S", F.trim("circuit_ref")), "Charge_Type_Code": ("S", F.col("type_code")), **names,
        "From_End": ("S", clean_text("a_end")), "To_End": ("S", clean_text("b_end")), "Order_Reference": ("S", F.trim("contract_no")),
        "Units": ("N", F.col("quantity")), "Charge_Id": ("N", F.col("charge_id"))},
        Line_Type=F.lit("Charge"), Amount=F.col("charge_amount"), Description=clean_text("description"))
    return records(lines, line).unionByName(records(charges, detail))


def data_tax_section(invoices: DataFrame, charges: DataFrame, rates: DataFrame, runs: DataFrame) -> DataFrame:
    """The invoice's tax line, the tax on each region's charges at the rate of the day, and
    what the invoice's tax differs from their sum.  The details add up to the line."""
    exempt = exempt_groups(runs).where("vat_exempt").select("_group", "vat_exempt")
    rated = (with_rate(invoices.select(*INVOICE_KEY, "account_no", "bill_date", money(F.coalesce("vat", F.lit(0))).alias("vat")), rates)
             .join(exempt, code("source_group_id") == F.col("_group"), "left")
             .withColumn("rate", F.when(F.col("vat_exempt"), F.lit(0)).otherwise(F.col("rate")).cast("decimal(6,3)")))
    regional = (charges.groupBy(*INVOICE_KEY, "region").agg(F.sum("charge_amount").alias("net")).join(rated, INVOICE_KEY)
                .withColumn("tax", money(F.round(money("net") * F.col("rate"), 2))))
    taxed = regional.groupBy(*INVOICE_KEY).agg(F.sum("tax").alias("taxed"))
    rest = rated.join(taxed, INVOICE_KEY, "left").withColumn("rest", money(F.col("vat") - F.coalesce("taxed", F.lit(0))))
    tax = lambda shape, order, amount, text: record(shape, "section", ["2", *order], Line_Type=F.lit("Tax"), Amount=amount, Description=text, Rate=F.col("rate"))
    adjusted = tax("invoice_detail", ["2", ""], F.col("rest"), F.lit("Tax adjustment"))
    return (records(rest, tax("invoice_line", ["0", ""], F.col("vat"), F.lit("VAT")))
            .unionByName(records(regional, tax("invoice_detail", ["1", F.col("region")], F.col("tax"), F.concat(F.lit("VAT "), F.col("region")))))
            .unionByName(records(rest.where("rest <> 0"), adjusted)))


def on_next_invoice(notes: DataFrame, invoices: DataFrame) -> DataFrame:
    """Notes with the invoice that shows them: the account's first one dated on or after
    the note.  Later notes wait for an invoice to come."""
    group = ["source_group_id", "account_no"]
    both = (notes.select(*group, F.col("bill_date").alias("day"), F.lit(None).cast("string").alias("invoice_no"), F.struct("*").alias("note"))
            .unionByName(invoices.select(*group, F.col("bill_date").alias("day"), "invoice_no"), allowMissingColumns=True))
    later = Window.partitionBy(*group).orderBy("day", F.col("note").isNull(), "invoice_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shown = both.withColumn("invoice_no", F.first("invoice_no", ignorenulls=True).over(later)).where("note IS NOT NULL AND invoice_no IS NOT NULL")
    return shown.select(*group, "invoice_no", *[F.col(f"note.{c}").alias(c) for c in ("bill_id", "docket_no", "bill_date", "net", "vat", "total")])


def data_adjustment_section(notes: DataFrame, invoices: DataFrame) -> DataFrame:
    """A line with attributes for each credit note since the account's last invoice."""
    shown = on_next_invoice(notes.withColumn("account_no", F.trim("account_no")), invoices)
    return records(shown, record("supplementary_line", "section", ["3", F.col("bill_date"), place("bill_id")], {
        "Docket_Number": ("S", F.col("docket_no")), "Date_Raised": ("D", F.col("bill_date")), "Net_Amount": ("N", F.col("net")),
        "Tax_Amount": ("N", F.col("vat")), "Total_Amount": ("N", F.col("total"))},
        Line_Type=F.lit("Adjustment"), Amount=F.col("net"), Description=F.lit("Credit note")))


def data_discount_section(discounts: DataFrame) -> DataFrame:
    """One line for an invoice with discounts, then a detail of no amount with the
    figures of each: they are already part of the balance."""
    none = F.lit("0.00")
    line = record("supplementary_line", "section", ["4", "", ""], Line_Type=F.lit("Discount"), Amount=none, Description=F.lit("Discounts"))
    detail = record("supplementary_detail", "section", ["4", place("run_id"), place("rule_id")], {
        "Discount_Code": ("S", F.col("code")), "Discountable_Amount": ("N", F.col("base")), "Net_Discount": ("N", F.col("net")),
        "Tax_Discount": ("N", F.col("vat")), "Total_Discount": ("N", F.col("gross"))},
        Line_Type=F.lit("Discount"), Amount=none, Description=F.col("code"))
    return records(discounts.select(*INVOICE_KEY, "account_no").distinct(), line).unionByName(records(discounts, detail))


def dial_invoice_section(invoices: DataFrame, usage: DataFrame) -> DataFrame:
    """Charge and tax line of each invoice, then a supplementary line and a detail with
    attributes for each row of usage (by invoice_no)."""
    line = lambda kind, amount, text: dict(Line_Type=F.lit(kind), Amount=amount, Description=F.lit(text))
    # The lines stand together, so they are numbered as one.
    lines = record("invoice_line", "section", ["1", ""], **line("Charge", F.col("net"), "Charges")).withField("attributes", F.array(
        feed.follower("invoice_line", **line("Tax", money(F.coalesce("vat", F.lit(0))), "VAT")),
        feed.follower("supplementary_line", **line("Charge", F.lit("0.00"), "Detail"))))
    detail = record("supplementary_detail", "section", ["3", place("number_id")], {
        "Username": ("S", F.trim("number")), "Zone": ("S", F.when(code("vpn_flag") == "Y", "VPN").otherwise("Public")),
        "Cost_Centre": ("S", clean_text("cost_centre")), "Net_Amount_Outgoing": ("N", F.col("charge")),
        "Duration": ("N", F.col("minutes") * 60 + F.col("seconds")), "Calls": ("N", F.col("calls"))},
        Line_Type=F.lit("Charge"), Amount=F.lit("0.00"), Description=F.lit("Detail"))
    rows = usage.join(invoices.select(*INVOICE_KEY, "account_no"), "invoice_no")
    return records(invoices, lines).unionByName(records(rows, detail))
