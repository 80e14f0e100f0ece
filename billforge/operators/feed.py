"""The e-bill invoice feed: pipe-separated records in one 81-column layout.

Records are carried through the plan as narrow rows — invoice key, shape,
ordering keys and the text of the columns the shape fills — with their
attributes beside them.  These become records of their own only after the
numbering, so the fan-out of one invoice into many records is not shuffled.  Each invoice's records are numbered
from 1 (header included, the trailer counts the records between), files are
numbered per invoice from the feed's counter without gaps, and published
invoices are stamped with their file number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from billforge.functions.sequence import gap_free_index

# The feed's columns, in layout order (column 1 first).
FEED_COLUMNS = (
    "Billing_Source", "File_No", "Record_Seq_No", "Record_Type", "File_Creation_Date", "File_Record_Count",
    "Customer_Reference", "Account_Name", "Invoice_No", "Account_Effective_From", "Account_Effective_To",
    "GL_Name", "GL_Code", "GL_Customer_Number", "Outgoing_Currency_Code", "CW_Company_Name", "Credit_Immediate",
    "Billing_Contact", "Billing_Customer_Name", "CW_Contact", "Customer_Contact", "Reason_Code",
    "Bank_Effective_From", "Bank_Effective_To", "Bank_Account_Number", "Bank_Sort_Code", "Bank_Name",
    "Bank_Address_Line_1", "Bank_Address_Line_2", "Bank_Address_Line_3", "Bank_Address_Line_4",
    "Bank_Address_Line_5", "Bank_Address_Line_6", "Bank_Address_Line_7", "Bank_Address_Line_8",
    "Bank_Address_Line_9", "Bank_Address_Line_10", "Address_Type", "Address_Effective_From",
    "Address_Effective_To", "Address_Line_1", "Address_Line_2", "Address_Line_3", "Address_Line_4",
    "Address_Line_5", "Address_Line_6", "Address_Line_7", "Address_Line_8", "Address_Line_9", "Address_Line_10",
    "Invoice_Supplementary_Ind", "Line_Detail_Ind", "Level_Ind", "Issue_Date", "Tax_Point_Date", "Period_From",
    "Period_To", "Invoice_Total", "Invoice_Type", "Line_Type", "Component_Date", "Amount", "Local_Amount",
    "Local_Currency", "Billing_Currency", "Description", "Exchange_Rate", "Rate", "Product_Name",
    "Service_Name", "Source_Data_Name", "Format", "Length", "Decimal_Places", "String_Value", "Number_Value",
    "Date_Value", "Account_Reference", "Tax_Reference_Literal", "Tax_Reference", "Jurisdiction_Currency_Code",
)

# Record shape → (record type, supplementary / line-detail / level indicators).
SHAPES = {
    "header": ("Header", None),
    "trailer": ("Trailer", None),
    "account": ("Account", None),
    "address": ("Address", None),
    "bank": ("Bank", None),
    "invoice_total": ("Invoice", ("I", "L", "0")),
    "invoice_line": ("Invoice", ("I", "L", "1")),
    "invoice_detail": ("Invoice", ("I", "D", "0")),
    "attribute": ("Source", None),
    "supplementary_line": ("Invoice", ("S", "L", "1")),
    "supplementary_detail": ("Invoice", ("S", "D", "0")),
}

# Blocks of an invoice's records in the order they are numbered in.  They are
# written in the same order, but for the invoice total: it is numbered right
# after the account block and written after the sections.
NUMBER_ORDER = {"header": 0, "account": 1, "total": 2, "section": 3, "trailer": 4}

RECORDS_PER_TASK = 200_000

# The columns that a record fills itself, in parts: those of the file, those before
# the indicators of its shape and those after them.
PARTS = {
    "File_Creation_Date": FEED_COLUMNS[4:5], "File_Record_Count": FEED_COLUMNS[5:6],
    "names": FEED_COLUMNS[6:FEED_COLUMNS.index("Invoice_Supplementary_Ind")],
    "amounts": FEED_COLUMNS[FEED_COLUMNS.index("Level_Ind") + 1:],
}
ATTRIBUTES = "array<struct<name:string,kind:string,value:string>>"

FEED_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSS"


def fields(**cols: Column) -> Column:
    """A record's filled columns as text in layout order, pipes included.

    The columns that the file number, the record's shape and the count of records
    fill stand between the parts, so these can be put in later."""
    unknown = set(cols) - set(FEED_COLUMNS)
    if unknown:
        raise ValueError(f"not feed columns: {sorted(unknown)}")

    def text(names: tuple[str, ...]) -> Column:
        parts, pipes = [], ""
        for i, name in enumerate(names):
            pipes += "|" if i else ""
            if name in cols:
                parts += [F.lit(pipes), feed_text(cols[name])]
                pipes = ""
        return F.concat(*parts, F.lit(pipes))

    return F.struct(*[text(names).alias(part) for part, names in PARTS.items()])


def laid_out(records: DataFrame) -> DataFrame:
    """The records with ``fields`` as text, also if they come as a map of column
    name to value."""
    if not isinstance(records.schema["fields"].dataType, MapType):
        return records
    return records.withColumn("fields", fields(**{name: F.col("fields")[name] for names in PARTS.values() for name in names}))


def feed_text(c: Column) -> Column:
    """A value as feed text: null is empty and a pipe inside a value becomes
    a space, so every line keeps exactly 81 fields."""
    return F.replace(F.coalesce(c.cast("string"), F.lit("")), F.lit("|"), F.lit(" "))


def feed_record(records: DataFrame) -> DataFrame:
    """Render records (``billing_source, file_no, record_seq_no, shape,
    fields``) into the 81-column pipe-separated line."""
    by_shape = lambda texts: F.create_map(*[F.lit(x) for pair in texts.items() for x in pair])[F.col("shape")]
    kind = by_shape({shape: name for shape, (name, _) in SHAPES.items()})
    indicators = by_shape({shape: "|".join(flags or ("", "", "")) for shape, (_, flags) in SHAPES.items()})
    own = lambda part: F.col("fields")[part]
    cells = [feed_text(F.col("billing_source")), feed_text(F.col("file_no")), feed_text(F.col("record_seq_no")), F.coalesce(kind, F.lit("")),
             own("File_Creation_Date"), own("File_Record_Count"), own("names"), F.coalesce(indicators, F.lit("||")), own("amounts")]
    return laid_out(records).withColumn("line", F.concat_ws("|", *cells))


def attribute_items(spec: list[tuple[str, str, Column]]) -> Column:
    """A record's ``attributes`` from (name, kind, value), in order.  The kind is ``S``
    (string), ``N`` (number) or ``D`` (date); an empty value still gets a record."""
    items = [F.struct(F.lit(name).alias("name"), F.lit(kind).alias("kind"), value.cast("string").alias("value")) for name, kind, value in spec]
    return F.array(*items) if items else F.lit(None).cast(ATTRIBUTES)


def attribute_fields(item: Column) -> Column:
    """The filled columns of one ``Source`` attribute record, from a
    ``struct<name, kind, value>``: the value goes to the column of its kind."""
    of_kind = lambda kind, value: F.when(item["kind"] == kind, value)
    return fields(Source_Data_Name=item["name"], Format=item["kind"], String_Value=of_kind("S", item["value"]),
                  Number_Value=of_kind("N", item["value"]), Date_Value=of_kind("D", F.concat(item["value"], F.lit(" 00:00:00.000"))))


def follower(shape: str, **cols: Column) -> Column:
    """A whole record of another shape that stands among a record's ``attributes``
    and so right after it.  It takes the customer, account and invoice from there."""
    text = fields(**cols)
    return F.struct(F.substr(text["names"], F.lit(3)).alias("name"), F.lit(shape).alias("kind"), text["amounts"].alias("value"))


def completed(record: Column, item: Column) -> Column:
    """The text of a ``follower`` with the customer, account and invoice of ``record``."""
    own = {"names": F.concat(F.substring_index(record["names"], "|", 3), item["name"]), "amounts": item["value"]}
    return F.struct(*[own.get(part, F.lit("")).alias(part) for part in PARTS])


def with_attributes(records: DataFrame, named: bool = True) -> DataFrame:
    """Numbered records, each followed by a ``Source`` record for each of its
    ``attributes``; ``named`` ones repeat the names in their record and may be
    records of another shape (see ``follower``)."""
    items = F.concat(F.array(F.lit(None)).cast(ATTRIBUTES), F.coalesce("attributes", F.array().cast(ATTRIBUTES)))
    rows = records.select(*[c for c in records.columns if c != "attributes"], F.posexplode(items).alias("_place", "_item"))
    attribute = attribute_fields(F.col("_item"))
    if named:
        attribute = F.struct(*[(F.col("fields") if part == "names" else attribute)[part].alias(part) for part in PARTS])
    shape = F.lit("attribute")
    if named:
        other = F.col("_item.kind").isin(*SHAPES)
        shape = F.when(other, F.col("_item.kind")).otherwise(shape)
        attribute = F.when(other, completed(F.col("fields"), F.col("_item"))).otherwise(attribute)
    first = F.col("_place") == 0
    return rows.withColumns({
        "record_seq_no": F.col("record_seq_no") + F.col("_place"), "write_order": F.col("write_order") + F.col("_place"),
        "shape": F.when(first, F.col("shape")).otherwise(shape),
        "fields": F.when(first, F.col("fields")).otherwise(attribute)}).drop("_place", "_item")


def sequence_feed_records(records: DataFrame, invoice_key: list[str], expected: int = 0) -> DataFrame:
    """Number each invoice's records from 1 and give their write order.

    ``records`` carry ``block`` (header, account, total, section, trailer)
    and ``order`` (an array that totally orders records inside a block).
    Numbers are left free after a record for its ``attributes``, if it has any,
    so these need not be sorted (see ``with_attributes``).
    The trailer's ``File_Record_Count`` is the number of records between
    header and trailer.  ``expected`` is about how many records there are: a
    task gets the same share of them however many invoices there are.
    """
    num = F.create_map(*[x for k, v in NUMBER_ORDER.items() for x in (F.lit(k), F.lit(v))])
    by_number = Window.partitionBy(*invoice_key).orderBy(num[F.col("block")], "order")
    # All counts use the window of the numbers, so the records are sorted once.
    whole = by_number.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    up_to = by_number.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.lit(1)
    if "attributes" in records.columns:
        size = size + F.coalesce(F.array_size("attributes"), F.lit(0))
    in_block = lambda block: F.coalesce(F.sum(F.when(F.col("block") == block, size)).over(whole), F.lit(0))
    # Records fan out from far fewer invoice rows, so the number of tasks
    # follows the records.
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, -(-expected // RECORDS_PER_TASK))
    out = (laid_out(records).repartition(tasks, *invoice_key)
           .withColumns({"record_seq_no": (F.sum(size).over(up_to) - size + 1).cast("int"), "_count": F.sum(size).over(whole),
                         "_totals": in_block("total"), "_sections": in_block("section")})
           # The total is written behind the sections, but numbered before them.
           .withColumn("write_order", F.col("record_seq_no") + F.when(F.col("block") == "total", F.col("_sections"))
                       .when(F.col("block") == "section", -F.col("_totals")).otherwise(F.lit(0)).cast("int"))
           .drop("_totals", "_sections"))
    counted = F.struct(*[((F.col("_count") - 2).cast("string") if part == "File_Record_Count" else F.col("fields")[part]).alias(part)
                         for part in PARTS])
    return out.withColumn("fields", F.when(F.col("block") == "trailer", counted).otherwise(F.col("fields"))).drop("_count")


def assign_file_numbers(invoices: DataFrame, invoice_key: list[str], counters: DataFrame | None = None,
                        source: str = "") -> DataFrame:
    """Gap-free file numbers per invoice, continuing the source's counter
    (``billing_source, last_file_no``); only the invoices given take a
    number."""
    idx = gap_free_index(invoices.select(*invoice_key).distinct(), invoice_key, "_k")
    last = F.lit(0)
    if counters is not None:
        prev = counters.filter(F.col("billing_source") == source).agg(F.max("last_file_no")).scalar()
        last = F.coalesce(prev, F.lit(0))
    return idx.withColumn("file_no", (last + F.col("_k")).cast("bigint")).drop("_k")


def mark_extracted(invoices: DataFrame, numbers: DataFrame, invoice_key: list[str], source: str,
                   back_out_above: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Stamp each published invoice with its file number and give the
    advanced counter.  ``back_out_above`` clears the stamps of files above
    that number (a run that must be discarded)."""
    stamped = invoices.join(numbers, invoice_key, "left")
    if back_out_above is not None:
        stamped = stamped.withColumn(
            "file_no", F.when(F.col("file_no") > back_out_above, F.lit(None)).otherwise(F.col("file_no")))
    stamped = stamped.withColumn("extracted", F.col("file_no").isNotNull())
    counter = stamped.agg(F.max("file_no").alias("last_file_no")).select(
        F.lit(source).alias("billing_source"), F.coalesce("last_file_no", F.lit(0)).cast("bigint").alias("last_file_no"))
    return stamped, counter
