"""Text clean-up for codes, descriptions and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code(col: Column | str) -> Column:
    """Codes arrive space-padded and in mixed case: compare them trimmed and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def clean_text(col: Column | str, sentinel: str = "NULL") -> Column:
    """Null or the exact sentinel text becomes empty; CR, LF and tab become
    spaces; the result is trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.translate(c, "\r\n\t", "   ")
    trimmed = F.trim(spaced)
    return F.when(c.isNull() | (trimmed == F.lit(sentinel)), F.lit("")).otherwise(trimmed)


def clean_number(col: Column | str) -> Column:
    """Expand E-notation exactly and put ``0`` before a leading point.

    Text that is a number prints as a plain decimal; null or a malformed
    exponent gives empty; any other text passes through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    has_exp = t.rlike("^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[eE][+-]?[0-9]+$")
    looks_exp = t.rlike("[0-9.][eE]")
    expanded = F.regexp_replace(
        F.regexp_replace(F.try_cast(t, "decimal(38,18)").cast("string"), "0+$", ""), "[.]$", "")
    lead_point = F.regexp_replace(t, r"^([+-]?)[.]", "${1}0.")
    return (F.when(c.isNull(), F.lit(""))
            .when(has_exp, F.coalesce(expanded, F.lit("")))
            .when(looks_exp & t.rlike("^[+-]?[0-9.]+[eE]"), F.lit(""))
            .otherwise(lead_point))


def normalise_invoice_no(col: Column | str, for_file_name: bool = False) -> Column:
    """Strip ``CN10/`` then ``UK10/``, drop the 6th and 7th characters and keep 10.

    ``UK10/12345/0678901`` → ``1234567890``.  For file names ``/`` becomes ``-``.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(F.regexp_replace(c, "^CN10/", ""), "^UK10/", "")
    squeezed = F.concat(F.substring(stripped, 1, 5), F.substring(stripped, 8, 1 << 20))
    out = F.substring(squeezed, 1, 10)
    return F.translate(out, "/", "-") if for_file_name else out


def split_fields(col: Column | str, sep: str) -> Column:
    """Split a delimited line with no quoting; empty fields are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in ".^$|?*+()[]{}\\" else ch for ch in sep)


def field(arr: Column, index_1based: int) -> Column:
    """The n-th field (1-based) of a split line, or null when missing."""
    return F.try_element_at(arr, F.lit(index_1based))
