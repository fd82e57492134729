"""Column expressions that read the text cells of vendor bar files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value", compared after trimming and lower-casing.
NULL_WORDS = ["", "nan", "null", "n/a", "na", "none"]

# Date-cell texts of header lines (ticker line, empty "Date" line, price line).
HEADER_WORDS = ["ticker", "date", "price"]

# Characters trimmed from both ends of a cell.
WHITE_SPACE = " \t\n\r\f\u000b"

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (not only blanks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def null_word(trimmed: Column) -> Column:
    """True when a trimmed cell is missing or holds one of ``NULL_WORDS``."""
    return trimmed.isNull() | F.lower(trimmed).isin(NULL_WORDS)


def trimmed_decimal_ok(trimmed: Column) -> Column:
    return null_word(trimmed) | F.coalesce(trimmed.rlike(DECIMAL_PATTERN), F.lit(False))


def trimmed_whole_ok(trimmed: Column) -> Column:
    """True for a NULL word or a whole number that fits a bigint."""
    return null_word(trimmed) | trimmed_whole(trimmed).isNotNull()


def trimmed_decimal(trimmed: Column) -> Column:
    return F.when(~null_word(trimmed) & trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))


def trimmed_whole(trimmed: Column) -> Column:
    integer_part = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1)
    return F.when(~null_word(trimmed) & trimmed.rlike(WHOLE_PATTERN),
                  integer_part.try_cast("bigint"))


def trimmed_leading_date(trimmed: Column) -> Column:
    """The calendar day a date cell starts with, or NULL when it does not.

    ``2025-04-01`` and ``2025-04-01 00:00:00`` both give 2025-04-01; cut-short
    or impossible dates (``2025-0``, ``2025-02-30``) give NULL.
    """
    return F.when(trimmed.rlike(DATE_PREFIX_PATTERN),
                  F.try_to_date(F.substring(trimmed, 1, 10), "yyyy-MM-dd"))
