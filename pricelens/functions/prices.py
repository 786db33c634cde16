"""The project's price parsers.

Shops publish prices as free text ("1,299.00 Dhs", "£19.90", "189.00 - 302.40",
"N/A").  Different stages of the platform parse them differently and the
differences are part of the behaviour, so each parser is kept separately.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import strip_edges

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
FIRST_NUMBER = r"\d+(?:\.\d+)?"
SIGNED_NUMBER_COMMA_OR_DOT = r"-?\d+(?:[.,]\d+)?"
# Texts that the analysis reader treats as "no value".
NULL_WORDS = ["", "none", "null", "n/a", "nan"]
# Texts that the catalogue reader treats as "no value".
SAFE_FLOAT_NULL_WORDS = ["N/A", "NA", "NULL"]


def _lit_re(pattern: str) -> Column:
    return F.lit(pattern)


def first_number(c: Column) -> Column:
    """First run of digits with an optional '.digits', as double; sign ignored.

    "1,299.99" gives 1.0 and "189.00 - 299.00" gives 189.0.
    """
    return F.regexp_substr(c, _lit_re(FIRST_NUMBER)).try_cast("double")


def whole_cast(c: Column) -> Column:
    """The whole (trimmed) text as a plain decimal number, else null."""
    s = strip_edges(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def clean_number(c: Column) -> Column:
    """Analysis reader: drop all spaces, first signed number, comma as decimal point."""
    s = F.regexp_replace(c, r"(?U)\s", "")
    num = F.regexp_substr(s, _lit_re(SIGNED_NUMBER_COMMA_OR_DOT))
    return F.when(
        ~F.lower(s).isin(NULL_WORDS),
        F.regexp_replace(num, ",", ".").try_cast("double"),
    )


def safe_float(c: Column) -> Column:
    """Catalogue reader: remove ',', '$' and 'DH', then parse the whole text."""
    s = strip_edges(c)
    s = strip_edges(F.replace(F.replace(F.replace(s, F.lit(","), F.lit("")), F.lit("$"), F.lit("")),
                              F.lit("DH"), F.lit("")))
    return F.when(
        ~F.upper(s).isin(SAFE_FLOAT_NULL_WORDS) & s.rlike(PLAIN_DECIMAL),
        s.try_cast("double"),
    )


def thousands_number(c: Column) -> Column:
    """Remove thousands separators (',') then take the first number."""
    return first_number(F.regexp_replace(c, ",", ""))


def first_number_text(c: Column) -> Column:
    """First number anywhere in a text (stars, discounts), as double."""
    return first_number(c)
