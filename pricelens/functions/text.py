"""Text cleaning used across the catalogue, analysis and ingest jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix that one shop appends to every listing title.
NEW_WINDOW_SUFFIX = "Opens in a new window or tab"

# Accented letters and their plain forms, used for accent folding of shop
# text (French and Spanish product names), in Unicode order.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"


def strip_edges(c: Column) -> Column:
    """Trim any white space (the no-break space included) at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column, unicode: bool = True) -> Column:
    """Every run of white space to one space.

    ``unicode`` counts the no-break space and other Unicode spaces as white
    space (as Python's ``str.split`` does); otherwise only ASCII white space.
    """
    return F.regexp_replace(c, r"(?U)\s+" if unicode else r"\s+", " ")


def clean_title(name: Column) -> Column:
    """Display title: the shop suffix removed (exact case), trimmed."""
    return F.trim(F.replace(name, F.lit(NEW_WINDOW_SUFFIX), F.lit("")))


def clean_name_key(name: Column) -> Column:
    """Grouping key of a title: suffix removed in any case, trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?i)opens in a new window or tab", "")))


def first_token(c: Column, default: str = "unknown") -> Column:
    """First white-space separated word, or ``default`` when there is none."""
    tok = F.element_at(F.split(strip_edges(c), r"(?U)\s+"), 1)
    return F.when(F.coalesce(tok, F.lit("")) != "", tok).otherwise(F.lit(default))


def blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def clean_key(c: Column) -> Column:
    """Matching key: white-space runs to one space, trimmed, lower; '' to null."""
    k = F.lower(strip_edges(collapse_ws(c)))
    return F.when(k != "", k)


def fold_accents(c: Column) -> Column:
    """Lower case and map accented Latin letters to their plain forms."""
    return F.translate(F.lower(c), ACCENTED, PLAIN)


def folded(c: Column) -> Column:
    """Lower case, accents removed, white-space runs to one space, trimmed."""
    return strip_edges(collapse_ws(fold_accents(c)))
