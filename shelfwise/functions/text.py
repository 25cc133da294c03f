"""Text rules: code trimming, name cleaning and accent folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c) -> Column:
    """A source code with its space padding removed (spaces only, as the source pads with spaces)."""
    return F.btrim(_col(c))


def clean_name(c) -> Column:
    """A display name trimmed of all surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


# Accented capitals and lower-case letters of Spanish and Portuguese text, and
# their unaccented forms, position by position.
ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇáàâäãéèêëíìîïóòôöõúùûüñç"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUNCaaaaaeeeeiiiiooooouuuunc"


def fold(c) -> Column:
    """Upper-cased text without accents and with runs of white space collapsed to one space."""
    t = F.translate(_col(c), ACCENTED, UNACCENTED)
    t = F.regexp_replace(t, r"\p{M}", "")
    return F.btrim(F.regexp_replace(F.upper(t), r"\s+", " "))
