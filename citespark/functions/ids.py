"""Identifier and address validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citespark.functions.text import strip

MAX_PMID = 99_999_999


def clean_id(text: str | Column) -> Column:
    """Stripped digit-only text read as an integer, kept when 1 to 99,999,999."""
    t = strip(text)
    value = F.when(t.rlike(r"^[0-9]+\z"),
                   F.regexp_replace(t, r"^0+(?=[0-9])", "").try_cast("decimal(38,0)"))
    return F.when((value >= 1) & (value <= MAX_PMID), value.cast("bigint"))


#: Characters allowed in one dot-separated atom of an address's local part.
_ATOM = r"[a-z0-9!#$%&'*+/=?^_`{|}~-]+"
#: A domain label: ASCII letters, digits and hyphens, no hyphen at either end.
_LABEL = r"[a-z0-9](?:[a-z0-9-]*[a-z0-9])?"
EMAIL = rf"^{_ATOM}(?:\.{_ATOM})*@{_LABEL}(?:\.{_LABEL})+\z"


def clean_email(text: str | Column) -> Column:
    """Stripped, lowercased address when well formed, else null."""
    given = strip(text)
    e = F.lower(given)
    # Some other letters, such as the Kelvin sign, become ASCII in lower case.
    ascii_only = given.rlike(r"^[\x00-\x7F]*\z")
    return F.when(F.coalesce(ascii_only & e.rlike(EMAIL), F.lit(False)), e)
