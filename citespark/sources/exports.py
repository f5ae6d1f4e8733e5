"""Typing of interchange rows: fifteen text cells to a typed paper record."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.functions.literals import decode_authors, decode_keywords, decode_string_list
from citespark.functions.text import blank_to_null
from citespark.schemas import PAPER_COLUMNS

_INTEGRAL = r"^[+-]?[0-9]+(\.0*)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def integer_cell(c: str) -> Column:
    """Integer text (``12`` or ``12.0``) to a long; anything else is null."""
    x = F.col(c)
    return F.when(x.rlike(_INTEGRAL),
                  F.regexp_extract(x, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def date_cell(c: str) -> Column:
    x = F.col(c)
    return F.when(x.rlike(_ISO_DATE), F.try_to_date(x, "yyyy-MM-dd"))


def decode_nested(rows: DataFrame) -> DataFrame:
    """Python-literal text of authors, keywords and languages as arrays.

    Each column is decoded on its own: a cell that is not a literal gives
    null for that column only.  ``pmid`` is kept as the original text.
    """
    return rows.select(F.col("pmid"),
                       decode_authors(blank_to_null("authors")).alias("authors"),
                       decode_keywords(blank_to_null("keywords")).alias("keywords"),
                       decode_string_list(blank_to_null("language")).alias("language"))


def typed_papers(rows: DataFrame) -> DataFrame:
    """Interchange text rows to typed fifteen-column paper records.

    Numbers accept a zero fraction (``12.0``), dates are ``YYYY-MM-DD``,
    nested cells are decoded literals, and empty cells are null.  One output
    row per input row, in a single narrow projection.
    """
    return rows.select(*typed_columns())


@cache
def typed_columns() -> tuple[Column, ...]:
    """The fifteen typing rules, built once per process (each takes many JVM calls)."""
    cols = {
        "pmid": integer_cell("pmid"),
        "pubdate": date_cell("pubdate"),
        "authors": decode_authors(blank_to_null("authors")),
        "keywords": decode_keywords(blank_to_null("keywords")),
        "volume": integer_cell("volume"),
        "issue": integer_cell("issue"),
        "language": decode_string_list(blank_to_null("language")),
    }
    return tuple(cols.get(c, blank_to_null(c)).alias(c) for c in PAPER_COLUMNS)
