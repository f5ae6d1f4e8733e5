"""Date rules: partial citation dates, free-text dates and loose request dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citespark.functions.text import col, lower_strip, strip

#: Month abbreviations and the four seasons (spring, summer, fall, winter) with
#: the month number each one stands for.
MONTH_WORDS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "spr": 3, "sum": 6, "fal": 9, "win": 11,
}


def _month_map() -> Column:
    return F.create_map(*[x for k, v in MONTH_WORDS.items() for x in (F.lit(k), F.lit(v))])


def is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def days_in_month(year: Column, month: Column) -> Column:
    return (F.when(month == 2, F.when(is_leap(year), 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def month_number(month: str | Column) -> Column:
    """A month word, season or number 1-12 (leading zero allowed), else null.

    The whole stripped, lowercased value must match: ``march`` is not ``mar``.
    """
    m = lower_strip(month)
    return (F.when(m.rlike(r"^(0?[1-9]|1[0-2])\z"), m.try_cast("int"))
            .otherwise(F.try_element_at(_month_map(), m)))


def four_digit_year(year: str | Column) -> Column:
    y = strip(year)
    return F.when(y.rlike(r"^[0-9]{4}\z") & (y != "0000"), y.try_cast("int"))


def assemble_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Date from Year, Month and Day parts.

    The year must be four digits, else the result is null.  A month that is
    not recognised becomes January and then the day is ignored; a day that is
    not a real day of that month becomes the 1st.
    """
    y = four_digit_year(year)
    m = month_number(month)
    d_text = strip(day)
    d = F.when(d_text.rlike(r"^[0-9]{1,9}\z"), d_text.try_cast("int"))
    day_ok = m.isNotNull() & d.isNotNull() & (d >= 1) & (d <= days_in_month(y, m))
    return F.when(y.isNotNull(), F.make_date(y, F.coalesce(m, F.lit(1)),
                                              F.when(day_ok, d).otherwise(F.lit(1))))


def medline_date(text: str | Column) -> Column:
    """Date from free text such as ``2019 Dec-2020 Jan`` or ``Spring 2020``.

    The first run of four digits is the year; the first three letters of the
    first word give the month (or season), else January; the day is the 1st.
    """
    t = col(text)
    year = F.regexp_extract(t, r"([0-9]{4})", 1)
    word = F.lower(F.substring(F.regexp_extract(t, r"(\p{L}+)", 1), 1, 3))
    month = F.coalesce(F.try_element_at(_month_map(), word), F.lit(1))
    return F.when((year != "") & (year != "0000"), F.make_date(year.try_cast("int"), month, F.lit(1)))


#: Loose year-month-day text: four digits, then lazily any run of characters
#: from space to '/', one or two digits, again such a run, one or two digits.
LOOSE_DATE = r"^([0-9]{4})[ -/]*?([0-9]{1,2})[ -/]*?([0-9]{1,2})\z"


def clean_date_text(text: str | Column) -> Column:
    """Loose date text to ``YYYY/MM/DD`` when it is a real calendar date, else null."""
    t = col(text)
    ok = t.rlike(LOOSE_DATE)
    y = F.regexp_extract(t, LOOSE_DATE, 1).try_cast("int")
    m = F.regexp_extract(t, LOOSE_DATE, 2).try_cast("int")
    d = F.regexp_extract(t, LOOSE_DATE, 3).try_cast("int")
    valid = (ok & (y >= 1) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= days_in_month(y, m)))
    return F.when(F.coalesce(valid, F.lit(False)),
                  F.format_string("%04d/%02d/%02d", y, m, d))
