"""Monthly publication series and their summary statistics.

A series has one row per month (``month DATE, n_papers BIGINT``).  Its length
is bounded by the calendar span, not by the number of papers, so the global
statistics below run on a few hundred rows whatever the corpus size.  The
expensive part, counting distinct papers per month, is a two-level partial
aggregation that never gathers one month's papers in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.operators.search import _as_date

BAND_Z = 1.96
HIST_BINS = 20
HIST_RANGE = (1, 24)


def filter_dates(papers: DataFrame, start, end) -> DataFrame:
    """Records with ``start <= pubdate <= end``; null dates drop out."""
    return papers.where(F.col("pubdate").between(F.lit(_as_date(start)), F.lit(_as_date(end))))


def filter_journals(papers: DataFrame, journals: list[str] | None) -> DataFrame:
    """Records whose journal equals a listed name exactly; an empty list keeps all."""
    if not journals:
        return papers
    return papers.where(F.col("journal").isin(*journals))


def filter_author_count(papers: DataFrame, lo: int, hi: int) -> DataFrame:
    """Records with ``lo <= numauthors <= hi``."""
    return papers.where(F.col("numauthors").between(lo, hi))


def filter_languages(papers: DataFrame, languages: list[str] | None) -> DataFrame:
    """Records with at least one language exactly equal to a chosen name."""
    if not languages:
        return papers
    chosen = F.array(*[F.lit(x) for x in languages])
    return papers.where(F.coalesce(F.arrays_overlap(F.col("language"), chosen), F.lit(False)))


def monthly_counts(papers: DataFrame, date_col: str = "pubdate", id_col: str = "pmid") -> DataFrame:
    """Distinct papers per calendar month; rows without date or id are not counted."""
    return (papers.where(F.col(date_col).isNotNull() & F.col(id_col).isNotNull())
            .select(F.trunc(date_col, "month").alias("month"), F.col(id_col).alias("_id"))
            .distinct()
            .groupBy("month").agg(F.count("*").alias("n_papers")))


def _month_range(lo: Column, hi: Column) -> Column:
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month")))


def fill_months(counts: DataFrame, start=None, end=None) -> DataFrame:
    """Zero rows for empty months over ``[month(start), month(end)]``, or over
    the observed span when no dates are given (then no papers means no rows)."""
    if start is not None and end is not None:
        lo = F.trunc(F.lit(_as_date(start)), "month")
        hi = F.trunc(F.lit(_as_date(end)), "month")
        bounds = counts.sparkSession.range(1).select(lo.alias("lo"), hi.alias("hi"))
    else:
        bounds = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(F.explode(_month_range(F.col("lo"), F.col("hi"))).alias("month"))
    return (months.join(counts, "month", "left")
            .select("month", F.coalesce("n_papers", F.lit(0)).cast("bigint").alias("n_papers")))


def trim_months(series: DataFrame) -> DataFrame:
    """Drop leading and trailing zero months; an all-zero series is unchanged.

    The first and last non-zero months come from one scalar subquery over
    the (calendar-bounded) series.
    """
    edges = series.agg(F.struct(F.min(F.when(F.col("n_papers") > 0, F.col("month"))).alias("lo"),
                                F.max(F.when(F.col("n_papers") > 0, F.col("month"))).alias("hi"))).scalar()
    keep = edges["lo"].isNull() | F.col("month").between(edges["lo"], edges["hi"])
    return series.where(keep).select("month", "n_papers")


def describe_months(series: DataFrame) -> DataFrame:
    """months, mean, sample deviation, min, exact quartiles, max."""
    n = F.col("n_papers")
    q = F.percentile(n.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = series.agg(F.count("*").alias("months"), F.avg(n.cast("double")).alias("mean"),
                       F.stddev_samp(n.cast("double")).alias("std"), F.min(n).alias("min"),
                       q.alias("_q"), F.max(n).alias("max"))
    return stats.select("months", "mean", "std", "min", F.col("_q")[0].alias("q1"),
                        F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max")


def range_summary(series: DataFrame) -> DataFrame:
    """First and last month, total papers, and the caption made of them."""
    s = series.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                   F.sum("n_papers").cast("bigint").alias("total"))
    caption = F.concat(F.lit("Articles between "), F.date_format("first_month", "MMMM yyyy"),
                       F.lit(" -- "), F.date_format("last_month", "MMMM yyyy"), F.lit(": "),
                       F.format_number(F.col("total"), 0), F.lit(" articles"))
    return s.where(F.col("first_month").isNotNull()).select("*", caption.alias("caption"))


def trend_band(series: DataFrame, z: float = BAND_Z) -> DataFrame:
    """Each month with the series mean and ``mean +/- z*std``, clamped to [0, max]."""
    n = F.col("n_papers")
    stats = series.agg(F.struct(F.avg(n.cast("double")).alias("mean"),
                                F.stddev_samp(n.cast("double")).alias("std"),
                                F.max(n).alias("max"))).scalar()
    low = F.when(stats["std"].isNotNull(), F.greatest(stats["mean"] - z * stats["std"], F.lit(0.0)))
    high = F.when(stats["std"].isNotNull(), F.least(stats["mean"] + z * stats["std"],
                                                     stats["max"].cast("double")))
    return series.select("month", "n_papers", stats["mean"].alias("mean"), low.alias("low"), high.alias("high"))


def box_stats(series: DataFrame) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier months.

    The quartiles and then the whiskers are scalar subqueries over the
    (calendar-bounded) series.
    """
    n = F.col("n_papers")
    quart = series.agg(F.percentile(n.cast("double"), F.array(F.lit(0.25), F.lit(0.75)))).scalar()
    q1, q3 = quart[0], quart[1]
    iqr = q3 - q1
    whiskers = series.agg(F.struct(F.min(F.when(n >= q1 - 1.5 * iqr, n)).alias("lower"),
                                   F.max(F.when(n <= q3 + 1.5 * iqr, n)).alias("upper"))).scalar()
    outlier = (n < whiskers["lower"]) | (n > whiskers["upper"])
    return series.select("month", "n_papers", q1.alias("q1"), q3.alias("q3"),
                         whiskers["lower"].alias("lower_whisker"), whiskers["upper"].alias("upper_whisker"),
                         F.coalesce(outlier, F.lit(False)).alias("is_outlier"))


def count_histogram(series: DataFrame, bins: int = HIST_BINS,
                    bin_range: tuple[float, float] | None = HIST_RANGE) -> DataFrame:
    """Months per equal-width bin of ``n_papers``; the last bin is closed on the
    right, values outside the range are ignored, empty bins count 0.  With
    ``bin_range=None`` the observed range is used.
    """
    spark = series.sparkSession
    n = F.col("n_papers").cast("double")
    if bin_range is None:
        r = series.agg(F.struct(F.min(n).alias("lo"), F.max(n).alias("hi"))).scalar()
        lo, hi = r["lo"], r["hi"]
    else:
        lo, hi = F.lit(float(bin_range[0])), F.lit(float(bin_range[1]))
    span = hi - lo
    raw = F.floor((n - lo) * bins / span).cast("int") + 1
    b = (F.when(span <= 0, F.when(n == lo, F.lit(1)))
         .when((n < lo) | (n > hi), F.lit(None))
         .when(n == hi, F.lit(bins)).otherwise(raw))
    counted = (series.select(b.alias("bin"))
               .where(F.col("bin").isNotNull()).groupBy("bin").agg(F.count("*").alias("n_months")))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select("bin", (lo + (F.col("bin") - 1) * span / bins).alias("lo"),
                         F.when(F.col("bin") == bins, hi)
                         .otherwise(lo + F.col("bin") * span / bins).alias("hi"))
    return (edges.join(counted, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("n_months", F.lit(0)).cast("bigint").alias("n_months")))


def conflicting_ids(papers: DataFrame) -> DataFrame:
    """IDs whose records carry two or more distinct dates (null is a value)."""
    per_date = papers.where(F.col("pmid").isNotNull()).groupBy("pmid", "pubdate").agg(F.lit(1).alias("_one"))
    return (per_date.groupBy("pmid").agg(F.count("*").alias("n_dates"))
            .where(F.col("n_dates") >= 2))


def journal_paper_counts(papers: DataFrame) -> DataFrame:
    """Per non-null journal: distinct papers, first and last publication date.

    The distinct count is planned as a two-level aggregation keyed first by
    (journal, pmid), so one dominant journal is spread over many tasks.
    """
    return (papers.where(F.col("journal").isNotNull())
            .groupBy("journal")
            .agg(F.count_distinct("pmid").alias("n_papers"), F.min("pubdate").alias("first_date"),
                 F.max("pubdate").alias("last_date")))


def facet_values(papers: DataFrame) -> DataFrame:
    """Filter domains as ``(facet, value)`` text rows, in one pass over the records.

    ``papers`` must carry ``numauthors`` and translated languages.  Every
    record emits its month (for the first and last month), author count,
    journal and languages as facet entries; one grouping by (facet, key)
    with map-side partial aggregation reduces them, so the three one-row
    facets cost one partial row per task and the records are read once.
    """
    none_date, none_int = F.lit(None).cast("date"), F.lit(None).cast("int")

    def entry(facet: str, key: Column, d: Column = none_date, n: Column = none_int) -> Column:
        return F.struct(F.lit(facet).alias("facet"), key.cast("string").alias("key"),
                        d.alias("d"), n.alias("n"))

    month = F.trunc("pubdate", "month")
    entries = F.concat(
        F.array(entry("first_month", F.lit(""), d=month), entry("last_month", F.lit(""), d=month),
                entry("max_authors", F.lit(""), n=F.col("numauthors").cast("int")),
                entry("journal", F.col("journal"))),
        F.transform(F.coalesce(F.col("language"), F.array().cast("array<string>")),
                    lambda lang: entry("language", lang)))
    # The outer generator keeps the optimizer from pushing an inferred
    # non-empty test, with the whole record expression, below the projection.
    grouped = (papers.select(F.inline_outer(entries)).where(F.col("facet").isNotNull())
               .groupBy("facet", "key")
               .agg(F.min("d").alias("lo"), F.max("d").alias("hi"), F.max("n").alias("mx")))
    value = (F.when(F.col("facet") == "first_month", F.date_format("lo", "yyyy-MM-dd"))
             .when(F.col("facet") == "last_month", F.date_format("hi", "yyyy-MM-dd"))
             .when(F.col("facet") == "max_authors", F.col("mx").cast("string"))
             .otherwise(F.col("key")))
    return grouped.select("facet", value.alias("value")).where(F.col("value").isNotNull())


__all__ = ["filter_dates", "filter_journals", "filter_author_count", "filter_languages",
           "monthly_counts", "fill_months", "trim_months", "describe_months", "range_summary",
           "trend_band", "box_stats", "count_histogram", "conflicting_ids", "facet_values",
           "journal_paper_counts"]


def trend_cube(prepared: DataFrame) -> DataFrame:
    """Papers per month, journal, author count and set of languages, as a summary for all filter choices.

    ``prepared`` are records with counted authors and named languages.  A paper whose
    records differ counts in each of their combinations; records without a pmid or a
    date are left out.
    """
    names = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("language", F.array().cast("array<string>")))))
    rows = prepared.where("pmid is not null and pubdate is not null").select(
        F.trunc("pubdate", "month").alias("month"), "journal", "numauthors", names.alias("languages"), "pmid")
    return rows.distinct().groupBy("month", "journal", "numauthors", "languages").agg(F.count("*").alias("n_papers"))


def cube_counts(cube: DataFrame, months=None, journals=None, num_authors=None, languages=None) -> DataFrame:
    """Monthly counts of the papers that pass a choice of filters, from the summary alone.

    ``months`` and ``num_authors`` are inclusive ranges.  A paper in several of the
    chosen languages counts once.
    """
    rows = cube.withColumnsRenamed({"month": "pubdate", "languages": "language"})
    if months is not None:
        rows = filter_dates(rows, *months)
    rows = filter_journals(rows, journals)
    if num_authors is not None:
        rows = filter_author_count(rows, *num_authors)
    return filter_languages(rows, languages).groupBy(F.col("pubdate").alias("month")).agg(F.sum("n_papers").alias("n_papers"))
