"""Keyword search, relevance top-k, fetch by ID and author search."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citespark.functions import search as S
from citespark.functions.ids import clean_id
from citespark.functions.names import LABELS, NONE_LISTED
from citespark.functions.text import lower_strip
from citespark.session import materialized

DEFAULT_MAX_RETURNS = 200_000
#: One character that is neither a word character nor white space.
MARK = r"[^\p{L}\p{N}_\s]"


def _as_date(d: str | dt.date) -> dt.date:
    if isinstance(d, dt.date):
        return d
    text = str(d).strip().replace("/", "-")
    return dt.date.fromisoformat(text)


def scored(papers: DataFrame, keyword: str) -> DataFrame:
    """Attach ``score``: whole-word phrase occurrences in title, abstract, keywords."""
    pattern = S.phrase_pattern(S.normalize_keyword(keyword))
    return papers.withColumn("score", S.score("title", "abstract", "keywords", pattern))


def search_papers(papers: DataFrame, keyword: str, start, end) -> DataFrame:
    """Records matching the keyword phrase with ``start <= pubdate <= end``.

    The date predicate comes first so that it reaches the scan; the regular
    expression only runs on rows inside the range.
    """
    lo, hi = _as_date(start), _as_date(end)
    if lo > hi:
        raise ValueError("start date is after end date")
    in_range = papers.where(F.col("pubdate").between(F.lit(lo), F.lit(hi)))
    return scored(in_range, keyword).where(F.col("score") > 0)


def best_score_per_paper(matches: DataFrame) -> DataFrame:
    """One row per non-null pmid with its highest score (partial aggregate)."""
    return (matches.where(F.col("pmid").isNotNull())
            .groupBy("pmid").agg(F.max("score").alias("score")))


def top_matches(papers: DataFrame, keyword: str, start, end,
                max_returns: int = DEFAULT_MAX_RETURNS) -> DataFrame:
    """The ``max_returns`` most relevant matches, ties to the lower pmid, ranked 1..n.

    The matches are sorted in ranges, so no task gathers the result.
    """
    if max_returns < 1:
        raise ValueError("max_returns must be at least 1")
    return rank_matches(search_papers(papers, keyword, start, end), max_returns)


def rank_matches(matches: DataFrame, max_returns: int) -> DataFrame:
    """``rank``, ``pmid``, ``score`` of the best ``max_returns`` scored matches.

    Papers are dealt out in ranges of the final order and numbered inside each
    range; the sizes of the ranges before it give the rest of the rank.
    """
    order = (F.desc("score"), F.asc("pmid"))
    ranges = best_score_per_paper(matches).repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = materialized(ranges, "ranked-matches")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return (ranges.join(starts.where(F.col("_before") < max_returns), "_range")
            .select(rank.cast("int").alias("rank"), "pmid", "score").where(F.col("rank") <= max_returns))


def fetch_by_ids(papers: DataFrame, ids: DataFrame, id_col: str = "pmid_text",
                 list_col: str | None = "list_id") -> DataFrame:
    """Records for each requested ID list; invalid IDs are ignored.

    IDs are cleaned, de-duplicated per list, and equi-joined to the records
    on ``pmid`` (broadcast when the request side is small, else sort-merge).
    """
    keys = [list_col] if list_col else []
    wanted = requested_ids(ids, id_col, list_col)
    return wanted.join(papers, "pmid").select(*keys, *papers.columns)


def requested_ids(ids: DataFrame, id_col: str = "pmid_text", list_col: str | None = "list_id") -> DataFrame:
    """Distinct ``(list, pmid)`` of the valid requested IDs."""
    keys = [list_col] if list_col else []
    return (ids.select(*keys, clean_id(F.col(id_col)).alias("pmid"))
            .where(F.col("pmid").isNotNull()).distinct())


# ---------------------------------------------------------------- authors

_TERMS = (("any_nm", ("first", "last", "initials")), ("first_nm", ("first",)),
          ("last_nm", ("last",)), ("initials_nm", ("initials",)))


def _like_pattern(term: Column) -> Column:
    """``%term%`` with backslashes made literal; '%' and '_' stay wildcards."""
    return F.concat(F.lit("%"), F.replace(term, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def _term_rows(queries: DataFrame) -> DataFrame:
    """One row per (query, field, pattern) for every present term, in one scan."""
    entries = [F.struct(F.lit(field).alias("field"), lower_strip(term).alias("term"))
               for term, fields in _TERMS for field in fields]
    return queries.select("query_id", F.inline(F.array(*entries))).where(F.col("term").isNotNull())


def _grams(text: Column, n: int) -> Column:
    """All substrings of ``n`` characters of the text, from one regular
    expression with a look-ahead group (it may add a few pieces that start
    inside a surrogate pair; no probe equals those)."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)


def _probe(term: Column) -> Column:
    """A literal substring every match must contain: up to 3 characters taken
    from the longest wildcard-free piece of the term, or '' if there is none."""
    pieces = F.split(term, "[%_]")
    longest = F.aggregate(pieces, F.lit(""), lambda acc, p: F.when(F.length(p) > F.length(acc), p).otherwise(acc))
    return F.substring(longest, 1, 3)


def _holds(value: Column, term: Column) -> Column:
    """Whether the value contains the term; only wildcards need a pattern."""
    return F.when(F.regexp_like(term, F.lit("[%_]")), F.like(value, _like_pattern(term))).otherwise(F.contains(value, term))


def _askers(names: DataFrame, present: DataFrame) -> DataFrame:
    """The queries that each value of a name field answers: ``field``, ``value``, ``asked``.

    The substring test has no equality key, so candidates are found with an
    n-gram equi-join: each term contributes one literal probe of up to three
    characters, and each distinct value is expanded into its 1-, 2- and
    3-character grams plus the empty gram, which terms of wildcards alone probe
    with.  The exact test is applied to the candidates.  ``asked`` holds each query
    with its terms on the fields before this one.
    """
    values = names.select(F.inline(_name_fields())).where(F.col("value").isNotNull()).distinct()
    grams = values.select("*", F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), *[_grams(F.col("value"), n) for n in (1, 2, 3)]))).alias("probe"))
    terms = present.select("field", "term").distinct().withColumn("probe", _probe(F.col("term")))
    hits = grams.join(terms, ["field", "probe"]).where(_holds(F.col("value"), F.col("term"))).select("field", "value", "term")
    whole = present.groupBy("query_id").agg(F.collect_set(F.struct("field", "term")).alias("terms"))
    asked = present.join(whole, "query_id").select("query_id", "field", "term", F.filter("terms", lambda t: t["field"] < F.col("field")).alias("earlier"))
    return hits.join(asked, ["field", "term"]).groupBy("field", "value").agg(F.collect_set(F.struct("query_id", "earlier")).alias("asked"))


def _name_fields() -> Column:
    return F.array(*[F.struct(F.lit(f).alias("field"), F.lower(F.col(f)).alias("value")) for f in ("first", "last", "initials")])


def match_authors(authors: DataFrame, queries: DataFrame) -> DataFrame:
    """Authors matching each query's terms: OR over present terms, SQL LIKE on
    the lowercased field (``%``, ``_`` wildcards), no terms matching everyone.
    Label names never match.

    ``authors`` may have further columns, such as each author's papers, and all are
    kept.  Terms are compared with the distinct values of the name fields.  Only
    then are the rows joined to the queries of their values, so the result, which
    grows with authors times queries, is neither shuffled nor sorted.  A query that
    matches several fields of a row is taken at the first of them.
    """
    eligible = materialized(authors.where(~F.col("last").isin(*LABELS) | F.col("last").isNull()), "searched-authors")
    present = _term_rows(queries)
    no_terms = queries.select("query_id").distinct().join(present.select("query_id"), "query_id", "left_anti")
    askers = materialized(_askers(eligible, present), "asked-names")
    found = (eligible.select("*", F.inline(_name_fields())).join(askers, ["field", "value"])
             .select(*eligible.columns, F.inline("asked")))
    value = {f: F.lower(F.col(f)) for f in ("first", "initials")}
    met = F.exists("earlier", lambda t: F.coalesce(_holds(F.when(t["field"] == "first", value["first"]).otherwise(value["initials"]), t["term"]), F.lit(False)))
    found = found.where((F.size("earlier") == 0) | ~met)
    columns = ["query_id", *eligible.columns]
    return found.select(*columns).unionByName(eligible.crossJoin(no_terms).select(*columns))


def author_papers(authors: DataFrame, pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Every paper of every given author: two inner equi-joins.

    The columns of ``authors`` are kept.  To search, list the papers first and match
    the listed rows, so that only authors and papers are shuffled.  Labels never
    match, so the pairs of 'None Listed' (one per paper without authors, the most
    frequent name by far) are dropped before the shuffle.
    """
    return (authors.join(pairs.where(F.col("fullname") != F.lit(NONE_LISTED)), "fullname")
            .join(papers, "pmid")
            .select(*authors.columns, "firstauthor", *papers.columns))


def search_authors(rows: DataFrame) -> DataFrame:
    """One row per author, and per query if there are any: lowest pmid, first-author rows before others.

    A ``min`` over a struct keyed by (pmid, not firstauthor) is a partial
    aggregate, so prolific authors are reduced on the map side.
    """
    keys = [c for c in ("query_id", "fullname") if c in rows.columns]
    payload = [c for c in rows.columns if c not in (*keys, "pmid", "firstauthor")]
    best = (rows.groupBy(*keys)
            .agg(F.min(F.struct(F.col("pmid").alias("_pmid"), (~F.col("firstauthor")).alias("_notfirst"),
                                *[F.col(c) for c in payload])).alias("b")))
    return best.select(*keys, (~F.col("b._notfirst")).alias("firstauthor"),
                       F.col("b._pmid").alias("pmid"), *[F.col(f"b.{c}").alias(c) for c in payload])


# ---------------------------------------------------------------- many requests

def request_matches(papers: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct ``(request_id, pmid)`` for every paper each request matches.

    ``requests`` has ``request_id``, a normalized ``keyword`` and dates
    ``start``/``end``.  Matching is the keyword rule of :func:`search_papers`.
    Each distinct keyword is searched once, and a paper's matching dates are listed
    for it.  Requests are joined to these lists by keyword in the last step, so the
    result, which grows with requests times papers, is neither shuffled nor sorted,
    unless request ids repeat.
    """
    # That module builds on this one.
    from citespark.operators.phrases import phrase_scores

    docs = papers.where(F.col("pmid").isNotNull() & F.col("pubdate").isNotNull())
    requests = materialized(requests.select("request_id", "keyword", "start", "end"), "requests")
    dated = phrase_scores(docs, requests, ["pmid", "pubdate"]).groupBy("keyword", "pmid").agg(F.collect_set("pubdate").alias("dates"))
    found = dated.join(requests, "keyword").where(F.exists("dates", lambda d: d.between(F.col("start"), F.col("end")))).select("request_id", "pmid")
    repeated = requests.groupBy("request_id").count().where("count > 1")
    return found if repeated.isEmpty() else found.distinct()
