"""Cleaning jobs over parsed citations (one ``MedlineCitation`` struct per row).

All of them are narrow projections: they never shuffle, so they run at scan
speed and stream through a cluster partition by partition.

The rule columns depend only on their flag, so each is built once per process
and reused: building one takes thousands of calls into the JVM.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.functions import dates, ids, journal, names
from citespark.functions.text import lower_strip, strip

MC = "MedlineCitation"


def _mc(path: str) -> Column:
    return F.col(f"{MC}.{path}") if path else F.col(MC)


def _keep(df: DataFrame) -> list[Column]:
    """Row identity carried by every cleaning job: batch and stripped PMID text."""
    keep = [F.col(c) for c in ("batch_id",) if c in df.columns]
    return keep + [strip(_mc("PMID")).alias("pmid")]


# ---------------------------------------------------------------- dates

@cache
def journal_date() -> Column:
    p = _mc("Article.Journal.JournalIssue.PubDate")
    return dates.assemble_date(p["Year"], p["Month"], p["Day"])


@cache
def publication_date() -> Column:
    """Journal date, else the free-text MedlineDate, else the first ArticleDate."""
    p = _mc("Article.Journal.JournalIssue.PubDate")
    first_article = F.get(_mc("Article.ArticleDate"), 0)
    return F.coalesce(
        journal_date(),
        F.when(dates.four_digit_year(p["Year"]).isNull(), dates.medline_date(p["MedlineDate"])),
        dates.assemble_date(first_article["Year"], first_article["Month"], first_article["Day"]))


def assemble_dates(citations: DataFrame) -> DataFrame:
    """Date built from each citation's journal Year, Month and Day parts."""
    return citations.select(*_keep(citations), journal_date().alias("pubdate"))


def resolve_pubdates(citations: DataFrame) -> DataFrame:
    """Publication date with the free-text and article-date fallbacks."""
    return citations.select(*_keep(citations), publication_date().alias("pubdate"))


# ---------------------------------------------------------------- authors

@cache
def author_array() -> Column:
    return names.normalize_author_array(_mc("Article.AuthorList.Author"))


def normalize_authors(citations: DataFrame) -> DataFrame:
    """One row per author element: 1-based order and cleaned name parts."""
    keep = _keep(citations)
    # explode_outer then a null filter: the plain explode would make the
    # optimizer copy the whole name expression into an inferred filter.
    return (citations.select(*keep, F.explode_outer(author_array()).alias("a"))
            .where(F.col("a").isNotNull())
            .select(*[c for c in ("batch_id", "pmid") if c == "pmid" or c in citations.columns],
                    "a.order", "a.first", "a.last", "a.initials"))


# ---------------------------------------------------------------- journal

@cache
def volume_issue() -> tuple[Column, Column, Column]:
    ji = _mc("Article.Journal.JournalIssue")
    vol = journal.split_number(ji["Volume"])
    iss = journal.split_number(ji["Issue"])
    return vol, iss, journal.shared_qualifier(vol, iss)


def split_volume_issue(citations: DataFrame) -> DataFrame:
    """Volume and issue numbers and the paper's one qualifier pair."""
    vol, iss, q = volume_issue()
    return citations.select(*_keep(citations), vol["number"].alias("volume"),
                            iss["number"].alias("issue"), q["other_type"].alias("other_type"),
                            q["other_val"].alias("other_val"))


def extract_journal(citations: DataFrame) -> DataFrame:
    """Journal title, abbreviation, volume, issue, qualifier pair and journal date."""
    j = _mc("Article.Journal")
    vol, iss, q = volume_issue()
    p = _mc("Article.Journal.JournalIssue.PubDate")
    jdate = F.coalesce(journal_date(), F.when(dates.four_digit_year(p["Year"]).isNull(),
                                              dates.medline_date(p["MedlineDate"])))
    return citations.select(*_keep(citations), lower_strip(j["Title"]).alias("journal"),
                            lower_strip(j["ISOAbbreviation"]).alias("isoabbrev"),
                            vol["number"].alias("volume"), iss["number"].alias("issue"),
                            q["other_type"].alias("other_type"), q["other_val"].alias("other_val"),
                            jdate.alias("pubdate"))


# ---------------------------------------------------------------- article

@cache
def abstract_text() -> Column:
    sections = F.filter(_mc("Article.Abstract.AbstractText"), lambda s: s.isNotNull())
    return F.when(F.size(sections) > 0, F.array_join(sections, " "))


def extract_article(citations: DataFrame) -> DataFrame:
    """Lowercased stripped title, abstract sections joined by a space, languages."""
    return citations.select(*_keep(citations),
                            lower_strip(_mc("Article.ArticleTitle")).alias("title"),
                            abstract_text().alias("abstract"),
                            _mc("Article.Language").alias("language"))


@cache
def page_range() -> Column:
    pg = _mc("Article.Pagination")
    return F.when(pg.isNotNull(), journal.pages(pg["StartPage"], pg["EndPage"], pg["MedlinePgn"]))


def extract_pages(citations: DataFrame) -> DataFrame:
    """Start and end page, falling back to the free-text page string."""
    pr = page_range()
    return citations.select(*_keep(citations), pr["page_start"].alias("page_start"),
                            pr["page_end"].alias("page_end"))


@cache
def keyword_set() -> Column:
    """All keywords of all lists, stripped, lowercased, distinct and sorted."""
    # Null keyword lists are dropped before flattening (one null would make
    # the whole result null); null keywords are dropped after cleaning.
    words = F.flatten(F.array_compact(_mc("KeywordList")["Keyword"]))
    cleaned = F.array_compact(F.transform(words, lambda k: lower_strip(k)))
    return F.array_sort(F.array_distinct(cleaned))


def collect_keywords(citations: DataFrame) -> DataFrame:
    return citations.select(*_keep(citations), keyword_set().alias("keywords"))


# ---------------------------------------------------------------- validity

@cache
def valid_pmid() -> Column:
    return ids.clean_id(_mc("PMID"))


@cache
def reject_reason() -> Column:
    """First reason a parsed citation cannot become a paper record, else null."""
    p = strip(_mc("PMID"))
    return (F.when(p.isNull() | (p == ""), F.lit("missing_pmid"))
            .when(valid_pmid().isNull(), F.lit("invalid_pmid"))
            .when(_mc("Article").isNull(), F.lit("missing_article"))
            .when(_mc("Article.Journal").isNull(), F.lit("missing_journal")))


def reject_citations(citations: DataFrame) -> DataFrame:
    """Rows that cannot become paper records, each with its first reason."""
    keep = [c for c in ("batch_id", "fetched_at") if c in citations.columns]
    return (citations.select(*keep, strip(_mc("PMID")).alias("pmid"), reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def accepted_citations(citations: DataFrame) -> DataFrame:
    return citations.where(reject_reason().isNull())


@cache
def paper_record_columns() -> tuple[Column, ...]:
    """The fifteen paper-record columns computed from one citation."""
    j = _mc("Article.Journal")
    vol, iss, q = volume_issue()
    pr = page_range()
    return (
        valid_pmid().alias("pmid"),
        lower_strip(_mc("Article.ArticleTitle")).alias("title"),
        publication_date().alias("pubdate"),
        author_array().alias("authors"),
        keyword_set().alias("keywords"),
        lower_strip(j["Title"]).alias("journal"),
        lower_strip(j["ISOAbbreviation"]).alias("isoabbrev"),
        vol["number"].alias("volume"),
        iss["number"].alias("issue"),
        pr["page_start"].alias("page_start"),
        pr["page_end"].alias("page_end"),
        _mc("Article.Language").alias("language"),
        abstract_text().alias("abstract"),
        q["other_type"].alias("other_type"),
        q["other_val"].alias("other_val"),
    )


def normalize_citations(citations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted citations as fifteen-column paper records (one narrow stage)."""
    return accepted_citations(citations).select(*[F.col(c) for c in keep],
                                                *paper_record_columns())
