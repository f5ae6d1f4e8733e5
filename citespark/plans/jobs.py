"""Named jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the input tables
(``citations``, ``medline_xml``, ``paper_exports``, ``search_requests``,
``fetch_lists``, ``author_queries``, ``language_codes``) and returns the
result DataFrame.  Parameters that a caller would pass (a journal, a
keyword) are chosen here from the data itself by small Spark aggregations,
so each job exercises its operator on whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.operators import answers as Q
from citespark.operators import authors as A
from citespark.operators import citations as C
from citespark.operators import phrases as PH
from citespark.operators import related as RP
from citespark.operators import requests as R
from citespark.operators import search as S
from citespark.operators import tables as TB
from citespark.operators import trends as TR
from citespark.operators import versions as V
from citespark.plans import pipelines as P
from citespark.schemas import PAPER_COLUMNS
from citespark.session import materialized, scratch_path
from citespark.sources import csv as CSV
from citespark.sources import exports as X
from citespark.sources import xml as XML
from citespark.sources.store import read_tables

#: Date window used by the date-range jobs.
WINDOW_START = dt.date(2000, 1, 1)
WINDOW_END = dt.date(2019, 12, 31)
#: Surviving-author range used by the author-count filter.
AUTHOR_RANGE = (2, 5)
#: Language names used by the language filter.
LANGUAGES = ["English", "French"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def exports(spark: SparkSession, root: str) -> DataFrame:
    """Typed paper records of the interchange rows."""
    return X.typed_papers(table(spark, root, "paper_exports"))


def lookup(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "language_codes")


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """Typed records with counted authors and language names."""
    return P.prepared_papers(exports(spark, root), lookup(spark, root))


def rows(spark: SparkSession, root: str) -> DataFrame:
    return A.author_rows(exports(spark, root), lookup(spark, root))


def series(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled monthly series of the export over its observed span."""
    return TR.fill_months(TR.monthly_counts(exports(spark, root)))


# ---------------------------------------------------------------- parameters

def busiest_journals(papers: DataFrame, n: int) -> DataFrame:
    """The ``n`` journals with the most distinct papers (ties by name)."""
    counts = (papers.where(F.col("journal").isNotNull() & F.col("pmid").isNotNull())
              .select("journal", "pmid").distinct().groupBy("journal").count())
    return counts.orderBy(F.desc("count"), F.asc("journal")).limit(n).select("journal")


def top_keyword(papers: DataFrame) -> str:
    """The most frequent keyword (ties by text), used as the search term."""
    kw = (papers.select(F.explode("keywords").alias("k"))
          .select(F.lower(F.btrim("k")).alias("k")).where(F.col("k").rlike(r"[\p{L}\p{N}]"))
          .groupBy("k").count().orderBy(F.desc("count"), F.asc("k")).first())
    if kw is None:
        raise ValueError("the export holds no keywords to search for")
    return kw["k"]


# ---------------------------------------------------------------- export records

def fill_blanks_job(spark, root):
    out = A.fill_blanks(exports(spark, root))
    return out.select("pmid", "title", "journal", "abstract", "authors", "keywords",
                      "page_start", "page_end", "other_type", "other_val")


def resolve_missing_authors_job(spark, root):
    return A.resolve_missing_authors(A.fill_blanks(exports(spark, root))).select("pmid", "authors")


def count_authors_job(spark, root):
    return A.count_authors(A.fill_blanks(exports(spark, root))).select("pmid", "numauthors")


def explode_authors_job(spark, root):
    return A.explode_authors(exports(spark, root))


def flag_first_author_job(spark, root):
    return A.flag_first_author(A.explode_authors(exports(spark, root))).select(
        "pmid", "order", "last", "firstauthor")


def translate_languages_job(spark, root):
    return A.translate_languages(exports(spark, root), lookup(spark, root)).select("pmid", "language")


def author_rows_job(spark, root):
    return rows(spark, root)


def papers_table_job(spark, root):
    return TB.papers_from_records(prepared(spark, root))


def authors_table_job(spark, root):
    return TB.authors_table(rows(spark, root))


def pairs_table_job(spark, root):
    return TB.pairs_table(rows(spark, root))


def author_paper_counts_job(spark, root):
    return TB.author_paper_counts(TB.pairs_table(rows(spark, root)))


def coauthor_pairs_job(spark, root):
    """Which authors of the export publish together, and on how many papers."""
    return TB.coauthor_pairs(TB.with_full_name(rows(spark, root)))


def typed_exports_job(spark, root):
    return exports(spark, root)


def decode_nested_job(spark, root):
    return X.decode_nested(table(spark, root, "paper_exports"))


def write_papers_csv_job(spark, root):
    target = scratch_path(spark, "papers-csv")
    CSV.write_papers_csv(exports(spark, root), target)
    return CSV.read_papers_csv(spark, target)


def append_papers_csv_job(spark, root):
    target = scratch_path(spark, "papers-append")
    papers = exports(spark, root)
    CSV.append_papers_csv(papers, target)
    CSV.append_papers_csv(papers, target)
    return CSV.read_papers_csv(spark, target)


def load_author_store_job(spark, root):
    """Store the three tables under custom names; report each table's size."""
    target = scratch_path(spark, "author-store")
    names = {"papers": "paper_table", "authors": "author_table", "pairs": "author_paper_pairs"}
    P.load_author_store(exports(spark, root), lookup(spark, root), target, names)
    p, a, pr = read_tables(spark, target, names)
    parts = [df.agg(F.count("*").alias("n_rows")).select(F.lit(names[k]).alias("table_name"), "n_rows")
             for k, df in (("papers", p), ("authors", a), ("pairs", pr))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- author search

def _store(spark, root):
    return P.search_tables(exports(spark, root), lookup(spark, root))


def match_authors_job(spark, root):
    return S.match_authors(TB.authors_table(rows(spark, root)), table(spark, root, "author_queries"))


def author_papers_job(spark, root):
    p, a, pr = _store(spark, root)
    return S.match_authors(S.author_papers(a, pr, p), table(spark, root, "author_queries")).select(
        "query_id", "fullname", "firstauthor", "pmid", "title", "pubdate", "journal", "numauthors")


def search_authors_job(spark, root):
    p, a, pr = _store(spark, root)
    found = S.match_authors(S.search_authors(S.author_papers(a, pr, p)), table(spark, root, "author_queries"))
    return found.select("query_id", "fullname", "firstauthor", "pmid", "title", "pubdate",
                        "journal", "numauthors")


# ---------------------------------------------------------------- requests and IDs

def clean_ids_job(spark, root):
    return R.clean_ids(table(spark, root, "fetch_lists")).select("list_id", "pmid_text", "pmid")


def clean_dates_job(spark, root):
    return R.clean_dates(table(spark, root, "search_requests")).select("request_id", "start_date", "end_date")


def clean_emails_job(spark, root):
    return R.clean_emails(table(spark, root, "search_requests")).select("request_id", "email")


def validate_search_requests_job(spark, root):
    return R.validate_search_requests(table(spark, root, "search_requests")).select(
        "request_id", "keyword", "start_date", "end_date", "email", "problem")


def request_match_counts_job(spark, root):
    valid = (R.validate_search_requests(table(spark, root, "search_requests"))
             .where(F.col("problem").isNull())
             .select("request_id", "keyword", "max_returns",
                     F.to_date("start_date", "yyyy/MM/dd").alias("start"),
                     F.to_date("end_date", "yyyy/MM/dd").alias("end")))
    hits = S.request_matches(exports(spark, root), valid)
    counts = hits.groupBy("request_id").agg(F.count("*").alias("n_matches"))
    return (valid.join(counts, "request_id", "left")
            .select("request_id", F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
                    F.least(F.coalesce("n_matches", F.lit(0)), F.col("max_returns")).alias("n_returned")))


def fetch_and_normalize_job(spark, root):
    """Papers for every requested ID list, from the latest fetched versions."""
    return P.fetch_and_normalize(_citations(spark, root), table(spark, root, "fetch_lists"))


# ---------------------------------------------------------------- keyword search

def search_papers_job(spark, root):
    papers = exports(spark, root)
    found = S.search_papers(papers, top_keyword(papers), WINDOW_START, WINDOW_END)
    return found.select("pmid", "pubdate", "title", "score")


def top_matches_job(spark, root):
    papers = exports(spark, root)
    return S.top_matches(papers, top_keyword(papers), WINDOW_START, WINDOW_END)


def _requested_keyword(spark, root):
    """The keyword that callers request most often."""
    requests = R.validate_search_requests(table(spark, root, "search_requests")).where(F.col("keyword").isNotNull())
    return requests.groupBy("keyword").count().orderBy(F.desc("count"), "keyword").first()["keyword"]


def _harvested(spark, root):
    """The papers for the most requested keyword, written as CSV and read back."""
    return P.harvest(_citations(spark, root), _requested_keyword(spark, root), WINDOW_START, WINDOW_END, path=scratch_path(spark, "harvest"))


def harvest_papers_job(spark, root):
    return _harvested(spark, root)


def harvest_in_chunks_job(spark, root):
    """The same papers, searched in steps of a quarter of the fetch batches."""
    citations = _citations(spark, root)
    batches = citations.agg(F.max("batch_id") - F.min("batch_id")).first()[0] or 0
    return P.harvest_in_chunks(citations, _requested_keyword(spark, root), WINDOW_START, WINDOW_END, scratch_path(spark, "chunked-harvest"), batches // 4 + 1)


def related_papers_job(spark, root):
    return RP.related_papers(_current_papers(spark, root))


def topic_author_search_job(spark, root):
    """Who publishes on a topic: harvest its papers into a file, load the file
    into the author store and answer every author query from there."""
    names = {"papers": "topic_papers", "authors": "topic_authors", "pairs": "topic_pairs"}
    found = P.load_and_list(_harvested(spark, root), lookup(spark, root), table(spark, root, "author_queries"),
                            scratch_path(spark, "topic-author-store"), names)
    return found.select("query_id", "fullname", "firstauthor", "pmid", "title", "pubdate", "journal", "numauthors")


def keyword_monthly_trend_job(spark, root):
    papers = exports(spark, root)
    found = S.search_papers(papers, top_keyword(papers), WINDOW_START, WINDOW_END)
    return TR.fill_months(TR.monthly_counts(found), WINDOW_START, WINDOW_END)


# ---------------------------------------------------------------- citations

def _citations(spark, root):
    return table(spark, root, "citations")


def _current_papers(spark, root):
    """What is searched of each paper, in its newest usable version."""
    papers = C.normalize_citations(_citations(spark, root), keep=("batch_id", "fetched_at"))
    searched = papers.select("batch_id", "fetched_at", "pmid", "title", "pubdate", "keywords", "abstract")
    return V.latest_citations(searched, F.col("pmid").cast("string"))


def answer_search_requests_job(spark, root):
    return Q.answer_search_requests(table(spark, root, "search_requests"), _current_papers(spark, root))


def replay_search_requests_job(spark, root):
    return Q.replay_search_requests(table(spark, root, "search_requests"), _citations(spark, root))


def phrase_index_job(spark, root):
    """Index the words of all current papers, and read their positions from the stored index."""
    path = scratch_path(spark, "phrase-index")
    PH.write_phrase_index(_current_papers(spark, root), path)
    return PH.read_word_positions(spark, path)


def assemble_dates_job(spark, root):
    return C.assemble_dates(_citations(spark, root))


def resolve_pubdates_job(spark, root):
    return C.resolve_pubdates(_citations(spark, root))


def normalize_authors_job(spark, root):
    return C.normalize_authors(_citations(spark, root))


def split_volume_issue_job(spark, root):
    return C.split_volume_issue(_citations(spark, root))


def extract_article_job(spark, root):
    return C.extract_article(_citations(spark, root))


def extract_pages_job(spark, root):
    return C.extract_pages(_citations(spark, root))


def collect_keywords_job(spark, root):
    return C.collect_keywords(_citations(spark, root))


def extract_journal_job(spark, root):
    return C.extract_journal(_citations(spark, root))


def reject_citations_job(spark, root):
    return C.reject_citations(_citations(spark, root))


def normalize_citations_job(spark, root):
    return C.normalize_citations(_citations(spark, root), keep=("batch_id", "fetched_at"))


def refresh_paper_store_job(spark, root):
    """The stored papers after two deliveries: the later half of the batches
    first, then the earlier half, which must not replace newer versions."""
    batches = _citations(spark, root)
    middle = batches.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    early = F.coalesce(F.col("batch_id") <= F.lit(middle), F.lit(False))
    first = scratch_path(spark, "paper-store")
    P.refresh_paper_store(batches.where(~early), first)
    stored = P.refresh_paper_store(batches.where(early), scratch_path(spark, "paper-store"), first)
    return stored.select("batch_id", "fetched_at", *PAPER_COLUMNS)


def citation_monthly_counts_job(spark, root):
    return V.citation_monthly_counts(_citations(spark, root))


def citation_date_conflicts_job(spark, root):
    return V.citation_date_conflicts(_citations(spark, root))


def latest_citations_job(spark, root):
    titles = _citations(spark, root).select("batch_id", "fetched_at", "MedlineCitation.PMID", F.col("MedlineCitation.Article.ArticleTitle").alias("title"))
    return V.latest_citations(titles, F.col("PMID")).select("pmid", "batch_id", "fetched_at", "title")


def reject_xml_records_job(spark, root):
    return XML.reject_xml_records(table(spark, root, "medline_xml"))


# ---------------------------------------------------------------- trends

def conflicting_ids_job(spark, root):
    return TR.conflicting_ids(exports(spark, root))


def filter_dates_job(spark, root):
    return TR.filter_dates(exports(spark, root), WINDOW_START, WINDOW_END).select("pmid", "pubdate", "journal")


def filter_journals_job(spark, root):
    papers = exports(spark, root)
    chosen = busiest_journals(papers, 2)
    return papers.join(F.broadcast(chosen), "journal", "left_semi").select("pmid", "pubdate", "journal")


def filter_author_count_job(spark, root):
    papers = A.count_authors(A.fill_blanks(exports(spark, root)))
    return TR.filter_author_count(papers, *AUTHOR_RANGE).select("pmid", "pubdate", "numauthors")


def filter_languages_job(spark, root):
    papers = A.translate_languages(exports(spark, root), lookup(spark, root))
    return TR.filter_languages(papers, LANGUAGES).select("pmid", "pubdate", "language")


def monthly_counts_job(spark, root):
    return TR.monthly_counts(exports(spark, root))


def fill_months_job(spark, root):
    return series(spark, root)


def trim_months_job(spark, root):
    return TR.trim_months(series(spark, root))


def describe_months_job(spark, root):
    return TR.describe_months(series(spark, root))


def range_summary_job(spark, root):
    return TR.range_summary(series(spark, root))


def trend_band_job(spark, root):
    return TR.trend_band(series(spark, root))


def box_stats_job(spark, root):
    return TR.box_stats(series(spark, root))


def count_histogram_job(spark, root):
    return TR.count_histogram(series(spark, root))


def facet_values_job(spark, root):
    return TR.facet_values(prepared(spark, root))


def trend_cube_job(spark, root):
    """Store the summary behind the dashboard's filters, and read it back."""
    return materialized(TR.trend_cube(prepared(spark, root)), "trend-cube")


def journal_monthly_trend_job(spark, root):
    papers = exports(spark, root)
    one = papers.join(F.broadcast(busiest_journals(papers, 1)), "journal", "left_semi")
    return TR.fill_months(TR.monthly_counts(one))


def journal_paper_counts_job(spark, root):
    return TR.journal_paper_counts(exports(spark, root))


def trend_report_job(spark, root):
    return P.trend_report(exports(spark, root), lookup(spark, root))


def filtered_trend_report_job(spark, root):
    """The dashboard numbers with all four filters set: the two busiest
    journals, the date window, 2 to 5 authors, English or French."""
    papers = exports(spark, root)
    journals = [r.journal for r in busiest_journals(papers, 2).collect()]
    return P.trend_report(papers, lookup(spark, root), dates=(WINDOW_START, WINDOW_END),
                          journals=journals, num_authors=AUTHOR_RANGE, languages=LANGUAGES)


def store_and_search_authors_job(spark, root):
    """Reshape the export, store the three tables under custom names, then
    answer every author query from the stored tables."""
    target = scratch_path(spark, "author-search-store")
    names = {"papers": "papers_store", "authors": "authors_store", "pairs": "pairs_store"}
    found = P.load_and_search(exports(spark, root), lookup(spark, root),
                              table(spark, root, "author_queries"), target, names)
    return found.select("query_id", "fullname", "firstauthor", "pmid", "title", "pubdate",
                        "journal", "numauthors")
