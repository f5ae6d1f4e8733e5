"""End-to-end pipelines: harvest, author store and search, trend report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.operators import authors as A
from citespark.operators import search as S
from citespark.operators import tables as TB
from citespark.operators import trends as TR
from citespark.operators.citations import accepted_citations, normalize_citations
from citespark.operators.versions import latest_citations, with_valid_pmid
from citespark.schemas import PAPER_COLUMNS
from citespark.session import materialized, read_if_written, scratch_name
from citespark.sources import csv as CSV
from citespark.sources.store import read_tables, write_tables


def harvest(citations: DataFrame, keyword: str, start, end,
            max_returns: int = S.DEFAULT_MAX_RETURNS, path: str | None = None,
            overwrite: bool = True) -> DataFrame:
    """Clean the corpus, keep the ``max_returns`` best matches, optionally write them.

    The latest usable version of each citation is used.  All versions are
    searched where they lie; which one is the latest is found from ids and
    fetch times alone, so only matching records are ever shuffled in full.
    They are written once, for the ranking and for the chosen papers.
    Returns the harvested paper records (read back when written).
    """
    if max_returns < 1:
        raise ValueError("max_returns must be at least 1")
    papers = normalize_citations(citations, keep=("fetched_at", "batch_id"))
    chosen = _best_of_newest(S.search_papers(papers, keyword, start, end), citations, max_returns)
    if path is None:
        return chosen
    if overwrite:
        CSV.write_papers_csv(chosen, path)
    else:
        CSV.append_papers_csv(chosen, path)
    return CSV.read_papers_csv(citations.sparkSession, path)


def _best_of_newest(found: DataFrame, citations: DataFrame, max_returns: int) -> DataFrame:
    """The best matches among ``found`` that are their papers' newest usable versions, by rank."""
    usable = accepted_citations(citations).select("fetched_at", "batch_id", "MedlineCitation.PMID")
    newest = latest_citations(usable, F.col("PMID"))
    matches = materialized(found.join(newest, ["pmid", "fetched_at", "batch_id"], "left_semi").dropDuplicates(["pmid"]), "harvest-matches")
    top = S.rank_matches(matches, max_returns)
    return matches.join(top.select("pmid", "rank"), "pmid").orderBy("rank").select(*PAPER_COLUMNS)


def harvest_in_chunks(citations: DataFrame, keyword: str, start, end, path: str, batches: int = 10_000,
                      max_returns: int = S.DEFAULT_MAX_RETURNS) -> DataFrame:
    """``harvest`` in steps of so many fetch batches, which goes on where an earlier run stopped.

    The matches of each step are written under ``path`` and then recorded there with
    their range of batch ids.  A new run searches only batches that no record covers,
    also those that have arrived since, so steps may have any size and differ between
    runs.  A recorded batch must be complete, and rows without a batch id are left out.
    ``path`` serves one search.
    """
    spark = citations.sparkSession
    search = (keyword.strip().lower(), str(start), str(end))
    finished = f"{path}/finished"
    schema = "first long, last long, folder string, keyword string, start string, end string"
    done = sorted(read_if_written(spark, finished, schema).collect())
    if any((r.keyword, r.start, r.end) != search for r in done):
        raise ValueError(f"{path} holds another search")
    span = citations.agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last")).first()
    folders, steps = [r.folder for r in done], []
    following = span.first
    if following is not None:
        for begin, until in [*((r.first, r.last) for r in done), (span.last + 1, span.last)]:
            steps += [(i, min(i + batches, begin) - 1) for i in range(following, begin, batches)]
            following = max(following, until + 1)
    for first, last in steps:
        papers = normalize_citations(citations.where(F.col("batch_id").between(first, last)), keep=("fetched_at", "batch_id"))
        folder = scratch_name("matches")
        S.search_papers(papers, keyword, start, end).write.parquet(f"{path}/{folder}")
        spark.createDataFrame([(first, last, folder, *search)], schema).coalesce(1).write.mode("append").parquet(finished)
        folders.append(folder)
    if not folders:
        return S.search_papers(normalize_citations(citations), keyword, start, end).select(*PAPER_COLUMNS)
    return _best_of_newest(spark.read.parquet(*[f"{path}/{f}" for f in folders]), citations, max_returns)


def refresh_paper_store(batches: DataFrame, path: str, stored: str | None = None) -> DataFrame:
    """Add fetched citations to the paper table at ``stored`` and write the result to ``path``.

    The result has one row per paper, its most recently fetched usable version.
    Batches may arrive late, out of order or twice: the outcome is that of one
    run over all of them.  ``path`` must be new, so a run that fails leaves the
    stored table whole and can be repeated.
    """
    spark = batches.sparkSession
    papers = normalize_citations(batches, keep=("batch_id", "fetched_at"))
    if stored is not None:
        papers = spark.read.parquet(stored).unionByName(papers)
    latest_citations(papers, F.col("pmid").cast("string")).write.parquet(path)
    return spark.read.parquet(path)


def fetch_and_normalize(citations: DataFrame, ids: DataFrame, id_col: str = "pmid_text",
                        list_col: str | None = "list_id") -> DataFrame:
    """Paper records for every requested ID list, from the latest fetched versions.

    The corpus is first cut down to the requested IDs with a left-semi join
    on the cleaned id (adaptive execution broadcasts the ID set when it is
    small), so only those citations are shuffled for the version pick and
    cleaned, not the whole corpus.  The pick is per id, so the result is the
    same as cleaning everything first.
    """
    wanted = S.requested_ids(ids, id_col, list_col)
    needed = with_valid_pmid(citations).join(wanted.select("pmid").distinct(), "pmid", "left_semi")
    return S.fetch_by_ids(normalize_citations(latest_citations(needed)), ids, id_col, list_col)


def store_tables(papers: DataFrame, lookup: DataFrame,
                 materialize: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed paper records to the (papers, authors, pairs) tables.

    The prepared records (one row per paper, literals decoded, authors
    resolved) feed all three tables, so with ``materialize`` they are written
    once as a Parquet table in the shared checkpoint folder and read back,
    instead of being decoded three times.  That cuts the lineage the three
    tables share, survives lost executors, computes the records once (an
    eager ``checkpoint()`` computes them twice) and lets each table read only
    its own columns.  The paper table comes from the records themselves (no
    explode); only the author and pair tables need one row per author.
    """
    prepared = A.prepare_records(papers, lookup)
    if materialize:
        prepared = materialized(prepared, "prepared-records")
    rows = A.rows_from_prepared(prepared)
    return TB.papers_from_records(prepared), TB.authors_table(rows), TB.pairs_table(rows)


def search_tables(papers: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables as far as author search needs them.

    Papers carry only the columns that a search returns.  A digest of all paper
    columns stands for the rest, so papers that differ in it stay apart.
    """
    prepared = A.prepare_records(papers, lookup)
    digest = F.sha2(F.to_json(F.struct(*TB.PAPERS_TABLE_COLUMNS)), 256).alias("_digest")
    prepared = materialized(prepared.select("pmid", "title", "pubdate", "journal", "numauthors", "authors", digest), "author-search")
    rows = A.rows_from_prepared(prepared.select("pmid", "numauthors", "authors"))
    found = prepared.select("pmid", "title", "pubdate", "journal", "numauthors", "_digest").distinct().drop("_digest")
    return found, TB.authors_table(rows), TB.pairs_table(rows)


def _records(papers: DataFrame | str, lookup: DataFrame) -> DataFrame:
    """Typed records as they are, or read from the path of a CSV dataset."""
    return CSV.read_papers_csv(lookup.sparkSession, papers) if isinstance(papers, str) else papers


def load_author_store(papers: DataFrame | str, lookup: DataFrame, root: str,
                      names: dict[str, str] | None = None) -> dict[str, str]:
    """Reshape records, or those of a CSV dataset, into the three tables and store them under ``root``."""
    p, a, pr = store_tables(_records(papers, lookup), lookup)
    return write_tables(p, a, pr, root, names)


def load_and_search(papers: DataFrame | str, lookup: DataFrame, queries: DataFrame, root: str,
                    names: dict[str, str] | None = None) -> DataFrame:
    """Store the three tables, then return one paper per matching author and query."""
    return S.match_authors(S.search_authors(_stored_papers_of_authors(papers, lookup, root, names)), queries)


def load_and_list(papers: DataFrame | str, lookup: DataFrame, queries: DataFrame, root: str,
                  names: dict[str, str] | None = None) -> DataFrame:
    """Store the three tables, then return every paper of each matching author and query.

    Someone listed on a paper both as first and as later author gives two rows.
    """
    return S.match_authors(_stored_papers_of_authors(papers, lookup, root, names), queries)


def _stored_papers_of_authors(papers: DataFrame | str, lookup: DataFrame, root: str, names: dict[str, str] | None) -> DataFrame:
    """Store the three tables, then list every paper of each stored author."""
    load_author_store(papers, lookup, root, names)
    p, a, pr = read_tables(lookup.sparkSession, root, names)
    return S.author_papers(a, pr, p.select("pmid", "title", "pubdate", "journal", "numauthors"))


def prepared_papers(papers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records with blanks filled, authors resolved and counted, languages named."""
    return A.prepare_records(papers, lookup)


def filtered(papers: DataFrame, dates=None, journals=None, num_authors=None, languages=None) -> DataFrame:
    """The four dashboard filters, combined with AND."""
    out = papers
    if dates is not None:
        out = TR.filter_dates(out, dates[0], dates[1])
    out = TR.filter_journals(out, journals)
    if num_authors is not None:
        out = TR.filter_author_count(out, num_authors[0], num_authors[1])
    return TR.filter_languages(out, languages)


def trend_report(papers: DataFrame | str, lookup: DataFrame, dates=None, journals=None,
                 num_authors=None, languages=None) -> DataFrame:
    """Caption and statistics of the full and of the trimmed filtered series.

    ``papers`` are typed records or the path of a CSV dataset.  They are prepared
    once, and only the dates that each paper carries are kept.  The monthly series is computed once and written to the shared checkpoint
    folder (it is at most a few hundred rows); both scopes and all statistics
    are read from it.  A paper whose records carry several dates counts in each
    of their months; ``conflicting_papers`` says how many such papers there are.
    """
    prepared = filtered(prepared_papers(_records(papers, lookup), lookup), dates, journals, num_authors, languages)
    prepared = materialized(prepared.select("pmid", "pubdate").distinct(), "dated-papers")
    counts = TR.monthly_counts(prepared)
    series = materialized(TR.fill_months(counts, dates[0], dates[1]) if dates is not None
                          else TR.fill_months(counts), "monthly-series")
    conflicting = TR.conflicting_ids(prepared).count()
    parts = []
    for scope, s in (("full", series), ("trimmed", TR.trim_months(series))):
        summary = TR.range_summary(s)
        stats = TR.describe_months(s)
        parts.append(stats.join(summary, F.lit(True), "left")
                     .select(F.lit(scope).alias("scope"), "first_month", "last_month", "total",
                             "caption", "months", "mean", "std", "min", "q1", "median", "q3", "max",
                             F.lit(conflicting).cast("long").alias("conflicting_papers")))
    return parts[0].unionByName(parts[1])
