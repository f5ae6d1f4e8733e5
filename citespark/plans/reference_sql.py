"""DuckDB statements that state what several jobs return, over the same tables.

They are independent restatements used to check the Spark jobs: each one
reads the input tables registered as views under their own names and
computes the job's full result with the job's fixed parameters.  Only jobs
whose rules SQL can state plainly have one.
"""

from __future__ import annotations

from citespark.functions.dates import MONTH_WORDS
from citespark.functions.text import WHITESPACE

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _int_cell(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN try_cast(regexp_extract({x}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


def _date_cell(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({x} AS DATE) END"


def _valid_id(x: str) -> str:
    s = _strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]+') AND try_cast({s} AS DECIMAL(38,0)) BETWEEN 1 AND 99999999 "
            f"THEN CAST({s} AS BIGINT) END")


_MONTH_CASE = " ".join(f"WHEN '{k}' THEN {v}" for k, v in MONTH_WORDS.items())


def _month(x: str) -> str:
    m = f"lower({_strip(x)})"
    return (f"(CASE WHEN regexp_full_match({m}, '0?[1-9]|1[0-2]') THEN CAST({m} AS INTEGER) "
            f"ELSE CASE {m} {_MONTH_CASE} END END)")


def _assemble(y: str, m: str, d: str) -> str:
    ys = _strip(y)
    mm = _month(m)
    ds = _strip(d)
    yi = f"CAST({ys} AS INTEGER)"
    day_ok = (f"({mm} IS NOT NULL AND regexp_full_match({ds}, '[0-9]{{1,9}}') AND CAST({ds} AS INTEGER) "
              f"BETWEEN 1 AND day(last_day(make_date({yi}, {mm}, 1))))")
    return (f"(CASE WHEN regexp_full_match({ys}, '[0-9]{{4}}') AND {ys} <> '0000' THEN make_date({yi}, "
            f"coalesce({mm}, 1), CASE WHEN coalesce({day_ok}, false) THEN CAST({ds} AS INTEGER) ELSE 1 END) END)")


_PUB = "MedlineCitation['Article']['Journal']['JournalIssue']['PubDate']"
JOURNAL_DATE = _assemble(f"{_PUB}['Year']", f"{_PUB}['Month']", f"{_PUB}['Day']")
PMID_TEXT = _strip("MedlineCitation['PMID']")

_PAPERS = f"""papers AS (
  SELECT {_int_cell('pmid')} AS pmid, {_date_cell('pubdate')} AS pubdate,
         nullif(journal, '') AS journal
  FROM paper_exports)"""

_COUNTS = """counts AS (
  SELECT CAST(date_trunc('month', pubdate) AS DATE) AS month, CAST(count(DISTINCT pmid) AS BIGINT) AS n_papers
  FROM papers WHERE pmid IS NOT NULL AND pubdate IS NOT NULL GROUP BY 1)"""

_SERIES = """series AS (
  SELECT CAST(g AS DATE) AS month, CAST(coalesce(c.n_papers, 0) AS BIGINT) AS n_papers
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM counts) b,
       generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(g)
  LEFT JOIN counts c ON c.month = CAST(g AS DATE))"""

_SERIES_CTE = f"WITH {_PAPERS}, {_COUNTS}, {_SERIES}"

# ---------------------------------------------------------------- requests

CLEAN_IDS_SQL = f"SELECT list_id, pmid_text, {_valid_id('pmid_text')} AS pmid FROM fetch_lists"

_LOOSE = "([0-9]{4})[ -/]*?([0-9]{1,2})[ -/]*?([0-9]{1,2})"


def _clean_date(x: str) -> str:
    y = f"TRY_CAST(regexp_extract({x}, '^{_LOOSE}$', 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({x}, '^{_LOOSE}$', 2) AS INTEGER)"
    d = f"TRY_CAST(regexp_extract({x}, '^{_LOOSE}$', 3) AS INTEGER)"
    ok = (f"regexp_full_match({x}, '{_LOOSE}') AND {y} >= 1 AND {m} BETWEEN 1 AND 12 AND "
          f"{d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1)))")
    return f"(CASE WHEN coalesce({ok}, false) THEN printf('%04d/%02d/%02d', {y}, {m}, {d}) END)"


_ATOM = "[a-z0-9!#$%&'*+/=?^_`{|}~-]+".replace("'", "''")
_LABEL = "[a-z0-9](?:[a-z0-9-]*[a-z0-9])?"


def _clean_email(x: str) -> str:
    e = f"lower({_strip(x)})"
    return f"(CASE WHEN regexp_full_match({e}, '{_ATOM}(?:\\.{_ATOM})*@{_LABEL}(?:\\.{_LABEL})+') THEN {e} END)"


CLEAN_DATES_SQL = (f"SELECT request_id, {_clean_date('start_date')} AS start_date, "
                   f"{_clean_date('end_date')} AS end_date FROM search_requests")
CLEAN_EMAILS_SQL = f"SELECT request_id, {_clean_email('email')} AS email FROM search_requests"

VALIDATE_SEARCH_REQUESTS_SQL = f"""
WITH r AS (
  SELECT request_id, lower({_strip('keyword')}) AS keyword, {_clean_date('start_date')} AS start_date,
         {_clean_date('end_date')} AS end_date, {_clean_email('email')} AS email, max_returns
  FROM search_requests)
SELECT request_id, keyword, start_date, end_date, email,
  CASE WHEN keyword IS NULL OR keyword = '' THEN 'empty_keyword'
       WHEN start_date IS NULL THEN 'invalid_start'
       WHEN end_date IS NULL THEN 'invalid_end'
       WHEN end_date < start_date THEN 'end_before_start'
       WHEN email IS NULL THEN 'invalid_email'
       WHEN max_returns IS NULL OR max_returns < 1 THEN 'invalid_max_returns' END AS problem
FROM r"""

# ---------------------------------------------------------------- citations

ASSEMBLE_DATES_SQL = f"SELECT batch_id, {PMID_TEXT} AS pmid, {JOURNAL_DATE} AS pubdate FROM citations"

_VALID = f"""v AS (
  SELECT {_valid_id("MedlineCitation['PMID']")} AS pmid, fetched_at, {JOURNAL_DATE} AS pubdate
  FROM citations)"""

CITATION_MONTHLY_COUNTS_SQL = f"""
WITH {_VALID}
SELECT CAST(date_trunc('month', pubdate) AS DATE) AS month, CAST(count(DISTINCT pmid) AS BIGINT) AS n_papers
FROM v WHERE pmid IS NOT NULL AND pubdate IS NOT NULL GROUP BY 1"""

CITATION_DATE_CONFLICTS_SQL = f"""
WITH {_VALID}
SELECT pmid, CAST(count(*) AS BIGINT) AS n_versions,
       CAST(count(DISTINCT pubdate) + max(CASE WHEN pubdate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_dates,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM v WHERE pmid IS NOT NULL GROUP BY pmid
HAVING count(DISTINCT pubdate) + max(CASE WHEN pubdate IS NULL THEN 1 ELSE 0 END) >= 2"""

_PG = "MedlineCitation['Article']['Pagination']"

EXTRACT_PAGES_SQL = f"""
WITH p AS (
  SELECT batch_id, {PMID_TEXT} AS pmid, {_PG} IS NULL AS nopg,
         nullif({_PG}['StartPage'], '') AS s, nullif({_PG}['EndPage'], '') AS e,
         regexp_extract_all({_PG}['MedlinePgn'], '[^ :/-]+') AS toks
  FROM citations)
SELECT batch_id, pmid,
  CASE WHEN nopg THEN NULL WHEN s IS NULL AND e IS NULL THEN
       CASE WHEN len(toks) IN (1, 2) THEN toks[1] END ELSE s END AS page_start,
  CASE WHEN nopg THEN NULL WHEN s IS NULL AND e IS NULL THEN
       CASE WHEN len(toks) = 2 THEN toks[2] WHEN len(toks) = 1 THEN toks[1] END ELSE coalesce(e, s) END AS page_end
FROM p"""

EXTRACT_ARTICLE_SQL = f"""
SELECT batch_id, {PMID_TEXT} AS pmid,
  {_strip("lower(MedlineCitation['Article']['ArticleTitle'])")} AS title,
  CASE WHEN len(list_filter(MedlineCitation['Article']['Abstract']['AbstractText'], lambda s: s IS NOT NULL)) > 0
       THEN array_to_string(list_filter(MedlineCitation['Article']['Abstract']['AbstractText'], lambda s: s IS NOT NULL), ' ')
  END AS abstract,
  MedlineCitation['Article']['Language'] AS language
FROM citations"""

COLLECT_KEYWORDS_SQL = f"""
SELECT batch_id, {PMID_TEXT} AS pmid,
  CASE WHEN MedlineCitation['KeywordList'] IS NOT NULL THEN
    list_sort(list_distinct(list_filter(list_transform(flatten(list_transform(MedlineCitation['KeywordList'],
      lambda kl: coalesce(kl['Keyword'], []::VARCHAR[]))), lambda k: {_strip('lower(k)')}), lambda k: k IS NOT NULL)))
  END AS keywords
FROM citations"""


def _split(x: str) -> str:
    t = f"lower({_strip(x)})"
    a = f"regexp_extract({t}, '^([0-9]*)([^0-9]*)([0-9]*)', 1)"
    mid = f"regexp_extract({t}, '^([0-9]*)([^0-9]*)([0-9]*)', 2)"
    b = f"regexp_extract({t}, '^([0-9]*)([^0-9]*)([0-9]*)', 3)"
    lab = f"((contains({mid}, 'vol') OR contains({mid}, 'iss')) AND {b} <> '')"
    digits = f"regexp_full_match({t}, '[0-9]+')"
    num = (f"CASE WHEN {t} IS NULL THEN NULL WHEN {digits} THEN try_cast({t} AS BIGINT) "
           f"WHEN {a} <> '' THEN try_cast({a} AS BIGINT) WHEN {lab} THEN try_cast({b} AS BIGINT) END")
    qual = (f"CASE WHEN {t} IS NULL OR {digits} THEN NULL WHEN {mid} = '-' THEN 'Issue Range' "
            f"WHEN contains({mid}, 'sup') THEN 'Supplement' "
            f"WHEN contains({mid}, 'part') OR contains({mid}, 'pt') OR contains({mid}, 'cz') THEN 'Part' "
            f"WHEN contains({mid}, 'spec') THEN 'Special No.' END")
    val = f"CASE WHEN {t} IS NULL OR {digits} OR {lab} THEN NULL ELSE {b} END"
    return num, qual, val


_JI = "MedlineCitation['Article']['Journal']['JournalIssue']"
_VN, _VQ, _VV = _split(f"{_JI}['Volume']")
_IN, _IQ, _IV = _split(f"{_JI}['Issue']")

SPLIT_VOLUME_ISSUE_SQL = f"""
WITH s AS (
  SELECT batch_id, {PMID_TEXT} AS pmid, {_VN} AS volume, {_IN} AS issue,
         {_VQ} AS vq, {_VV} AS vv, {_IQ} AS iq, {_IV} AS iv
  FROM citations)
SELECT batch_id, pmid, volume, issue,
  CASE WHEN vq IS NOT NULL OR vv IS NOT NULL THEN vq ELSE iq END AS other_type,
  CASE WHEN vq IS NOT NULL OR vv IS NOT NULL THEN vv ELSE iv END AS other_val
FROM s"""

REJECT_CITATIONS_SQL = f"""
WITH r AS (
  SELECT batch_id, fetched_at, {PMID_TEXT} AS pmid,
    CASE WHEN {PMID_TEXT} IS NULL OR {PMID_TEXT} = '' THEN 'missing_pmid'
         WHEN ({_valid_id("MedlineCitation['PMID']")}) IS NULL THEN 'invalid_pmid'
         WHEN MedlineCitation['Article'] IS NULL THEN 'missing_article'
         WHEN MedlineCitation['Article']['Journal'] IS NULL THEN 'missing_journal' END AS reason
  FROM citations)
SELECT * FROM r WHERE reason IS NOT NULL"""

# ---------------------------------------------------------------- export trends

MONTHLY_COUNTS_SQL = f"WITH {_PAPERS}, {_COUNTS} SELECT month, n_papers FROM counts"
FILL_MONTHS_SQL = f"{_SERIES_CTE} SELECT month, n_papers FROM series"

TRIM_MONTHS_SQL = f"""{_SERIES_CTE},
e AS (SELECT min(CASE WHEN n_papers > 0 THEN month END) AS lo, max(CASE WHEN n_papers > 0 THEN month END) AS hi FROM series)
SELECT month, n_papers FROM series, e WHERE e.lo IS NULL OR month BETWEEN e.lo AND e.hi"""

DESCRIBE_MONTHS_SQL = f"""{_SERIES_CTE}
SELECT CAST(count(*) AS BIGINT) AS months, avg(n_papers) AS mean, stddev_samp(n_papers) AS std,
       min(n_papers) AS min, quantile_cont(n_papers, 0.25) AS q1, quantile_cont(n_papers, 0.5) AS median,
       quantile_cont(n_papers, 0.75) AS q3, max(n_papers) AS max
FROM series"""

RANGE_SUMMARY_SQL = f"""{_SERIES_CTE},
s AS (SELECT min(month) AS first_month, max(month) AS last_month, CAST(sum(n_papers) AS BIGINT) AS total FROM series)
SELECT first_month, last_month, total,
  'Articles between ' || strftime(first_month, '%B %Y') || ' -- ' || strftime(last_month, '%B %Y') || ': '
  || format('{{:,}}', total) || ' articles' AS caption
FROM s WHERE first_month IS NOT NULL"""

TREND_BAND_SQL = f"""{_SERIES_CTE},
s AS (SELECT avg(n_papers) AS mean, stddev_samp(n_papers) AS std, max(n_papers) AS mx FROM series)
SELECT month, n_papers, mean,
  CASE WHEN std IS NOT NULL THEN greatest(mean - 1.96 * std, 0.0) END AS low,
  CASE WHEN std IS NOT NULL THEN least(mean + 1.96 * std, CAST(mx AS DOUBLE)) END AS high
FROM series, s"""

BOX_STATS_SQL = f"""{_SERIES_CTE},
q AS (SELECT quantile_cont(n_papers, 0.25) AS q1, quantile_cont(n_papers, 0.75) AS q3 FROM series),
w AS (SELECT min(CASE WHEN n_papers >= q1 - 1.5 * (q3 - q1) THEN n_papers END) AS lw,
             max(CASE WHEN n_papers <= q3 + 1.5 * (q3 - q1) THEN n_papers END) AS uw FROM series, q)
SELECT month, n_papers, q1, q3, lw AS lower_whisker, uw AS upper_whisker,
       coalesce(n_papers < lw OR n_papers > uw, false) AS is_outlier
FROM series, q, w"""

COUNT_HISTOGRAM_SQL = f"""{_SERIES_CTE},
b AS (SELECT CASE WHEN n_papers = 24 THEN 20 ELSE CAST(floor((n_papers - 1) * 20 / 23.0) AS INTEGER) + 1 END AS bin
      FROM series WHERE n_papers BETWEEN 1 AND 24),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) AS bin, 1 + (i - 1) * 23.0 / 20 AS lo,
       CASE WHEN i = 20 THEN 24.0 ELSE 1 + i * 23.0 / 20 END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_months
FROM range(1, 21) r(i) LEFT JOIN c ON c.bin = r.i"""

CONFLICTING_IDS_SQL = f"""WITH {_PAPERS}
SELECT pmid, CAST(count(DISTINCT pubdate) + max(CASE WHEN pubdate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_dates
FROM papers WHERE pmid IS NOT NULL GROUP BY pmid
HAVING count(DISTINCT pubdate) + max(CASE WHEN pubdate IS NULL THEN 1 ELSE 0 END) >= 2"""

FILTER_DATES_SQL = f"""WITH {_PAPERS}
SELECT pmid, pubdate, journal FROM papers WHERE pubdate BETWEEN DATE '2000-01-01' AND DATE '2019-12-31'"""

_BUSIEST = """busiest AS (
  SELECT journal FROM (SELECT journal, count(DISTINCT pmid) AS n FROM papers
                       WHERE journal IS NOT NULL AND pmid IS NOT NULL GROUP BY journal)
  ORDER BY n DESC, journal LIMIT {n})"""

FILTER_JOURNALS_SQL = f"""WITH {_PAPERS}, {_BUSIEST.format(n=2)}
SELECT pmid, pubdate, journal FROM papers WHERE journal IN (SELECT journal FROM busiest)"""

JOURNAL_MONTHLY_TREND_SQL = f"""WITH {_PAPERS}, {_BUSIEST.format(n=1)},
one AS (SELECT * FROM papers WHERE journal IN (SELECT journal FROM busiest)),
{_COUNTS.replace("FROM papers", "FROM one")}, {_SERIES}
SELECT month, n_papers FROM series"""

JOURNAL_PAPER_COUNTS_SQL = f"""WITH {_PAPERS}
SELECT journal, CAST(count(DISTINCT pmid) AS BIGINT) AS n_papers, min(pubdate) AS first_date, max(pubdate) AS last_date
FROM papers WHERE journal IS NOT NULL GROUP BY journal"""

#: Job name -> statement.
BY_JOB = {
    "clean_ids": CLEAN_IDS_SQL,
    "clean_dates": CLEAN_DATES_SQL,
    "clean_emails": CLEAN_EMAILS_SQL,
    "validate_search_requests": VALIDATE_SEARCH_REQUESTS_SQL,
    "assemble_dates": ASSEMBLE_DATES_SQL,
    "citation_monthly_counts": CITATION_MONTHLY_COUNTS_SQL,
    "citation_date_conflicts": CITATION_DATE_CONFLICTS_SQL,
    "extract_pages": EXTRACT_PAGES_SQL,
    "extract_article": EXTRACT_ARTICLE_SQL,
    "collect_keywords": COLLECT_KEYWORDS_SQL,
    "split_volume_issue": SPLIT_VOLUME_ISSUE_SQL,
    "reject_citations": REJECT_CITATIONS_SQL,
    "monthly_counts": MONTHLY_COUNTS_SQL,
    "fill_months": FILL_MONTHS_SQL,
    "trim_months": TRIM_MONTHS_SQL,
    "describe_months": DESCRIBE_MONTHS_SQL,
    "range_summary": RANGE_SUMMARY_SQL,
    "trend_band": TREND_BAND_SQL,
    "box_stats": BOX_STATS_SQL,
    "count_histogram": COUNT_HISTOGRAM_SQL,
    "conflicting_ids": CONFLICTING_IDS_SQL,
    "filter_dates": FILTER_DATES_SQL,
    "filter_journals": FILTER_JOURNALS_SQL,
    "journal_monthly_trend": JOURNAL_MONTHLY_TREND_SQL,
    "journal_paper_counts": JOURNAL_PAPER_COUNTS_SQL,
}
