"""Column layouts shared by the jobs.

The fifteen-column paper record is the centre of the data model: every
source is cleaned into it and every table, search and trend is derived
from it.  Column order is part of the interchange format.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR = T.StructType([
    T.StructField("order", T.IntegerType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("initials", T.StringType()),
])
AUTHORS = T.ArrayType(AUTHOR)
STRINGS = T.ArrayType(T.StringType())

#: The interchange header, in order.
PAPER_COLUMNS = [
    "pmid", "title", "pubdate", "authors", "keywords", "journal", "isoabbrev",
    "volume", "issue", "page_start", "page_end", "language", "abstract",
    "other_type", "other_val",
]

PAPER = T.StructType([
    T.StructField("pmid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("pubdate", T.DateType()),
    T.StructField("authors", AUTHORS),
    T.StructField("keywords", STRINGS),
    T.StructField("journal", T.StringType()),
    T.StructField("isoabbrev", T.StringType()),
    T.StructField("volume", T.LongType()),
    T.StructField("issue", T.LongType()),
    T.StructField("page_start", T.StringType()),
    T.StructField("page_end", T.StringType()),
    T.StructField("language", STRINGS),
    T.StructField("abstract", T.StringType()),
    T.StructField("other_type", T.StringType()),
    T.StructField("other_val", T.StringType()),
])

#: The same fifteen columns as untyped text cells, as a CSV file holds them.
PAPER_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in PAPER_COLUMNS])

#: Columns of the stored paper table, in order.
PAPERS_TABLE_COLUMNS = [
    "pmid", "title", "pubdate", "abstract", "journal", "isoabbrev", "numauthors",
    "volume", "issue", "page_start", "page_end", "other_type", "other_val",
    "keywords", "language",
]

#: A raw citation as parsed from one ``PubmedArticle`` element.  Every leaf is
#: text so that attributes are ignored and inline markup survives.
MEDLINE_CITATION_DDL = (
    "PMID STRING, "
    "Article STRUCT<"
    "Journal: STRUCT<Title: STRING, ISOAbbreviation: STRING, "
    "JournalIssue: STRUCT<Volume: STRING, Issue: STRING, "
    "PubDate: STRUCT<Year: STRING, Month: STRING, Day: STRING, MedlineDate: STRING>>>, "
    "ArticleTitle: STRING, "
    "Pagination: STRUCT<StartPage: STRING, EndPage: STRING, MedlinePgn: STRING>, "
    "Abstract: STRUCT<AbstractText: ARRAY<STRING>>, "
    "AuthorList: STRUCT<Author: ARRAY<STRUCT<LastName: STRING, ForeName: STRING, "
    "Initials: STRING, CollectiveName: STRING>>>, "
    "Language: ARRAY<STRING>, "
    "ArticleDate: ARRAY<STRUCT<Year: STRING, Month: STRING, Day: STRING>>>, "
    "KeywordList: ARRAY<STRUCT<Keyword: ARRAY<STRING>>>"
)

#: Schema handed to ``from_xml`` for one ``PubmedArticle`` fragment.
PUBMED_ARTICLE_DDL = f"MedlineCitation STRUCT<{MEDLINE_CITATION_DDL}>, _corrupt_record STRING"
