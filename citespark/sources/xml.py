"""Citation XML: fragments in a table, or delivery files on storage.

Each ``PubmedArticle`` element is parsed with ``from_xml`` against a fixed
schema whose leaves are all text; a fragment that is not well formed lands in
``_corrupt_record`` instead of failing the job.  Files are split into
elements with the text reader (``lineSep`` on the closing tag), so a large
file is read by many tasks and one broken element never hides its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.functions.ids import clean_id
from citespark.functions.text import strip
from citespark.operators.citations import normalize_citations
from citespark.schemas import PUBMED_ARTICLE_DDL

ARTICLE_TAG = "PubmedArticle"
END_TAG = f"</{ARTICLE_TAG}>"
XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
               "columnNameOfCorruptRecord": "_corrupt_record"}

# What may stand around the root element: white space, comments and instructions.
_AROUND = r"(?:\s++|<!--(?s:.*?)-->|<\?(?s:.*?)\?>)"
# Name of the root element, after a byte-order mark and a doctype if there are any.
_ROOT = rf"^\x{{FEFF}}?(?:{_AROUND}|<!DOCTYPE[^>]*>)*+<([A-Za-z_][\w.:-]*)"
# Text in which tags have no meaning.
_VERBATIM = r"(?s)<(?:!--.*?-->|!\[CDATA\[.*?\]\]>|\?.*?\?>)"
_SPACE = " \t\n\x0b\f\r"


def root_name(xml: Column) -> Column:
    return F.regexp_extract(xml, _ROOT, 1)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def ends_with_root(xml: Column) -> Column:
    """Whether nothing but comments and white space follows the root element.

    Elements of the root's name may lie inside it, so its tags are counted: they
    must balance at the end of the text and nowhere before.
    """
    # Most texts have none of what the pattern looks for.
    bare = F.when(xml.contains("<!") | xml.contains("<?"), F.regexp_replace(xml, _VERBATIM, "")).otherwise(xml)
    name = F.concat(F.lit(r"\Q"), root_name(xml), F.lit(r"\E"))
    tag = F.concat(F.lit("<(?:/"), name, F.lit(r"\s*+>|"), name, F.lit(r"""(?=[\s/>])(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>)"""))
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("ends"))

    def balanced(tags: Column) -> Column:
        steps = F.transform(tags, lambda t: F.when(t.startswith("</"), -1).when(t.endswith("/>"), 0).otherwise(1))
        return F.aggregate(steps, start, lambda a, step: F.struct(
            (a["depth"] + step).alias("depth"), (a["ends"] + (a["depth"] + step == 0).cast("int")).alias("ends")),
            lambda a: (a["depth"] == 0) & (a["ends"] == 1))

    whole = _once(bare, lambda text: _once(F.regexp_extract_all(text, tag, F.lit(0)), lambda tags: (
        balanced(tags) & F.rtrim(text, F.lit(_SPACE)).endswith(F.element_at(tags, -1)))))
    return F.coalesce((root_name(xml) != "") & whole, F.lit(False))


def parse_fragments(fragments: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Parse every fragment; adds ``_root``, ``MedlineCitation`` and ``_corrupt_record``."""
    text = F.col(xml_col)
    parsed = F.from_xml(F.regexp_replace(text, r"^\x{FEFF}", ""), PUBMED_ARTICLE_DDL, XML_OPTIONS)
    # The parse is the output of a one-row generator.  A filter on its fields
    # then stays above it; from a plain projection the optimizer would copy
    # the whole parse into every branch of a pushed-down predicate and parse
    # each fragment many times.
    one = F.array(F.struct(F.when(ends_with_root(text), root_name(text)).otherwise("").alias("_root"), parsed.alias("_p")))
    return (fragments.select("*", F.inline_outer(one))
            .withColumn("MedlineCitation", F.col("_p.MedlineCitation"))
            .withColumn("_corrupt_record", F.col("_p._corrupt_record")).drop("_p"))


@cache
def xml_reject_reason() -> Column:
    """First reason a parsed fragment is not a usable citation, else null."""
    well_formed = F.col("_corrupt_record").isNull() & (F.col("_root") != "")
    mc = F.col("MedlineCitation")
    pmid = strip(mc["PMID"])
    return (F.when(well_formed & (F.col("_root") != ARTICLE_TAG), F.lit("not_article"))
            .when(~well_formed, F.lit("malformed_xml"))
            .when(pmid.isNull() | (pmid == ""), F.lit("missing_pmid"))
            .when(clean_id(mc["PMID"]).isNull(), F.lit("invalid_pmid"))
            .when(mc["Article"].isNull(), F.lit("missing_article"))
            .when(mc["Article"]["Journal"].isNull(), F.lit("missing_journal")))


def reject_xml_records(fragments: DataFrame, keep: tuple[str, ...] = ("fragment_id", "file_name")) -> DataFrame:
    """Every fragment that yields no usable citation, with its first reason."""
    p = parse_fragments(fragments)
    return p.select(*keep, xml_reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def accepted_fragments(fragments: DataFrame) -> DataFrame:
    """Usable citations: the parsed ``MedlineCitation`` plus the kept columns."""
    p = parse_fragments(fragments)
    return p.where(xml_reject_reason().isNull()).drop("_root", "_corrupt_record")


def split_articles(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Cut text pieces ending at ``</PubmedArticle>`` back into single elements.

    A piece runs from the end of the previous element, so it may start with
    other record kinds or with a truncated element that never closed.  The
    element is the text from the last opening ``<PubmedArticle`` tag on
    (found by splitting before every opening tag, which is linear in the
    text); pieces without one (trailing text, other record kinds) are dropped.
    """
    parts = F.split(F.col(text_col), rf"(?=<{ARTICLE_TAG}[\s>])")
    last = F.element_at(parts, -1)
    return (lines.withColumn("xml", F.concat(last, F.lit(END_TAG)))
            .where(last.rlike(rf"^<{ARTICLE_TAG}[\s>]")).drop(text_col))


def read_citation_files(spark: SparkSession, path: str) -> DataFrame:
    """XML delivery files to ``(file_name, xml)`` rows, one per article element."""
    lines = (spark.read.option("lineSep", END_TAG).option("wholetext", "false").text(path)
             .withColumn("file_name", F.col("_metadata.file_name")))
    return split_articles(lines)


def read_citations(spark: SparkSession, path: str) -> DataFrame:
    """Usable parsed citations (``file_name``, ``MedlineCitation``) from XML files."""
    return accepted_fragments(read_citation_files(spark, path))


def read_papers(spark: SparkSession, path: str) -> DataFrame:
    """Paper records of all usable citations in XML files, with the ``file_name`` each came from."""
    return normalize_citations(read_citations(spark, path), keep=("file_name",))
