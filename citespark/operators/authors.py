"""Author reshaping over paper records: blanks, labels, counts, languages, rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citespark.functions import names
from citespark.functions.text import blank_to_null
from citespark.session import sent_if_small


def fill_blanks(papers: DataFrame) -> DataFrame:
    """Empty strings become null, also inside authors; null keywords become []."""
    out = []
    for f in papers.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = blank_to_null(c)
        elif f.name == "authors":
            c = F.transform(c, lambda a: a.withField("first", blank_to_null(a["first"]))
                            .withField("last", blank_to_null(a["last"]))
                            .withField("initials", blank_to_null(a["initials"])))
        elif f.name == "keywords":
            c = F.coalesce(c, F.array().cast("array<string>"))
        out.append(c.alias(f.name))
    return papers.select(*out)


def _resolved(papers: DataFrame) -> DataFrame:
    """Adds ``_resolved`` and ``_unlisted``.

    The per-record facts (position of the first author, whether the paper
    lists no usable author) are computed in their own projection and the
    optimizer is kept from folding them back, so the author lambdas never
    re-derive them and the decoded author list is evaluated once per record.
    """
    facts = (papers.withColumn("_first", names.first_index("authors"))
             .withColumn("_unlisted", names.is_unlisted("authors")))
    return facts.withColumn("_resolved", names.resolve_missing_authors("authors", "_first", "_unlisted")) \
        .drop("_first")


def resolve_missing_authors(papers: DataFrame) -> DataFrame:
    """Label papers without usable authors; drop later authors without a surname."""
    return _resolved(papers).withColumn("authors", F.col("_resolved")).drop("_resolved", "_unlisted")


def with_author_count(papers: DataFrame) -> DataFrame:
    """Resolve the author list and attach ``numauthors``, both per record.

    Counting inside each record (rather than grouping by ``pmid``) needs no
    shuffle, and a repeated record never inflates another one's count.
    """
    return (papers.withColumn("numauthors", names.count_surviving("authors"))
            .transform(resolve_missing_authors))


def count_authors(papers: DataFrame) -> DataFrame:
    return with_author_count(papers)


def explode_authors(papers: DataFrame, keep: tuple[str, ...] = ("pmid", "title", "pubdate")) -> DataFrame:
    """One row per author entry; a record without authors keeps one null row."""
    return papers.select(*keep, F.inline_outer("authors"))


def flag_first_author(rows: DataFrame) -> DataFrame:
    """``firstauthor`` is ``order = 1``; a null order is not first."""
    return rows.withColumn("firstauthor", F.coalesce(F.col("order") == 1, F.lit(False)))


def translate_languages(papers: DataFrame, lookup: DataFrame, column: str = "language") -> DataFrame:
    """Replace codes by names, keeping order, repeats and unknown codes.

    Records share few different language lists.  Each distinct list is
    translated once, by a join on its codes, and written, so their number is
    known: unless there are very many they are sent to every task, and records
    stay where they are.  A repeated code takes its least name.
    """
    names_ = lookup.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("language").alias("_name"))
    lists = papers.select(F.col(column).alias("_codes")).where(F.size("_codes") > 0).distinct()
    named = (lists.select("_codes", F.posexplode("_codes").alias("_pos", "_code"))
             .join(names_, F.col("_code") == F.col("code"), "left")
             .groupBy("_codes")
             .agg(F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_name", "_code").alias("v")))).alias("_pairs"))
             .select("_codes", F.col("_pairs.v").alias("_names")))
    return (papers.join(sent_if_small(named, "language-lists"), F.col(column) == F.col("_codes"), "left")
            .withColumn(column, F.coalesce("_names", column)).select(*papers.columns))


def prepare_records(papers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Blanks filled, authors labelled and counted, languages named; one row per record."""
    return translate_languages(with_author_count(fill_blanks(papers)), lookup)


def author_rows(papers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Paper records to labelled, counted, translated rows, one per author.

    Apart from the language names every step is per record.
    """
    return rows_from_prepared(prepare_records(papers, lookup))


def rows_from_prepared(p: DataFrame) -> DataFrame:
    """One row per author of already prepared records."""
    paper_cols = [c for c in p.columns if c not in ("authors", "numauthors")]
    # The resolved list always holds at least one entry.  ``inline_outer``
    # is used because the plain generator makes the optimizer infer a
    # non-empty filter and push it, with the whole author expression, below
    # the projections, where it would be evaluated again.
    rows = p.select(*paper_cols, "numauthors", F.inline_outer("authors"))
    rows = flag_first_author(rows)
    return rows.select(*paper_cols, "firstauthor", "first", "last", "initials", "numauthors")

