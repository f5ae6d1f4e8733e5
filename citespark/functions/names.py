"""Author name rules: numbering, given names versus initials, missing surnames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citespark.functions.text import col, lower_strip
from citespark.schemas import AUTHORS

NONE_LISTED = "None Listed"
FAILED_CAPTURE = "Failed Capture"
LABELS = (NONE_LISTED, FAILED_CAPTURE)


def _initials_of(text: Column) -> Column:
    """First character of every space-separated piece, concatenated."""
    return F.regexp_replace(F.regexp_replace(text, "([^ ])[^ ]*", "$1"), " ", "")


def _long_pieces(text: Column) -> Column:
    """The pieces longer than one character, joined by single spaces."""
    no_single = F.regexp_replace(text, "(?<![^ ])[^ ](?![^ ])", "")
    return F.trim(F.regexp_replace(no_single, " +", " "))


def normalize_author_array(authors: str | Column) -> Column:
    """Raw ``Author`` elements to ``(order, first, last, initials)`` structs.

    1. Lowercase and strip all three parts; remove spaces from the initials.
    2. A given name that equals the initials once its spaces are removed is
       only initials, so it becomes null.
    3. A given name with a space is split on spaces, '.' and ',' are deleted
       and empty pieces dropped; the first letters of the pieces form the
       candidate initials.
    4. When the initials equal the candidate, the given name keeps only the
       pieces longer than one character (possibly none: '').
    5. Missing initials become the candidate, else the given name's first letter.

    The steps are separate ``transform`` passes over small structs, so no
    intermediate value is computed twice, and the pieces are handled with
    regular expressions over the cleaned text rather than nested lambdas.
    """
    a = F.transform(col(authors), lambda x, i: F.struct(
        (i + 1).alias("order"),
        lower_strip(x["ForeName"]).alias("first"),
        lower_strip(x["LastName"]).alias("last"),
        F.replace(lower_strip(x["Initials"]), F.lit(" "), F.lit("")).alias("initials")))

    def only_initials(x):
        return F.coalesce(F.replace(x["first"], F.lit(" "), F.lit("")) == x["initials"], F.lit(False))

    # ``text``: the given name without '.' and ',', when it has pieces to split.
    a = F.transform(a, lambda x: F.struct(
        x["order"].alias("order"),
        F.when(only_initials(x), F.lit(None)).otherwise(x["first"]).alias("first"),
        x["last"].alias("last"),
        x["initials"].alias("initials"),
        F.when(~only_initials(x) & F.contains(x["first"], F.lit(" ")),
               F.regexp_replace(x["first"], "[.,]", "")).alias("text")))
    a = F.transform(a, lambda x: x.withField("candidate", _initials_of(x["text"])))
    return F.transform(a, lambda x: F.struct(
        x["order"].alias("order"),
        F.when(x["initials"].isNotNull() & (x["initials"] == x["candidate"]), _long_pieces(x["text"]))
        .otherwise(x["first"]).alias("first"),
        x["last"].alias("last"),
        F.coalesce(x["initials"], x["candidate"], F.substring(x["first"], 1, 1)).alias("initials")))


def _first_index(authors: Column) -> Column:
    """Position of the entry with the lowest order (ties and nulls by position)."""
    keyed = F.transform(authors, lambda x, i: F.struct(
        x["order"].isNull().alias("k0"), x["order"].alias("k1"), i.alias("k2")))
    return F.array_min(keyed)["k2"]


def is_unlisted(authors: str | Column) -> Column:
    """No authors at all, or one author without a surname."""
    a = col(authors)
    n = F.coalesce(F.size(a), F.lit(0))
    return (a.isNull() | (n <= 0) |
            ((n == 1) & F.get(a, 0)["last"].isNull()))


def first_index(authors: str | Column) -> Column:
    """Position of the entry with the lowest order; compute it once per record."""
    return _first_index(col(authors))


def resolve_missing_authors(authors: str | Column, first: str | Column,
                            unlisted: str | Column) -> Column:
    """Apply the missing-author labels to one author array.

    No authors, or a single author without a surname (``unlisted``, see
    :func:`is_unlisted`), becomes one entry with last = 'None Listed' and all
    else null.  Otherwise the first entry (position ``first``, see
    :func:`first_index`) without a surname is labelled 'Failed Capture'
    (other fields kept) and any later entry without a surname is dropped.
    Both per-record inputs are plain columns computed beforehand, so the
    per-author lambdas only compare against them.
    """
    a = col(authors)
    fi = col(first)
    label = F.array(F.struct(F.lit(None).cast("int").alias("order"),
                             F.lit(None).cast("string").alias("first"),
                             F.lit(NONE_LISTED).alias("last"),
                             F.lit(None).cast("string").alias("initials")))
    marked = F.transform(a, lambda x, i: F.when(fi.isNotNull() & (i == fi) & x["last"].isNull(),
                                                 x.withField("last", F.lit(FAILED_CAPTURE)))
                         .otherwise(x))
    kept = F.filter(marked, lambda x: x["last"].isNotNull())
    return F.when(col(unlisted), label).otherwise(kept)


def count_surviving(authors: str | Column) -> Column:
    """Number of authors left by :func:`resolve_missing_authors`; 0 when unlisted.

    One ``aggregate`` pass that reads the list once: a filter on the count
    may be pushed below the projection that decodes the list, and then it
    costs one more pass, not one per use.  The entry with the lowest order
    always survives (as itself or as 'Failed Capture'); every other entry
    survives when it has a surname.
    """
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("named"),
                     F.lit(None).cast("struct<k0:boolean,k1:int,k2:int,nolast:boolean>").alias("best"))

    def step(acc, x):
        key = F.struct(x["order"].isNull().alias("k0"), x["order"].alias("k1"), acc["n"].alias("k2"),
                       x["last"].isNull().alias("nolast"))
        return F.struct((acc["n"] + 1).alias("n"),
                        (acc["named"] + F.when(x["last"].isNotNull(), 1).otherwise(0)).alias("named"),
                        F.when(acc["best"].isNull() | (key < acc["best"]), key)
                        .otherwise(acc["best"]).alias("best"))

    def finish(acc):
        unlisted = (acc["n"] == 0) | ((acc["n"] == 1) & acc["best"]["nolast"])
        return F.when(unlisted, F.lit(0)).otherwise(
            acc["named"] + F.when(acc["best"]["nolast"], 1).otherwise(0))

    return F.aggregate(F.coalesce(col(authors), F.array().cast(AUTHORS)), start, step, finish)


def full_name(initials: Column, last: Column, first: Column) -> Column:
    """Initials, surname and given name joined by spaces, nulls skipped."""
    return F.when(initials.isNull() & last.isNull() & first.isNull(), F.lit(None)) \
        .otherwise(F.concat_ws(" ", initials, last, first))
