"""Decoding of Python literal text (lists, sets, dicts of strings) into arrays.

Interchange CSV files carry nested values as the text Python prints for
them, e.g. ``[{'order': '1', 'first': 'mary', ...}]`` or ``{'hiv', 'care'}``.
The text is parsed, never evaluated: it is cut into literal tokens with one
regular expression, each token is rewritten as JSON, and ``from_json`` builds
the array.  Everything runs inside the JVM, so no Python worker is involved.
JSON text (which this package writes) passes through unchanged, so both forms
are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citespark.functions.text import col
from citespark.schemas import AUTHOR

# One literal token: a single- or double-quoted string (escapes allowed), a
# bare word (None, True, False, null, set), a number, or a punctuation mark.
_SQ = r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
_DQ = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_WORD = r"[A-Za-z_][A-Za-z0-9_]*+"
_NUMBER = r"-?[0-9][0-9.eE+-]*+"
_PUNCT = r"[\[\]{}(),:]"
TOKEN = rf"(?s)(?:{_SQ}|{_DQ}|{_WORD}|{_NUMBER}|{_PUNCT})"
# Shapes of whole cells: a string or nothing, lists and sets of them, and lists
# of records with such values (or numbers, as JSON writes the order).
_TEXT = rf"(?:{_SQ}|{_DQ}|None|null)\s*+"
_ITEMS = rf"{_TEXT}(?:,\s*+{_TEXT})*+"
STRING_LIST = rf"(?s)^\s*+\[\s*+(?:{_ITEMS})?+\]\s*+\z"
STRING_SET = rf"(?s)^\s*+(?:\[\s*+(?:{_ITEMS})?+\]|\{{\s*+{_ITEMS}\}}|set\(\s*+\))\s*+\z"
_PAIR = rf"(?:{_SQ}|{_DQ})\s*+:\s*+(?:{_NUMBER}\s*+|{_TEXT})"
_RECORD = rf"\{{\s*+(?:{_PAIR}(?:,\s*+{_PAIR})*+)?+\}}\s*+"
RECORD_LIST = rf"(?s)^\s*+\[\s*+(?:{_RECORD}(?:,\s*+{_RECORD})*+)?+\]\s*+\z"

# An even run of backslashes that is not itself escaped: the prefix that makes
# the next character an unescaped one.
_EVEN = r"(?<!\\)((?:\\\\)*+)"


def _python_escapes_to_json(inner: Column) -> Column:
    """Rewrite the escapes JSON lacks: \\', \\xNN and \\UNNNNNNNN."""
    # Higher characters are written out; an escaped backslash is a piece of its own.
    pieces = F.regexp_extract_all(inner, F.lit(r"(?s)\\U00(?:0[1-9a-fA-F]|10)[0-9a-fA-F]{4}|\\.|[^\\]+"), 0)
    high = F.array_join(F.transform(pieces, lambda p: F.when(
        p.rlike(r"^\\U00(0[1-9a-fA-F]|10)"), F.decode(F.unhex(F.substring(p, 3, 8)), "UTF-32")).otherwise(p)), "")
    inner = F.when(F.contains(inner, F.lit("\\U")), high).otherwise(inner)
    s = F.regexp_replace(inner, _EVEN + r"\\'", "$1'")
    s = F.regexp_replace(s, _EVEN + r"\\x([0-9a-fA-F]{2})", "$1\\\\u00$2")
    return F.regexp_replace(s, _EVEN + r"\\U0000([0-9a-fA-F]{4})", "$1\\\\u$2")


def _token_to_json(t: Column, sets_as_lists: bool) -> Column:
    inner = F.substring(t, F.lit(2), F.length(t) - 2)
    single = F.regexp_replace(_python_escapes_to_json(inner), _EVEN + '"', '$1\\\\"')
    rules = (F.when(t.startswith("'"), F.concat(F.lit('"'), single, F.lit('"')))
             .when(t.startswith('"'), F.concat(F.lit('"'), _python_escapes_to_json(inner), F.lit('"')))
             .when(t == "None", F.lit("null"))
             .when(t == "True", F.lit("true"))
             .when(t == "False", F.lit("false")))
    if sets_as_lists:
        rules = (rules.when(t == "set", F.lit(""))
                 .when(t.isin("{", "("), F.lit("["))
                 .when(t.isin("}", ")"), F.lit("]")))
    return rules.otherwise(t)


def literal_to_json(text: str | Column, shape: str, sets_as_lists: bool = False) -> Column:
    """JSON text for a Python literal cell, or null when it hasn't the given shape."""
    t = col(text)
    tokens = F.regexp_extract_all(t, F.lit(TOKEN), 0)
    json = F.array_join(F.transform(tokens, lambda x: _token_to_json(x, sets_as_lists)), "")
    return F.when(F.coalesce(t.rlike(shape), F.lit(False)), json)


_RAW_AUTHOR = "array<struct<order:string,first:string,last:string,initials:string>>"


def decode_authors(text: str | Column) -> Column:
    """``[{'order': '1', 'first': ..., 'last': ..., 'initials': ...}, ...]`` to structs.

    ``order`` is text in the literal and becomes an integer; None becomes null.
    """
    raw = F.from_json(literal_to_json(text, RECORD_LIST), _RAW_AUTHOR)
    return F.transform(raw, lambda a: F.struct(
        a["order"].try_cast("int").alias("order"),
        a["first"].alias("first"), a["last"].alias("last"),
        a["initials"].alias("initials"))).cast(
        f"array<struct<{','.join(f'{f.name}:{f.dataType.simpleString()}' for f in AUTHOR.fields)}>>")


def decode_string_list(text: str | Column) -> Column:
    """``['eng', 'fre']`` to an array of strings, order kept."""
    return F.from_json(literal_to_json(text, STRING_LIST), "array<string>")


def decode_keywords(text: str | Column) -> Column:
    """List or set literal (``set()`` included) to a sorted array of strings."""
    return F.array_sort(F.from_json(literal_to_json(text, STRING_SET, sets_as_lists=True), "array<string>"))
