"""A plain-Python model of the cleaning and search rules, row at a time.

Tests run it over the same tables as the Spark jobs and compare results; it
is written independently of the column expressions, for readability only.
"""

from __future__ import annotations

import ast
import calendar
import datetime as dt
import re

MONTHS = {"jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6, "jul": 7, "aug": 8,
          "sep": 9, "oct": 10, "nov": 11, "dec": 12, "spr": 3, "sum": 6, "fal": 9, "win": 11}


def strip(s):
    return None if s is None else s.strip()


def valid_id(text):
    t = strip(text)
    if not t or not re.fullmatch(r"[0-9]+", t):
        return None
    v = int(t)
    return v if 1 <= v <= 99_999_999 else None


def month_of(text):
    if text is None:
        return None
    m = text.strip().lower()
    if m in MONTHS:
        return MONTHS[m]
    if re.fullmatch(r"0?[1-9]|1[0-2]", m):
        return int(m)
    return None


def assemble(year, month, day):
    y = strip(year)
    if y is None or not re.fullmatch(r"[0-9]{4}", y) or int(y) < 1:
        return None
    y = int(y)
    m = month_of(month)
    d = 1
    if m is not None and day is not None and re.fullmatch(r"[0-9]{1,9}", day.strip()):
        dd = int(day.strip())
        if 1 <= dd <= calendar.monthrange(y, m)[1]:
            d = dd
    return dt.date(y, m or 1, d)


def medline(text):
    if text is None:
        return None
    y = re.search(r"[0-9]{4}", text)
    if not y or int(y.group(0)) < 1:
        return None
    w = re.search(r"[^\W\d_]+", text)
    m = MONTHS.get(w.group(0)[:3].lower(), 1) if w else 1
    return dt.date(int(y.group(0)), m, 1)


def pubdate(mc):
    art = (mc or {}).get("Article")
    pd_ = (((art or {}).get("Journal") or {}).get("JournalIssue") or {}).get("PubDate")
    d = assemble(pd_["Year"], pd_["Month"], pd_["Day"]) if pd_ else None
    if d is None and pd_:
        d = medline(pd_["MedlineDate"])
    if d is None and art and art.get("ArticleDate"):
        a = art["ArticleDate"][0]
        d = assemble(a["Year"], a["Month"], a["Day"])
    return d


def journal_date(mc):
    art = (mc or {}).get("Article")
    pd_ = (((art or {}).get("Journal") or {}).get("JournalIssue") or {}).get("PubDate")
    return assemble(pd_["Year"], pd_["Month"], pd_["Day"]) if pd_ else None


def norm_author(a, order):
    first = None if a["ForeName"] is None else a["ForeName"].lower().strip()
    last = None if a["LastName"] is None else a["LastName"].lower().strip()
    ini = None if a["Initials"] is None else a["Initials"].lower().strip().replace(" ", "")
    if first is not None and first.replace(" ", "") == ini:
        first = None
    cand = None
    pieces = None
    if first is not None and " " in first:
        pieces = [p.replace(".", "").replace(",", "") for p in first.split(" ")]
        pieces = [p for p in pieces if p != ""]
        cand = "".join(p[0] for p in pieces)
        if ini is not None and ini == cand:
            first = " ".join(p for p in pieces if len(p) > 1)
    if ini is None:
        ini = cand if cand is not None else (first[0] if first else None)
    return (order, first, last, ini)


def split_number(text):
    if text is None:
        return (None, None, None)
    t = text.lower().strip()
    if re.fullmatch(r"[0-9]+", t):
        return (int(t), None, None)
    a, mid, b = re.match(r"([0-9]*)([^0-9]*)([0-9]*)", t).groups()
    labelled = ("vol" in mid or "iss" in mid) and b != ""
    num = int(a) if a else (int(b) if labelled else None)
    if mid == "-":
        q = "Issue Range"
    elif "sup" in mid:
        q = "Supplement"
    elif "part" in mid or "pt" in mid or "cz" in mid:
        q = "Part"
    elif "spec" in mid:
        q = "Special No."
    else:
        q = None
    return (num, q, None if labelled else b)


def pages(pg):
    if pg is None:
        return (None, None)
    s = pg["StartPage"] or None
    e = pg["EndPage"] or None
    if s is None and e is None:
        toks = [t for t in re.split(r"[ :/-]+", pg["MedlinePgn"] or "") if t]
        if len(toks) == 1:
            return (toks[0], toks[0])
        if len(toks) == 2:
            return (toks[0], toks[1])
        return (None, None)
    return (s, e if e is not None else s)


def keywords(kl):
    if kl is None:
        return None
    out = set()
    for lst in kl:
        for k in (lst or {}).get("Keyword") or []:
            if k is not None:
                out.add(k.lower().strip())
    return sorted(out)


def clean_date_text(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})[ -/]*?([0-9]{1,2})[ -/]*?([0-9]{1,2})", text)
    if not m:
        return None
    y, mo, d = (int(x) for x in m.groups())
    try:
        dt.date(y, mo, d)
    except ValueError:
        return None
    return f"{y:04d}/{mo:02d}/{d:02d}"


_ATOM = r"[a-z0-9!#$%&'*+/=?^_`{|}~-]+"
_LABEL = r"[a-z0-9](?:[a-z0-9-]*[a-z0-9])?"


def clean_email(text):
    if text is None:
        return None
    e = text.strip().lower()
    return e if re.fullmatch(rf"{_ATOM}(?:\.{_ATOM})*@{_LABEL}(?:\.{_LABEL})+", e) else None


# ---------------------------------------------------------------- export rows

def integer_cell(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", text):
        return None
    return int(text.split(".")[0])


def date_cell(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def literal(text):
    if text is None or text == "":
        return None
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None


def authors_cell(text):
    v = literal(text)
    if not isinstance(v, list):
        return None
    return [(None if a.get("order") is None else int(a["order"]), a.get("first"), a.get("last"),
             a.get("initials")) for a in v]


def keywords_cell(text):
    v = literal(text)
    return sorted(v) if isinstance(v, (list, set)) else None


def language_cell(text):
    v = literal(text)
    return list(v) if isinstance(v, list) else None


def blank(s):
    return None if s == "" else s


def resolve_authors(authors):
    """Returns (resolved list, numauthors)."""
    a = [(o, blank(f), blank(l), blank(i)) for (o, f, l, i) in (authors or [])]
    if not a or (len(a) == 1 and a[0][2] is None):
        return [(None, None, "None Listed", None)], 0
    first = min(range(len(a)), key=lambda i: (a[i][0] is None, a[i][0] if a[i][0] is not None else 0, i))
    out = []
    for i, (o, f, l, ini) in enumerate(a):
        if l is None:
            if i == first:
                out.append((o, f, "Failed Capture", ini))
        else:
            out.append((o, f, l, ini))
    return out, len(out)


def full_name(first, last, initials):
    parts = [p for p in (initials, last, first) if p is not None]
    return " ".join(parts) if parts else None


def phrase_count(text, keyword):
    if text is None:
        return 0
    pat = r"(?<!\w)" + re.escape(keyword) + r"(?!\w)"
    return len(re.findall(pat, text.lower()))


def score(title, abstract, kws, keyword):
    return (phrase_count(title, keyword) + phrase_count(abstract, keyword)
            + sum(phrase_count(k, keyword) for k in (kws or [])))
