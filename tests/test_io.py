"""CSV, XML, stored tables and streaming ingest: round trips and equalities."""

import os
import tempfile
import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citespark.plans import jobs as J
from citespark.schemas import PAPER_COLUMNS
from citespark.session import scratch_path
from citespark.sources import xml as XML
from citespark.sources.store import read_tables, write_tables
from citespark.streaming.ingest import clean_articles, ingest_xml_stream
from tests import model as M


def _bag(df):
    return Counter(tuple(F_ if not isinstance(F_, list) else tuple(map(lambda x: tuple(x) if hasattr(x, "asDict") else x, F_))
                         for F_ in r) for r in df.collect())


def _norm_blank(df):
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
                       for c, t in df.dtypes])


def test_store_round_trip(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    p, a, pr = J._store(spark, sf001)
    names = {"papers": "p1", "authors": "a1", "pairs": "x1"}
    write_tables(p, a, pr, root, names)
    p2, a2, pr2 = read_tables(spark, root, names)
    assert (p2.count(), a2.count(), pr2.count()) == (p.count(), a.count(), pr.count())
    with pytest.raises(FileNotFoundError):
        read_tables(spark, root, {"papers": "missing"})


def _model_reason(xml):
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return "malformed_xml"
    if root.tag != "PubmedArticle":
        return "not_article"
    mc = root.find("MedlineCitation")
    pmid = mc.find("PMID") if mc is not None else None
    text = M.strip(pmid.text) if pmid is not None else None
    if not text:
        return "missing_pmid"
    if M.valid_id(text) is None:
        return "invalid_pmid"
    art = mc.find("Article")
    if art is None:
        return "missing_article"
    if art.find("Journal") is None:
        return "missing_journal"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_xml_rejects_match_parser(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    frags = J.table(spark, root, "medline_xml")
    got = {r.fragment_id: r.reason for r in XML.reject_xml_records(frags).collect()}
    want = {}
    for r in frags.collect():
        reason = _model_reason(r.xml)
        if reason:
            want[r.fragment_id] = reason
    assert got == want
    assert XML.accepted_fragments(frags).count() + len(got) == frags.count()


def test_stream_equals_bulk_and_survives_restart(spark, sf001):
    frags = J.table(spark, sf001, "medline_xml").orderBy("fragment_id").collect()
    by_file = {}
    for r in frags:
        by_file.setdefault(r.file_name, []).append(r.xml)
    base = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = base + "/in", base + "/out", base + "/ckpt"
    os.makedirs(src)
    lookup = J.lookup(spark, sf001)
    files = sorted(by_file)
    for i, name in enumerate(files):
        with open(os.path.join(src, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(by_file[name]) + "\n")
        if i % 2 == 1:
            ingest_xml_stream(spark, src, out, ckpt, lookup, files_per_trigger=1)
    first = ingest_xml_stream(spark, src, out, ckpt, lookup, files_per_trigger=1)
    again = ingest_xml_stream(spark, src, out, ckpt, lookup, files_per_trigger=1)
    bulk = clean_articles(J.table(spark, sf001, "medline_xml"), lookup)
    cols = [c for c in bulk.columns]
    assert again.count() == first.count()
    assert _bag(first.select(*cols)) == _bag(bulk.select(*cols))


def _reasons(spark, fragments):
    rows = spark.createDataFrame(list(enumerate(fragments)), "fragment_id long, xml string").withColumn("file_name", F.lit("f"))
    found = {r.fragment_id: r.reason for r in XML.reject_xml_records(rows).collect()}
    return [found.get(i) for i in range(len(fragments))]


def test_text_around_the_root_element(spark):
    # Made-up fragments: only comments, instructions and white space may stand around the element.
    good = ("<PubmedArticle><MedlineCitation><PMID>7</PMID><Article><Journal><Title>j</Title></Journal>"
            "</Article></MedlineCitation></PubmedArticle>")
    assert _reasons(spark, [good, "\ufeff" + good, "<!-- two\nlines -->\n" + good, good + "\n<!-- end\n -->\n"]) == [None] * 4
    assert _reasons(spark, [good + "<b/>", good + "text", good + good, "", good[:-5]]) == ["malformed_xml"] * 5
    assert _reasons(spark, ["<PubmedBookArticle><a>1</a></PubmedBookArticle>"]) == ["not_article"]


def test_files_give_the_same_papers_as_fragments(spark, sf0001):
    fragments = J.table(spark, sf0001, "medline_xml")
    folder = tempfile.mkdtemp(prefix="deliveries-") + "/xml"
    fragments.repartition(3).select("xml").write.text(folder)
    read = XML.read_papers(spark, folder)
    want = clean_articles(fragments)
    assert read.columns == ["file_name", *PAPER_COLUMNS]
    assert want.count() > 0 and _bag(read.drop("file_name")) == _bag(want)


def test_ends_of_elements(spark):
    """Closing tags inside comments or nested elements of the same name don't end an element."""
    mc = "<MedlineCitation><PMID>5</PMID><Article><Journal><Title>a</Title></Journal></Article></MedlineCitation>"
    # Made-up fragments, some of them deliberately broken.
    cases = [(f"<PubmedArticle>{mc}<!-- </PubmedArticle> --></PubmedArticle>", None),
             (f"<!-- a --><PubmedArticle id='>'>{mc}</PubmedArticle><!-- b --> ", None),
             ("<Note><Note>x</Note></Note>", "not_article"), ("<a.b x='/>'><a.b/></a.b>", "not_article"),
             ("<Note/><Note/>", "malformed_xml"), (f"<PubmedArticle>{mc}</PubmedArticle> text", "malformed_xml"),
             (f"<PubmedArticle>{mc}</PubmedArticle><PubmedArticle/>", "malformed_xml"), ("<PubmedArticle/>", "missing_pmid")]
    fragments = spark.createDataFrame([(i, "f", x) for i, (x, _) in enumerate(cases)], "fragment_id long, file_name string, xml string")
    found = {r.fragment_id: r.reason for r in XML.reject_xml_records(fragments).collect()}
    assert [found.get(i) for i in range(len(cases))] == [reason for _, reason in cases]


def test_a_failed_write_leaves_the_old_tables_together(spark):
    root = scratch_path(spark, "store")
    old, new = (spark.createDataFrame([(i,)], "id long") for i in (1, 2))
    broken = new.select(F.raise_error(F.lit("made up for the test")).alias("id"))
    write_tables(old, old, old, root)
    with pytest.raises(Exception, match="made up for the test"):
        write_tables(new, new, broken, root)
    assert [t.first().id for t in read_tables(spark, root)] == [1, 1, 1]
    write_tables(new, new, new, root, {"papers": "others"})
    assert [t.first().id for t in read_tables(spark, root)] == [1, 2, 2]


def test_root_check_reads_the_text_once(spark):
    # Comments are taken out by one pattern, which is costly on long texts.
    plan = spark.range(1).select(XML.ends_with_root(F.concat(F.lit("<a>"), "id")).alias("whole"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("CDATA") == 1
