"""Stages of the corpus pipeline on rows with null and repeated ids."""

import pytest

import corpus_pipeline
from tests.llm.test_documents import frame, prose


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct_texts, corpus_pipeline.no_near_duplicates])
def test_one_row_of_equal_texts_stays(spark, stage):
    a, b, c = (prose(i, 200) for i in (1, 2, 3))
    docs = frame(spark, [(1, a), (1, a), (None, a), (4, a), (2, b), (2, c), (3, c), (None, prose(4, 200)), (-5, b)])
    kept = stage(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (-5, b), (2, c), (0, prose(4, 200))])


def test_bad_rows_go_whatever_their_id(spark, tmp_path):
    # Made-up junk text, also under a null id and under the id of a good text.
    junk = "### $$$ %%% " * 30
    rows = [(i, (prose(i, 60) if i % 5 else junk), "en", "good" if i % 5 else "bad") for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, junk, "en", "bad"), (501, junk, "en", "bad")], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.good_quality(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(i, prose(i, 60)) for i in range(600) if i % 5]


def test_all_stages(spark, tmp_path):
    # Made-up documents: good prose, junk, copies, a near copy, a benchmark passage, odd rows, and columns named like a key.
    passage, long = prose(70, 40), prose(71, 300)
    texts = [(i, prose(i, 60) if i % 5 else "### $$$ %%% " * 30, "good" if i % 5 else "bad") for i in range(600)]
    texts += [(700, prose(1, 60), "good"), (701, long, "good"), (702, long + " end", "good"), (703, f"{prose(72, 100)} {passage}", "good"),
              (704, prose(73, 100_000), "good"), (None, prose(5074, 60), "good"), (None, None, None)]
    schema = "doc_id long, text string, source string, lang string, row_key int, _row_key string, n_tokens string"
    docs = spark.createDataFrame([(*t, "en", 1, "-", "-") for t in texts], schema)
    docs.write.parquet(f"{tmp_path}/all/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    for folder in ("all", "none"):
        spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
        spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, f"{tmp_path}/all").collect()
    ids = {r.doc_id for r in kept}
    assert ids >= {i for i in range(600) if i % 5} | {701, 704, None} and not ids & {0, 5, 700, 702, 703}
    assert all(len(r.ids) == r.n_tokens for r in kept)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
