"""The stages of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, source string, id string, times int, size int, _id int, _key int, _times int, _turn int, row int, key int"
)


def words(start: int, count: int = 40) -> str:
    return " ".join(f"w{(start * 1009 + i) * 7919 % 100_003}" for i in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, an id with two texts, rows without an id, and columns named like the stages' own."""
    texts = [(1, words(1)), (2, words(2)), (2, words(3)), (3, words(1)), (None, words(2)), (None, words(4)), (None, words(5))]
    texts += [(4, words(6)), (4, words(6)), (5, None), (6, "")]
    rows = [(i, t, None if i == 4 else "s", "x", *range(7, 15)) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


def test_one_document_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = {(1, words(1)), (2, words(2)), (2, words(3)), (None, words(4)), (None, words(5)), (4, words(6)), (5, None)}
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == len(want) and set(found) == want
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_mix_keeps_columns_and_does_not_multiply_repeated_rows(spark, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = [tuple(r) for r in mixed.collect()]
    assert {r for r in rows} <= {tuple(r) for r in docs.collect()}
    assert all(rows.count(r) <= (4 if r[0] == 4 else 2) for r in rows)
    assert any(r[0] is None for r in rows)
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0


def test_personal_data_keeps_columns_and_rows(spark, docs):
    with_length = docs.selectExpr("*", "length(text) n_chars")
    hidden = corpus_pipeline.hide_personal_data(spark, with_length, "")
    assert sorted(map(str, hidden.collect())) == sorted(map(str, with_length.collect()))


def test_toxic_documents_go(spark, docs, scratch):
    """Invented texts, every third with a word that marks it as toxic."""
    rows = [(i, words(i) + (" awful" if i % 3 == 0 else ""), "s", "x", *range(7, 15)) for i in range(900)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows, SCHEMA).unionByName(docs), scratch)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.filter("doc_id > 6").collect()}
    clean = {i for i in range(7, 900) if i % 3}
    assert len(left & clean) > 0.98 * len(clean) and len(left - clean) < 10
    assert kept.filter("text is null").count() == 1


def test_encoding_and_the_whole_run(spark, docs, scratch):
    encoded = corpus_pipeline.encode(spark, docs, scratch).collect()
    assert len(encoded) == docs.count() and all(r.decodes for r in encoded)
    docs.selectExpr("*", "length(text) n_chars").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert result.count() > 0 and result.filter("not decodes").count() == 0
