"""The corpus pipeline on small made-up tables."""

import corpus_pipeline
import pytest
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def staged(spark, scratch):
    """The documents that are left after every stage but packing."""
    def run(rows, schema=SCHEMA, extra=()):
        docs = spark.createDataFrame([(i, t, "en", "made up", len(t or ""), *extra) for i, t in rows], schema)
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
            stage(spark, docs, data_dir("sf0.001")).write.parquet(f"{scratch}/{number}")
            docs = spark.read.parquet(f"{scratch}/{number}")
        return docs

    return run


def test_stages_keep_one_of_each_repeated_row_and_rows_without_id(staged, prose):
    twice, nameless, shared = prose(1, 120), prose(2, 120), prose(3, 120)
    rows = [(1, twice), (1, twice), (None, nameless), (None, nameless), (None, shared), (2, shared), (3, prose(4, 120)), (3, prose(5, 120))]
    found = sorted(((r.doc_id, r.text) for r in staged(rows).collect()), key=str)
    assert found == sorted([(1, twice), (None, nameless), (2, shared), rows[6], rows[7]], key=str)


def test_passages_of_over_fifty_words_go_and_other_text_stays(staged, prose):
    passage, line = " ".join(w[:5] for w in prose(1, 51).split()), prose(2, 30)
    assert len(passage) < 400
    rows = [(i, f"{prose(10 + i, 90)} {i}\n{passage if i % 2 else line}\n{i} {prose(30 + i, 90)}") for i in range(8)]
    found = {r.doc_id: r.text for r in staged(rows).collect()}
    assert len(found) == 8
    for i, text in rows:
        assert found[i].replace("\n", "") == (text.replace(passage, "").replace("\n", "") if i % 2 else text.replace("\n", ""))


def test_extra_columns_with_the_names_of_working_columns(staged, prose):
    docs = staged([(i, prose(i, 100)) for i in range(3)], SCHEMA + ", row_id long, corpus_row_id long, keep int, component_id int, contaminated int", (7, 8, 0, 1, 1))
    assert [r.row_id for r in docs.collect()] == [7] * 3


def test_empty_table(spark, staged):
    docs = staged([])
    assert docs.count() == 0 and corpus_pipeline.STAGES[4][1](spark, docs, data_dir("sf0.001")).count() == 0
