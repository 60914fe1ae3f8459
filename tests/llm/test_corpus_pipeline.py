import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, line int"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, name, stage):
    """Rows without text, repeated rows and columns named like the stages' own."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(1, None, None, None, None, None, None), (2, "", "en", "a", 0, 1.0, 1), (3, " \n\n", "en", "a", 3, 1.0, 1)]
    rows += [(4, "the river runs past the old mill and on to the sea", "en", "b", 50, 0.5, 2)] * 2
    rows += [(None, "a text of its own that has no name but many words", "en", "b", 50, 0.5, 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out, none = stage(spark, docs, tables), stage(spark, docs.where("false"), tables)
    assert none.count() == 0
    ids = [r.doc_id for r in out.select("doc_id").collect()]
    assert 4 in ids and None in ids
    if name == "ngram_jaccard_join":
        assert sorted(ids, key=str) == [1, 2, 3, 4, None]
    if name != corpus_pipeline.STAGES[-1][0]:
        assert out.columns == none.columns == docs.columns


def test_texts_of_one_id_are_judged_alone(spark):
    """A repeated row goes, and a copy of an earlier text doesn't take its id's other text along."""
    rows = [(1, "a b c d e f g"), (5, "a b c d e f g"), (5, "only here are these words"), (5, "only here are these words"), (None, "a b c d e f g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, "").collect())) == [rows[0], rows[2]]
