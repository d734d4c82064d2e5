"""Each stage of the pipeline on odd rows: nulls, empty and repeated ones."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the test.
A, B = ("some words that all stand here once and then once more in turn " * 1).strip(), "quite another text about ships and the cold sea in winter time"


def _kept(spark, rows):
    docs = spark.createDataFrame([(i, t, "en", "web", None) for i, t in rows], SCHEMA)
    made = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert made.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in made.collect()), key=repr)


def test_texts_are_judged_by_themselves(spark):
    near = A.replace("turn", "line") + " and so on and on until the very end of this"
    longer = near + " line"
    rows = [(1, A), (2, A), (2, B), (2, B), (3, None), (4, None), (4, None), (5, ""), (None, A), (None, A), (6, near), (6, longer)]
    got = _kept(spark, rows)
    one = [(6, t) for t in (near, longer) if (6, t) in got]
    assert len(one) == 1
    assert got == sorted([(1, A), (2, B), (3, None), (4, None), (5, ""), (None, A), (None, A), *one], key=repr)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_odd_tables(spark, data_dir, name, stage):
    folder = f"{data_dir}/sf0.001"
    odd = [(None, None, None, None, None), (7, None, "en", None, None), (7, "", None, "web", 0), (8, B, "en", "web", None), (8, B, "en", "web", None)]
    rows = spark.createDataFrame(odd, SCHEMA)
    made = stage(spark, rows, folder)
    assert name == "token output" or made.columns == rows.columns
    assert stage(spark, rows.limit(0), folder).count() == 0 and made.count() <= 3 * len(odd)
