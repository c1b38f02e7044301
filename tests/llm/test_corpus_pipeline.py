"""The stages of the corpus pipeline on odd rows, and the pipeline as a whole."""

import datetime as dt
import os
import tempfile

import pytest

import corpus_pipeline

# Column names that operators use for results of their own clash with those of the table.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, accepted boolean, "
          "_found long, found string, n_replaced string, row date, topic string, draw double, component_id string")
PROSE = "The night train left the harbour late and nobody on platform {} seemed to mind the rain that fell on the town. "


def table(spark, rows):
    clash = ("x", False, 5, "f", "r", dt.date(2020, 1, 1), "t", 0.5, "c")
    return spark.createDataFrame([(i, text, lang, source, len(text or ""), *clash) for i, text, lang, source in rows], SCHEMA)


def odd_rows():
    """Made-up documents: prose, a near copy, repeated rows, personal data, empty, null and very long texts."""
    long = " ".join(f"word{i}" for i in range(60_000))
    prose = "".join(PROSE.format(i) for i in range(30))
    yield from [(1, prose, "en", "web"), (2, prose + "End.", "en", None), (3, None, None, None), (4, "", "en", "web"),
                (5, long, "en", "web"), (6, "Mrs Clara Webb wrote to ann@shop.example.com today.", "en", "web")]
    yield from [(7, "A short text of its own.", None, "web")] * 2


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_survive_odd_rows(spark, name, stage):
    docs = table(spark, odd_rows())
    kept = stage(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    before, after = ([tuple(row) for row in frame.collect()] for frame in (docs, kept))
    if name == "personal_data":
        changed = [row for row in after if row not in before]
        assert len(after) == len(before) and [row[0] for row in changed] == [6] and "Webb" not in changed[0][1]
    else:
        assert set(after) <= set(before)
    if name == "quality":
        assert sorted(row[0] for row in after) == [1, 2, 3, 4, 5, 6, 7, 7]
    if name == "near_copies":
        assert sorted(row[0] for row in after) == [1, 3, 4, 5, 6, 7, 7]
    assert stage(spark, docs.limit(0), "").count() == 0


def test_pipeline_packs_what_the_stages_keep(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    table(spark, odd_rows()).write.parquet(os.path.join(folder, "documents.parquet"))
    packed = corpus_pipeline.run(spark, folder).collect()
    assert packed and {row.doc_id for row in packed} <= {1, 3, 4, 5, 6, 7}
