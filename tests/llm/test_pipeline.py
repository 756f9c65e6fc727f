"""Each stage of the corpus pipeline on small documents, made up for the test, and all of them in a row."""

import numpy as np
import pytest

import corpus_pipeline
from tagpulse.llm.near_dedup import near_duplicates

from .rows import edited, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = prose(900, 13)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with documents, every third of them odd in its way, and a benchmark of one passage."""
    clean = [prose(i, 300) for i in range(8)]
    texts = {i: text for i, text in enumerate(clean)}
    texts |= {10: clean[0], 11: edited(clean[1], 150, 1), 12: f"{prose(20, 100)} {PASSAGE}", 13: f"{prose(22, 300)} token=abcdef0",
              14: None, 15: "", 16: "too short", 17: "again and again " * 60, 18: texts[2]}
    rows = [(i, text, None if i % 5 == 0 else "en", None, None if text is None else len(text)) for i, text in texts.items()]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def run_stage(spark, folder, stage, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    return docs, stage(spark, docs, folder)


def ids(rows):
    return sorted(row.doc_id for row in rows.collect())


def test_rejected_documents_go(spark, folder):
    docs, kept = run_stage(spark, folder, corpus_pipeline.keep_by_rules)
    assert ids(kept) == [*range(8), 10, 11, 12, 13, 18]
    assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty()


def test_one_document_of_each_group_stays(spark, folder):
    docs, kept = run_stage(spark, folder, corpus_pipeline.keep_one_copy)
    assert ids(kept) == sorted(row.doc_id for row in near_duplicates(docs).where("kept").collect())
    assert not {10, 11, 18} & set(ids(kept)) and {0, 1, 2, 14, 15} <= set(ids(kept))


def test_benchmark_text_goes(spark, folder):
    docs, kept = run_stage(spark, folder, corpus_pipeline.drop_benchmark_text)
    assert ids(kept) == [i for i in ids(docs) if i != 12]


def test_secrets_are_hidden_and_nothing_else_changes(spark, folder):
    docs, clean = run_stage(spark, folder, corpus_pipeline.hide_secrets)
    before, after = ({row.doc_id: row for row in rows.collect()} for rows in (docs, clean))
    assert [i for i in before if before[i] != after[i]] == [13]
    assert after[13].text == before[13].text.replace("token=abcdef0", "[SECRET]")
    assert after[13].n_chars == len(after[13].text)


def test_all_stages_in_a_row(spark, folder):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(rows) == [*range(8), 13]
    for i, row in rows.items():
        assert row.text == (prose(i, 300) if i < 8 else f"{prose(22, 300)} [SECRET]")
        assert row.n_tokens == len(np.frombuffer(row.ids, "<u4")) > 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=lambda v: v if isinstance(v, str) else "")
def test_stages_take_an_empty_table(spark, folder, name, stage):
    docs = spark.createDataFrame([], COLUMNS)
    assert run_stage(spark, folder, stage, docs)[1].count() == 0
