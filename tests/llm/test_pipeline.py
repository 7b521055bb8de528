"""The pipeline on planted cases, and what holds for all corpus queries."""

from __future__ import annotations

import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.tables import tokenizer_path
from orderloom.sources.scratch import Scratch
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

NATIVE_QUERIES = [
    queries.quality_verdicts,
    queries.secret_spans,
    queries.personal_data_spans,
]
OTHER_QUERIES = [
    queries.near_duplicates,
    queries.repeated_passages,
    queries.quality_scores,
    queries.packed_pieces,
    queries.benchmark_leaks,
    queries.document_shards,
    queries.archived_pages,
    corpus_pipeline.run,
]


def test_every_stage_takes_effect(spark, tmp_path):
    # The junk, the test item and the token are made up.
    clean = {n: generate_text(n, 300) for n in range(20)}
    junk = {n: generate_text(n, 80).replace(" ", "### ") for n in range(20, 30)}
    item = generate_text(99, 40)
    planted = {
        30: clean[3],
        31: generate_text(4, 299),
        32: f"{generate_text(32, 100)} {item}",
        33: f'{generate_text(33, 100)} token = "{"0f" * 20}"',
        34: "too short",
    }
    location = write_corpus(
        tmp_path,
        documents=(clean | junk | planted).items(),
        labels=[(n, int(n in clean)) for n in range(27)],
        benchmark=[(1, item)],
    )
    packed: dict[int, list[int]] = {}
    for piece in corpus_pipeline.run(spark, location).orderBy("start").collect():
        packed.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    encode = Tokenizer.from_file(tokenizer_path()).encode
    expected = clean | {33: f'{generate_text(33, 100)} token = "[SECRET]"'}
    assert packed == {
        doc_id: [*encode(text).ids, 2] for doc_id, text in expected.items()
    }


def test_each_stage_takes_odd_rows_and_keeps_their_columns(spark, tmp_path):
    location = write_corpus(
        tmp_path, labels=[(None, None), (8, 1)], benchmark=[(None, None)]
    )
    docs = with_conflicting_columns(make_dataframe(spark, make_edge_case_documents()))
    *filtered, pieces = (
        stage(spark, docs, location) for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert [len(result.collect()) for result in filtered] == [10, 12, 17, 17]
    assert pieces.where("start = 0").count() == 17


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + OTHER_QUERIES, ids=lambda query: query.__name__
)
def test_empty_tables_give_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_queries_run_no_python_in_any_step(
    spark, tmp_path, query, monkeypatch, capsys
):
    save = Scratch.save

    def explained(scratch, rows, **measures):
        rows.explain()
        return save(scratch, rows, **measures)

    monkeypatch.setattr(Scratch, "save", explained)
    query(spark, write_corpus(tmp_path, documents=[(1, "a@example.com")])).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian", plans
    )
