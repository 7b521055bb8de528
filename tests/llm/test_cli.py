"""End-to-end tests for the corpus CLI. All texts, addresses and tokens are synthetic."""

from __future__ import annotations

from itertools import count

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from orderloom.llm.cli import main
from orderloom.llm.tables import tokenizer_path
from tests.llm.corpus import count_row_occurrences, generate_text, write_corpus

CLEAN_DOCUMENTS = {n: generate_text(n, 120) for n in range(20)}
LOW_QUALITY_DOCUMENTS = {
    n: generate_text(n, 80).replace(" ", "### ") for n in range(20, 30)
}
LABELS = [(n, int(n in CLEAN_DOCUMENTS)) for n in range(2, 28)]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command on a directory and returns the output directory."""
    step_counter = count()

    def run_command(name: str, source: str, *options: str) -> str:
        target = str(tmp_path / f"step-{next(step_counter)}")
        main([name, source, target, *options], spark)
        return target

    return run_command


def test_chained_cleaning_commands_preserve_columns(spark, tmp_path, run, capsys):
    benchmark_question = generate_text(98, 30)
    boilerplate = generate_text(99, 40)
    dirty_documents = {
        30: CLEAN_DOCUMENTS[3],
        31: f"{generate_text(31, 100)} {benchmark_question}",
        32: f'{generate_text(32, 100)} token = "{"0f" * 20}"',
        33: f"{generate_text(33, 100)} ada@example.com Bluebird",
        34: f"{boilerplate} {generate_text(34, 100)}",
        35: f"{boilerplate} {generate_text(35, 100)}",
    }
    texts = CLEAN_DOCUMENTS | LOW_QUALITY_DOCUMENTS | dirty_documents
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "en", "web", len(text)) for n, text in texts.items()],
        labels=LABELS,
        items=[(1, benchmark_question, "yes")],
    )
    docs_path = f"{corpus_dir}/documents.parquet"
    docs_path = run(
        "filter-quality", docs_path, "--labels", f"{corpus_dir}/labels.parquet"
    )
    assert capsys.readouterr().out.strip()
    docs_path = run("drop-near-duplicates", docs_path)
    docs_path = run(
        "decontaminate", docs_path, "--benchmark", f"{corpus_dir}/items.parquet"
    )
    docs_path = run("mask-secrets", run("remove-repeats", docs_path))
    docs_path = run("sanitise", docs_path, "--protect", "bluebird")
    expected = CLEAN_DOCUMENTS | {
        32: f'{generate_text(32, 100)} token = "[SECRET]"',
        33: f"{generate_text(33, 100)} [EMAIL] [PROTECTED]",
        34: generate_text(34, 100),
        35: generate_text(35, 100),
    }
    expected_rows = ((n, text, "en", "web", len(text)) for n, text in expected.items())
    assert count_row_occurrences(
        spark.read.parquet(docs_path)
    ) == count_row_occurrences(expected_rows)


def test_scores_shards_and_sequences_cover_all_documents(spark, tmp_path, run):
    texts = CLEAN_DOCUMENTS | LOW_QUALITY_DOCUMENTS
    corpus_dir = write_corpus(tmp_path, documents=texts.items(), labels=LABELS)
    docs_path = f"{corpus_dir}/documents.parquet"

    scores_path = run(
        "score-quality", docs_path, "--labels", f"{corpus_dir}/labels.parquet"
    )
    predictions = {
        n: score > 0.5 for n, score in spark.read.parquet(scores_path).collect()
    }
    assert predictions == {n: n in CLEAN_DOCUMENTS for n in texts}

    shards_path = run(
        "shard", docs_path, "--by", "doc_id", "--shards", "3", "--balance", "rows"
    )
    shard_assignments = spark.read.parquet(shards_path).select("doc_id", "shard")
    assert count_row_occurrences(shard_assignments) == count_row_occurrences(
        (n, n // 10) for n in texts
    )

    packed_path = run(
        "pack",
        docs_path,
        "--tokenizer",
        tokenizer_path(),
        "--end-id",
        "2",
        "--length",
        "500",
    )
    sequences = spark.read.parquet(packed_path).orderBy("sequence_id").collect()
    assert {row.length for row in sequences[:-1]} == {500}
    token_ids = np.concatenate(
        [np.frombuffer(row.ids, "<u4")[: row.length] for row in sequences]
    )
    encode = Tokenizer.from_file(tokenizer_path()).encode
    assert sorted(token_ids) == sorted(
        token_id for text in texts.values() for token_id in (*encode(text).ids, 2)
    )


def test_archive_restore_round_trip(spark, tmp_path, run):
    pages = [
        (n, f"https://example.com/{n}", f"<p>{generate_text(n % 2, 40)}</p>")
        for n in range(5)
    ]
    archive_path = run(
        "archive", f"{write_corpus(tmp_path, pages=pages)}/pages.parquet"
    )
    restored = spark.read.parquet(run("restore", archive_path))
    assert count_row_occurrences(
        restored.select("page_id", "url", "html")
    ) == count_row_occurrences(pages)


@pytest.mark.parametrize(
    ("name", "table"), [("mask-secrets", "documents"), ("archive", "pages")]
)
def test_existing_output_raises_and_is_not_overwritten(spark, tmp_path, name, table):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, "text")], pages=[(1, None, "<p>")]
    )
    target = tmp_path / "output"
    command = [name, f"{corpus_dir}/{table}.parquet", str(target)]
    main(command, spark)
    original_files = sorted(target.iterdir())
    with pytest.raises((PySparkException, FileExistsError), match="exists"):
        main(command, spark)
    assert sorted(target.iterdir()) == original_files
