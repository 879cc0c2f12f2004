"""Tests for running the operators as jobs: CLI use, shipping code to executors, and task retries."""

import sys
import zipfile

import pytest
from pyspark import TaskContext

from barsmith.llm import cli, queries
from barsmith.llm.frames import map_rows
from barsmith.llm.line_dedup import remove_repeated_lines
from barsmith.llm.near_dedup import near_duplicates
from barsmith.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
)


def test_cli_writes_report(spark, small_dir, work):
    output = work.path("verdicts")
    cli.main(
        queries.REPORTS, ["rule_verdicts", "--data-dir", small_dir, "--output", output]
    )
    n_documents = queries.read_table(spark, small_dir, "documents").count()
    assert spark.read.parquet(output).count() == n_documents


def test_package_is_shipped_to_executors(spark):
    def list_shipped_files(_rows):
        for entry in sys.path:
            if "barsmith_" in entry and entry.endswith(".zip"):
                yield from zip(zipfile.ZipFile(entry).namelist())

    shipped_files = map_rows(
        spark.range(1), list_shipped_files, "name string"
    ).collect()
    assert ("barsmith/llm/frames.py",) in shipped_files


@pytest.mark.parametrize(
    "operator", [remove_repeated_lines, remove_repeated_substrings, near_duplicates]
)
def test_task_retries_do_not_change_results(spark, operator):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch[:2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for this test")
            yield batch[2:]

    docs = documents(
        spark,
        make_document_rows(
            replace_random_words(generate_text(i % 5, 90), i, i % 3) for i in range(30)
        ),
    )
    flaky_docs = docs.coalesce(2).mapInArrow(fail_on_first_attempt, docs.schema)
    assert sorted(operator(flaky_docs).collect()) == sorted(operator(docs).collect())
