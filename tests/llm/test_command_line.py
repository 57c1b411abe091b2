"""Tests for running a job by name from the command line."""

from stockflow.llm.__main__ import main
from tests.llm.support import documents
from tests.support import to_sorted_tuples


def test_cli_writes_job_output(spark, tmp_path):
    documents(spark, [(1, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["document_fingerprints", "--data", str(tmp_path), "--out", f"{tmp_path}/out"])
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == [(1, "0" * 384)]
