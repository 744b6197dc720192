"""Tests for the corpus report CLI."""

from __future__ import annotations

import pytest

from starmill.llm.cli import main
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows


def test_writes_report_and_refuses_to_overwrite(spark, tmp_path, capsys):
    documents(spark, [(1, "Given under the MIT license."), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = ["licences", "--source", str(tmp_path), "--output", f"{tmp_path}/report"]
    main(argv)
    with pytest.raises(SystemExit):
        main(argv)
    assert "exists already" in capsys.readouterr().err
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report").select("doc_id", "labels")
    ) == [(1, "mit"), (2, "")]


def test_missing_table_error_includes_table_name(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            ["neighbours", "--source", str(tmp_path), "--output", f"{tmp_path}/report"]
        )
    assert "embeddings" in capsys.readouterr().err
