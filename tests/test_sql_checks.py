"""Audit, document, grid and line jobs against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from stored import duck, table_root
from zonerate.plans import ingest, ingest_sql


def test_published_lines_match_sql(spark, tmp_path):
    root = table_root("sf0.001")
    got = ingest.ingest_match_files_to_topic(spark, root, target=str(tmp_path / "topic"))
    assert_same_rows(rows_of_spark(got.select("object_key", "line_no", "value")),
                     rows_of_duck(duck(root), ingest_sql.INGEST_MATCH_FILES_TO_TOPIC_SQL), "published")
