"""Every query and pipeline stage on odd and on empty tables."""

import os
import pytest

from ledgerlens.llm import queries
from ledgerlens.session import work_dir

QUERIES = [queries.document_languages, queries.document_quality, queries.page_url_verdicts, queries.document_tokens, queries.source_mix,
           queries.document_secrets, queries.similar_document_groups, queries.benchmark_copies, queries.similar_line_groups, queries.repeated_document_passages,
           queries.source_divergence, queries.vector_codes]


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, docs, nothing):
    path, rows = work_dir(spark, request.param), docs if request.param == "odd" else nothing
    spark.range(0).selectExpr("id item_id", "'x' text").write.parquet(f"{path}/benchmark.parquet")
    rows.selectExpr("doc_id", "cast(doc_id % 2 as int) quality").write.parquet(f"{path}/labels.parquet")
    rows.selectExpr("doc_id page_id", "concat('http://', text) url").write.parquet(f"{path}/pages.parquet")
    rows.selectExpr("doc_id vec_id", "transform(sequence(1, 16), k -> cast(doc_id % k as float)) embedding", "members label").write.parquet(f"{path}/embeddings.parquet")
    rows.write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_query_runs(spark, folder, query):
    rows = query(spark, folder).collect()
    if query not in (queries.benchmark_copies, queries.similar_line_groups, queries.repeated_document_passages, queries.source_divergence):
        assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
