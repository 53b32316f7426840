"""Test the operators with their production settings on the smallest scale-factor dataset."""

import html
import re

import pyarrow.parquet as pq
import pytest
from farehouse.llm import cli, queries


@pytest.fixture(scope="module")
def stored(data_dir):
    return lambda table: pq.read_table(
        data_dir / "sf0.001" / f"{table}.parquet"
    ).to_pylist()


def test_cli_writes_query_result(spark, data_dir, stored, tmp_path):
    cli.main(
        ["nearest_embeddings", str(data_dir / "sf0.001"), str(tmp_path / "out")], spark
    )
    num_queries = sum(row["vec_id"] % 50 == 0 for row in stored("embeddings"))
    assert pq.read_table(tmp_path / "out").num_rows == 5 * num_queries
