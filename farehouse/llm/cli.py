"""Command-line interface: `python -m farehouse.llm <job> <tables> <output>`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farehouse.llm import queries
from farehouse.session import build_session

JOBS = (
    queries.document_shards,
    queries.document_fingerprints,
    queries.document_languages,
    queries.near_duplicate_documents,
    queries.page_archive,
    queries.page_texts,
    queries.source_mix,
    queries.packed_documents,
    queries.document_secrets,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="farehouse.llm", description="Prepare a text corpus."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "tables", help="the folder of documents, pages and embeddings"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    args.job(spark or build_session(args.master), args.tables).write.parquet(
        args.output
    )
