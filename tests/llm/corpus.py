"""Builders for small test corpora. All languages, texts and sites are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

SYLLABLES = {
    "aa": "ka ra mi to su na ri ko ta shi mo".split(),
    "bb": "sch ung ein ber keit ö zu ta ge lich".split(),
    "cc": "ción ra que os ñ do mi la es ado".split(),
}
LONG_TEXT = " ".join(f"long{i}" for i in range(60_000))
EDGE_CASE_TEXTS = [None, "", " \t\n\x0b", "1234 !?", "x", "ñ 🚗\0 a b", LONG_TEXT]


def prose(rng: random.Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    """Build a documents DataFrame from texts or partial rows. `doc_id` defaults to the index."""
    records = []
    for i, row in enumerate(rows):
        row = row if isinstance(row, dict) else {"text": row}
        length = None if row["text"] is None else len(row["text"])
        records.append({"doc_id": i, "n_chars": length, **row})
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return make_df(spark, schema, records).coalesce(2)


def make_web_pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "page_id long, url string, html string", rows).coalesce(2)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))
