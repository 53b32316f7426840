"""Write web pages to WARC archives with payload deduplication, and read back their metadata."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.warc.datasource import read_warc, write_warc
from farehouse.operators.joins import broadcast_if_small, skew_join_condition
from farehouse.storage.scratch import materialize

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    path: str,
    revisit_from_bytes: int = 1000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row, with the current timestamp and the full UTF-8 HTML as payload.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the largest
    ID becomes a `response` and the others become `revisit` records that refer to it. Pages are
    shuffled only if there are too many duplicate digests to broadcast.

    Null HTML is written as an empty payload and a null URL as `about:blank`. A row with a null ID
    is always a response. Duplicate rows produce duplicate records. Empty input produces an empty
    folder.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.coalesce(F.col(url_column), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    originals = materialize(
        hashed_pages.where(F.length("payload") >= revisit_from_bytes)
        .groupBy(F.col("digest").alias("repeated"))
        .agg(F.max("page_id").alias("original"), F.count("page_id").alias("pages"))
        .where("pages > 1")
    )
    join_condition = skew_join_condition(F.col("digest"), F.col("repeated"))
    is_revisit = F.col("page_id") < F.col("original")
    records = hashed_pages.join(
        broadcast_if_small(originals), join_condition, "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        _now_in_utc().alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.create_map(
            F.lit(PAGE_ID_FIELD),
            F.col("page_id").cast("string"),
            F.lit("WARC-Profile"),
            F.when(is_revisit, REVISIT_PROFILE),
        ).alias("headers"),
        F.concat(F.lit(_HTTP_HEADER), F.length("payload")).alias("http_header"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row of page metadata per response or revisit record.

    Columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`.
    Length and SHA-1 are computed from the stored payload. A revisit takes them from the response
    it references, whose page ID is `refers_to`. They are null if that response is not in the archive.
    """
    header_columns = ["record_type", "record_id", "target_uri", "refers_to", "headers"]
    page_columns = [
        F.col("headers")[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        "record_type",
        F.col("target_uri").alias("url"),
    ]
    responses = materialize(
        read_warc(spark, path, [*header_columns, "payload"])
        .where("record_type = 'response'")
        .select(
            *page_columns,
            "record_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    originals = responses.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    ).distinct()
    revisits = (
        read_warc(spark, path, header_columns)
        .where("record_type = 'revisit'")
        .select(*page_columns, F.col("refers_to").alias("original"))
        .join(
            originals,
            skew_join_condition(F.col("original"), F.col("record_id")),
            "left",
        )
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so IDs are stable on retry and a revisit can derive its response's ID."""
    md5_hex = F.md5(F.concat_ws(":", id_column, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _now_in_utc() -> Column:
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")
