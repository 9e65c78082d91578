"""Read and write WARC files, and archive pages with payload deduplication."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gristwork.llm.frames import deduplicate_by_id
from gristwork.llm.warc_source import SCHEMA, WarcDataSource
from gristwork.operators.lookup import Lookup
from gristwork.workspace import spread

# Standard WARC profile for revisit records with an identical payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_PAGE_URN = "<urn:gristwork:page:"
_DIGEST_LABEL = "sha256:"


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read records from a ``.warc`` or ``.warc.gz`` file, or from all such files under a directory.

    Predicates in ``where`` on header columns are pushed down and applied before a record's block is decoded. Blocks
    are decoded only if ``columns`` includes ``payload`` or ``http_head``. An empty directory returns no rows, and a
    corrupt file raises an error.
    """
    _register_data_source(spark)
    schema = StructType.fromDDL(SCHEMA)
    reader = spark.read.format("warc").schema(
        StructType([schema[name] for name in columns or schema.names])
    )
    records = reader.options(
        **{"min_partitions": spark.sparkContext.defaultParallelism} | options
    ).load(path)
    # Spark 4.1 applies the most recently pushed filters to every scan of a loaded Python source, so filtering the same
    # DataFrame in two ways would return incorrect rows. The inline projection blocks pushdown of any later filter.
    return records.filter(where).select(F.inline(F.array(F.struct("*"))))


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append records to a directory of WARC files. Accepts any subset of the columns returned by ``read_warc``."""
    _register_data_source(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(path)


def _record_id(page_id: Column | str) -> Column:
    return F.concat(F.lit(_PAGE_URN), page_id, F.lit(">"))


def _page_id(record_id: str) -> Column:
    return F.regexp_extract(record_id, f"^{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast("long")


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    **options,
) -> None:
    """Write a WARC record for each ``(page_id, url, html)`` row, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is written as a
    response, and the others as revisit records that refer to it. Null HTML becomes an empty payload, and a null URL
    omits the target URI. Payloads are never truncated. Rows with a null ID are dropped, rows are deduplicated by ID,
    and other columns are ignored.
    """
    pages = spread(deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id"))
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    by_digest = pages.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = (
        by_digest.agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    is_revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    records = Lookup(originals, "digest").join(pages, ["page_id"])
    records = records.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        ).alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.concat(F.lit(_DIGEST_LABEL), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit(_HTTP_HEAD), F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path, **options)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages written by ``archive_pages``.

    Returns ``(page_id, url, record_type, refers_to, stated_bytes, stated_digest, payload)``. The ``stated_*`` columns
    come from the headers and describe the full payload. For revisit records, ``payload`` is null and ``refers_to``
    identifies the page that stores it. Records other than responses and revisits are skipped without being decoded.
    """
    columns = [
        "record_type",
        "record_id",
        "target_uri",
        "refers_to",
        "payload_digest",
        "http_head",
        "payload",
    ]
    records = read_warc(
        spark, path, columns, F.col("record_type").isin("response", "revisit")
    )
    return records.select(
        _page_id("record_id").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
        _page_id("refers_to").alias("refers_to"),
        F.regexp_extract("http_head", "(?im)^Content-Length: *([0-9]+)", 1)
        .try_cast("long")
        .alias("stated_bytes"),
        F.substr("payload_digest", F.lit(len(_DIGEST_LABEL) + 1)).alias(
            "stated_digest"
        ),
        F.when(F.col("record_type") == "response", F.col("payload")).alias("payload"),
    )
