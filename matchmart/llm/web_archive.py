"""A content-addressed web archive.

Record headers are kept byte for byte in one table, payloads in another, each payload once under
its SHA-256 digest.  Reading joins the two and gives every original record back; a payload that
is missing or doesn't match its address stops the read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.sources.checkpoint import reliable_checkpoint

# What a revisit record says about its response, as the format's standard names it.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Equal payloads from this size on are one response that the other records revisit.
REVISIT_BYTES = 1000


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields])


def write_archive(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES, id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html", written: datetime | None = None) -> None:
    """Write one WARC record per page to ``folder``, which must not exist yet.

    ``written`` is the records' date, by default now.  Null html is an empty payload.  Of equal payloads of ``revisit_bytes`` or more, the page with the
    largest id is the response.  Line breaks in a url are percent-encoded.  Every row is a record,
    repeated rows and ids too, and has an id of its own; a revisit names its response by it and holds no
    payload itself.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    keys = reliable_checkpoint(
        rows.select("page_id", F.monotonically_increasing_id().alias("row"), "url", F.sha2("payload", 256).alias("address"), F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("bytes")),
        "payload-keys",
    )
    holders = keys.groupBy("address").agg(F.max(F.struct("page_id", "row")).alias("holder"))
    headers = keys.join(holders, "address")
    revisit = (F.col("bytes") >= revisit_bytes) & (F.col("page_id") < F.col("holder.page_id"))
    record_id = lambda page, row: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), F.col(row).cast("string"), F.lit(">"))
    date = (written or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    block = F.concat(
        F.lit("WARC/1.1\r\n"),
        _lines(
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", record_id("page_id", "row")),
            ("WARC-Date", F.lit(date)),
            ("WARC-Target-URI", url),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
            ("WARC-Refers-To", F.when(revisit, record_id("holder.page_id", "holder.row"))),
            ("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
            ("Content-Type", F.lit("text/html; charset=utf-8")),
            ("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        ),
        F.lit("\r\n"),
    )
    headers.select("page_id", "address", F.encode(block, "UTF-8").alias("header")).write.parquet(f"{folder}/headers")

    # A payload that occurs once stays where it is read. The others are known by a short hash, which
    # may pick a few too many, and are shuffled to keep one of each.
    repeated = keys.groupBy("address").count().where("count > 1").select(F.hash("address").alias("mark")).distinct()
    repeated = reliable_checkpoint(repeated, "payload-repeats")
    stored = rows.select(F.sha2("payload", 256).alias("address"), "payload").withColumn("mark", F.hash("address"))
    once = stored.join(repeated, "mark", "left_anti").select("address", "payload")
    several = stored.join(repeated, "mark", "left_semi").select("address", "payload").dropDuplicates(["address"])
    once.unionByName(several).write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: ``page_id``, ``header`` and ``payload``, both as the original bytes."""
    headers = spark.read.parquet(f"{folder}/headers")
    stored = spark.read.parquet(f"{folder}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("binary"))
    missing = F.raise_error(F.concat(F.lit("missing payload "), "address")).cast("binary")
    records = headers.join(stored.select("address", sound.alias("payload")), "address", "left")
    return records.select("page_id", "header", F.coalesce("payload", missing).alias("payload"))


def header_field(name: str) -> Column:
    """A field of the ``header`` column, or null where the record lacks it."""
    value = F.regexp_extract(F.decode("header", "UTF-8"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)
