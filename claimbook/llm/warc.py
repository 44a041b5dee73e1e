"""Writing pages as WARC archives and reading them back by verified record boundaries.

Spark writes the archives as text whose line separator is the blank lines that
end a record, and reads them as text separated by the version line that starts
one, so large archives are split over many tasks.  A payload may hold that
version line too.  Every piece therefore only claims to be a record: it names
the offset of its successor, and pointer jumping from the start of the file
keeps the pieces that the chain of records reaches.  The others are put back
into the payload that holds them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.llm.frames import scratch_path, stored

VERSION, END, LINE = "WARC/1.1\r\n", "\r\n\r\n", "\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Payloads below this many bytes are stored again rather than referred to.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 20_000


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE))).otherwise("")


def write_archives(pages: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Writes one record per row of (page_id, url, html) to new archives at `path`.

    Of equal payloads of at least `REVISIT_BYTES` the row with the largest
    page_id is the response and the others revisit it.  A null html is empty; a
    group without any page_id has no row to refer to, so all are responses.
    The largest ids are found by a partial maximum and stored, so that Spark
    broadcasts them if they are few and otherwise splits a payload's many rows.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"))
    rows = rows.withColumn("payload_key", F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha2("html", 256)))
    groups = rows.where("payload_key IS NOT NULL").groupBy("payload_key").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    groups = stored(groups.where("copies > 1 AND original IS NOT NULL").select("payload_key", "original"), "equal-payloads")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(VERSION),
        F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit(LINE),
        F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">" + LINE),
        _header("WARC-Target-URI", url),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">" + LINE))).otherwise(""),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(F.col("html").cast("binary")))),
        _header("X-Payload-Length", F.octet_length("html")),
        F.lit("Content-Type: application/http; msgtype=response" + LINE),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END), block,
    )
    records = rows.join(groups, "payload_key", "left").select(record.alias("value"))
    records.write.option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(path)


def _field(name: str, pattern: str = "(.*)") -> Column:
    found = F.regexp_extract("head", f"(?m)^{name}: {pattern}$", 1)
    return F.when(found != "", found)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between version lines, numbered in reading order.

    The numbers depend only on the files and the read settings, so both scans
    of one job agree on them.
    """
    return spark.read.option("lineSep", VERSION).text(path).select(
        "value",
        F.monotonically_increasing_id().alias("id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def _inside_payloads(pieces: DataFrame) -> DataFrame:
    """(id, record): pieces that the chain of records does not reach, and those they belong to.

    A piece's offset is the sum of the lengths before it.  Only offsets travel:
    a task gets the few numbers of one archive's records, never a payload.
    """
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(head, r"(?m)^Content-Length: (\d{1,18})$", 1)
    claims = pieces.select(
        "file", "block", "id", F.octet_length("value").cast("bigint").alias("size"),
        (F.octet_length(head) + 2 * len(END) + F.when(length != "", length.cast("bigint"))).alias("claimed"),
    )

    def reach(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("id", "ascending")])
        ids, size = table["id"].to_numpy(), table["size"].to_numpy()
        claimed = np.nan_to_num(table["claimed"].to_numpy().astype(float), nan=-1).astype(np.int64)
        ends = np.cumsum(size + len(VERSION))  # where the version line after each piece ends
        starts = ends - size - len(VERSION)
        successor = np.searchsorted(starts, starts + claimed + len(VERSION))
        last = len(ids)
        known = np.append(starts, ends[-1])
        jump = np.where((claimed >= 0) & (known[np.minimum(successor, last)] == starts + claimed + len(VERSION)), successor, last)
        jump, reached = np.append(jump, last), np.zeros(last + 1, bool)
        reached[min(1, last)] = True  # piece 0 is what stands before the first version line
        while True:
            more = reached.copy()
            more[jump[reached]] = True
            if (more == reached).all():
                break
            reached, jump = more, jump[jump]
        inner = np.flatnonzero(~reached[1:last]) + 1
        record = np.maximum.accumulate(np.where(reached[:last], np.arange(last), 0))
        return pa.table({"id": ids[inner], "record": ids[record[inner]]})

    return claims.groupBy("file").applyInArrow(reach, "id bigint, record bigint")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below `path`.

    Returns page_id, url, record_type, refers_to, payload (binary, null for a
    revisit), payload_bytes and payload_digest; the last two describe the full
    payload and come from the bytes read, for a revisit from its header.
    """
    pieces = _pieces(spark, path)
    inner = stored(_inside_payloads(pieces), "inner-pieces")
    values = pieces.select("id", "value")
    if not inner.isEmpty():
        split = inner.union(inner.select("record", "record").distinct()).toDF("id", "record")
        parts = values.join(split, "id").groupBy("record").agg(F.array_sort(F.collect_list(F.struct("id", "value"))).alias("parts"))
        whole = parts.select("record", F.array_join(F.transform("parts", lambda p: p["value"]), VERSION))
        values = values.join(split, "id", "left_anti").union(whole)
    records = values.where("value != ''").withColumn("head", F.substring_index("value", END, 1))
    block = F.substring(
        F.col("value").cast("binary"), F.octet_length("head") + len(END) + 1, _field("Content-Length").cast("int")
    )
    records = records.select("head", block.alias("block"))
    payload = F.substring(F.col("block"), F.octet_length(F.substring_index(F.col("block").cast("string"), END, 1)) + len(END) + 1, F.octet_length("block"))
    kind = _field("WARC-Type")
    records = records.select(
        _field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("bigint").alias("page_id"),
        _field("WARC-Target-URI").alias("url"),
        kind.alias("record_type"),
        _field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("bigint").alias("refers_to"),
        F.when(kind != "revisit", payload).alias("payload"),
        _field("X-Payload-Length").cast("bigint").alias("told_bytes"),
        _field("WARC-Payload-Digest", "sha1:(.*)").alias("told_digest"),
    )
    return records.select(
        "page_id", "url", "record_type", "refers_to", "payload",
        F.coalesce(F.octet_length("payload").cast("bigint"), F.col("told_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("told_digest")).alias("payload_digest"),
    )


def archive_report(pages: DataFrame) -> DataFrame:
    """Archives all pages in the shared folder, reads them back and tells what each record holds."""
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
