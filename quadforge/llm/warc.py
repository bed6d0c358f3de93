"""Writing pages to WARC archives, and reading archives in pieces.

Archives are split at every occurrence of the version line that starts a record.  A page can contain that
line too, so each piece is only a candidate.  A candidate's header says how long its record is, and with
that where the next record must start.  Only candidates that such a chain reaches from the start of the
file are records; the pieces between them belong to the record before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import stored

VERSION = "WARC/1.1\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of some bytes in base 32: each five hexadecimal digits are four letters."""
    def letters(digits: Column) -> Column:
        part = lambda i: F.conv(F.substring(digits, 5 * i + 1, 5), 16, 10).cast("int")
        return F.concat(*[F.substring(F.lit(_BASE32), F.shiftright(part(i), s).bitwiseAND(31) + 1, F.lit(1))
                          for i in range(8) for s in (15, 10, 5, 0)])

    return F.transform(F.array(F.sha1(data)), letters)[0]  # hashes once, not for each letter


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "2026-01-01T00:00:00Z") -> None:
    """Write a record for each page to the new folder ``path``, compressed.

    Of pages with the same content the one with the smallest id is a ``response``; the others are
    ``revisit`` records that name it and leave the content out.  A null content is empty, a null address
    is written as ``urn:none``.  Rows that repeat an id and content are written once; a page without an id can't be
    named and is left out.
    """
    read = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("urn:none")).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html")).where("id IS NOT NULL")
    read = read.withColumn("digest", base32_sha1(F.encode("html", "UTF-8")))
    owners = read.groupBy("digest").agg(F.min("id").alias("owner"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit("\r\n\r\n"))
    rows = read.join(owners, "digest").withColumn("first", F.col("id") == F.col("owner")).withColumn(
        "block", F.concat(http, F.when(F.col("first"), F.col("html")).otherwise("")))
    record = F.concat(
        F.lit(VERSION), F.when(F.col("first"), "WARC-Type: response\r\n").otherwise(
            F.concat(F.lit("WARC-Type: revisit\r\nWARC-Refers-To: <urn:page:"), "owner", F.lit(">\r\n"))),
        F.lit("WARC-Record-ID: <urn:page:"), "id", F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "%0A"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit("\r\n\r\n"), "block")
    # The two line ends after a record are the writer's line separator.
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _header(name: str) -> Column:
    return F.regexp_extract("head", rf"(?im)^{name}: *(.*?)\r?$", 1)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives: ``record_id``, ``type``, ``refers_to``, ``url``, ``digest``, ``http``, ``payload``.

    Only a record's own pieces are brought together, and only if its content holds the version line.
    """
    pieces = spark.read.option("lineSep", VERSION).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"), "value")
    head = F.substring_index("value", "\r\n\r\n", 1)
    sizes = pieces.select("file", "row", F.octet_length("value").alias("size"), head.alias("head")).select(
        "file", "row", "size", (F.octet_length("head") + 4 + F.expr("try_cast(regexp_extract(head, '(?im)^Content-Length: *([0-9]+)', 1) AS bigint)") + 4).alias("length"))
    before = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    found = stored(sizes.withColumn("at", F.sum(F.col("size") + len(VERSION)).over(before)).where("at IS NOT NULL"), "warc", "candidates")
    starts = _reachable(found.select("file", "at", (F.col("at") + F.col("length") + len(VERSION)).alias("next")))
    # Every piece belongs to the last start before it.
    upto = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    owned = found.join(starts.withColumn("start", F.lit(True)), ["file", "at"], "left").select(
        "file", "row", F.max(F.when(F.col("start"), F.col("row"))).over(upto).alias("record"))
    whole = owned.groupBy("file", "record").agg(F.count("*").alias("n"))
    joined = pieces.join(owned.join(whole, ["file", "record"]), ["file", "row"])
    single = joined.where("n = 1").select("value")
    several = joined.where("n > 1").groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("row", "value"))).alias("p")).select(
        F.array_join("p.value", VERSION).alias("value"))
    block = F.expr("substring(value, length(head) + 5)")
    return single.unionByName(several).withColumn("head", head).withColumn("block", block).select(
        _header("WARC-Record-ID").alias("record_id"), _header("WARC-Type").alias("type"), _header("WARC-Refers-To").alias("refers_to"),
        _header("WARC-Target-URI").alias("url"), _header("WARC-Payload-Digest").alias("digest"),
        F.substring_index("block", "\r\n\r\n", 1).alias("http"),
        F.expr("regexp_replace(substring(block, length(substring_index(block, '\r\n\r\n', 1)) + 5), '\\r\\n\\r\\n\\\\z', '')").alias("payload"))


def _reachable(links: DataFrame) -> DataFrame:
    """``file`` and ``at`` of the candidates on the chain from each file's first candidate.

    Each round doubles the length of all jumps and of the part of the chain that is known.
    """
    jumps = links.where("next IS NOT NULL").join(links.select("file", F.col("at").alias("next")), ["file", "next"], "left_semi")
    known, size = links.groupBy("file").agg(F.min("at").alias("at")), -1
    while True:
        known = stored(known, "warc", "known")
        total = known.count()
        if total == size:
            return known
        size = total
        jumps = stored(jumps.select("file", "at", "next"), "warc", "jumps")
        known = known.unionByName(known.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))).distinct()
        jumps = jumps.join(jumps.select("file", F.col("at").alias("next"), F.col("next").alias("after")), ["file", "next"]).select(
            "file", "at", F.col("after").alias("next"))
