"""WARC archives: writing pages with revisit records, and reading them back in parallel.

A reader that starts in the middle of a file can't tell a record's first line from the same bytes
inside a page. So every occurrence is a candidate, with the place where its record would end. Only
candidates that the chain of such places reaches from the start of the file are records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.llm.storage import same_splits, stored

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(data: Column) -> Column:
    """SHA-1 in base32: every five hex digits are four digits to the base of 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + at, 5), 16, 32), 4, "0") for at in range(0, 40, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes a record for each row of ``page_id, url, html``, as UTF-8 text files below ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest id is a
    response and the others revisit it without the payload. A null ``html`` is an empty payload.
    Rows without an id never are what others revisit; rows that repeat the smallest id are
    responses too. White space and control characters in addresses are percent-encoded.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"),
    ).withColumns({"digest": payload_digest(F.col("payload")), "bytes": F.octet_length("payload")})
    copied = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = stored(copied.where("n > 1 AND first IS NOT NULL").select("digest", "first"), "payloads")
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    address = F.regexp_replace(F.regexp_replace("url", " ", "%20"), r"[\x00-\x1F\x7F]", "%0A")

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), field("Content-Length", F.col("bytes")), F.lit("\r\n")
    )
    records = (
        rows.join(firsts, "digest", "left")
        .withColumn("revisits", revisits)
        .withColumn("block", F.concat(http, F.when(F.col("revisits"), "").otherwise(F.col("payload"))))
        .select(
            F.concat(
                F.lit(MAGIC),
                field("WARC-Type", F.when(F.col("revisits"), "revisit").otherwise("response")),
                field("WARC-Record-ID", F.coalesce(page(F.col("page_id")), F.concat(F.lit("<urn:sha1:"), "digest", F.lit(">")))),
                field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                field("WARC-Target-URI", address),
                field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                field("WARC-Refers-To", F.when(F.col("revisits"), page(F.col("first")))),
                field("WARC-Profile", F.when(F.col("revisits"), REVISIT)),
                F.lit("Content-Type: application/http; msgtype=response\r\n"),
                field("Content-Length", F.octet_length("block")),
                F.lit("\r\n"),
                "block",
            ).alias("record")
        )
    )
    records.write.text(path, lineSep=END)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the candidates' first lines, with its place: ``file, split, row, value``."""
    return spark.read.text(path, lineSep=MAGIC).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )


def _parsed(record: str) -> dict[str, Column]:
    """Fields of a record after its first line. Lengths count bytes."""
    head = F.substring_index(record, END, 1)
    named = lambda name, value: F.regexp_extract(head, rf"(?im)^{name}:\s*{value}\s*$", 1)
    return {
        "head_bytes": F.octet_length(head) + len(END),
        "block_bytes": named("Content-Length", r"(\d+)").try_cast("long"),
        "record_type": named("WARC-Type", r"(\w+)"),
        "page_id": named("WARC-Record-ID", r"<urn:page:(-?\d+)>").try_cast("long"),
        "refers_to": named("WARC-Refers-To", r"<urn:page:(-?\d+)>").try_cast("long"),
        "claimed_digest": named("WARC-Payload-Digest", r"sha1:(\w+)"),
        "url": F.nullif(named("WARC-Target-URI", r"(.*?)"), F.lit("")),
    }


def _payload(record: str) -> dict[str, Column]:
    """The payload's length as its HTTP header gives it, and the digest of what is there."""
    data = F.col(record).cast("binary")
    block = F.substring(data, F.col("head_bytes") + 1, F.col("block_bytes"))
    http = F.substring_index(block.cast("string"), END, 1)
    payload = F.substring(block, F.octet_length(http) + len(END) + 1, F.col("block_bytes"))
    return {
        "payload_bytes": F.regexp_extract(http, r"(?im)^Content-Length:\s*(\d+)\s*$", 1).try_cast("long"),
        "payload_digest": payload_digest(payload),
    }


def _records(candidates: DataFrame) -> DataFrame:
    """The candidates that are reached from the start of their file, by pointer jumping.

    Neighbours in a split that lead to each other form a run, which is entered once at most. So only
    runs need pointers: where each leads, then where that leads, twice as far in every round.
    """
    split = Window.partitionBy("file", "split").orderBy("offset")
    ends = ~F.col("successor").eqNullSafe(F.lead("offset").over(split))
    breaks = F.coalesce(F.sum(ends.cast("int")).over(split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_runs = candidates.withColumn("ends", ends).withColumn("run", F.concat_ws("-", F.col("split").cast("string"), breaks.cast("string")))
    exits = in_runs.where("ends").select("file", F.col("run"), F.col("successor").alias("offset"))
    jumps = stored(
        exits.join(in_runs.select("file", "offset", F.col("run").alias("to")), ["file", "offset"]).select(
            "file", "run", "to", F.col("offset").alias("entry")
        ),
        "jumps",
    )
    reached = stored(in_runs.where("offset = 0").select("file", "run", F.col("offset").alias("entry")), "reached")
    while not jumps.isEmpty():
        further = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = stored(reached.union(further), "reached")
        onwards = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("last"), F.col("entry").alias("last_entry"))
        jumps = stored(
            jumps.join(onwards, ["file", "to"]).select("file", "run", F.col("last").alias("to"), F.col("last_entry").alias("entry")),
            "jumps",
        )
    return in_runs.join(reached, ["file", "run"], "left").withColumn("is_record", F.coalesce(F.col("offset") >= F.col("entry"), F.lit(False)))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record below ``path``: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, intact``.

    Digests are taken anew from the payloads, for revisits from their header; ``intact`` says
    whether header and payload agree. Files may be of any size, as Spark splits them.
    """
    with same_splits(spark):  # pieces are looked up again by their place in a split
        return _read(spark, path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    whole = F.octet_length("value") == F.col("head_bytes") + F.col("block_bytes") + len(END)
    seen = stored(
        _pieces(spark, path)
        .withColumns(_parsed("value"))
        .withColumn("whole", F.coalesce(whole, F.lit(False)))
        .withColumns({k: F.when(F.col("whole"), v) for k, v in _payload("value").items()})
        .withColumn("bytes", F.octet_length("value") + len(MAGIC))
        .drop("value"),
        "candidates",
    )
    earlier = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    earlier_splits = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = seen.groupBy("file", "split").agg(F.sum("bytes").alias("all")).withColumn("base", F.coalesce(F.sum("all").over(earlier_splits), F.lit(0)))
    placed = (
        seen.join(splits.drop("all"), ["file", "split"])
        .withColumn("offset", F.col("base") + F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) - len(MAGIC))
        .where("offset >= 0")
        .withColumn("successor", F.col("offset") + len(MAGIC) + F.col("head_bytes") + F.col("block_bytes") + len(END))
    )
    found = stored(_records(placed), "records")
    return _output(found.where("is_record AND whole")).unionByName(stored(_output(_rejoined(spark, path, found)), "rejoined"))


def _rejoined(spark: SparkSession, path: str, found: DataFrame) -> DataFrame:
    """Records whose payload holds a record's first line, put together from their pieces."""
    in_file = Window.partitionBy("file").orderBy("offset")
    owner = F.last(F.when(F.col("is_record"), F.col("offset")), ignorenulls=True).over(in_file)
    parts = stored(found.where("NOT (is_record AND whole)").select("file", "split", "row", "offset", owner.alias("owner")), "pieces")
    texts = _pieces(spark, path).join(parts, ["file", "split", "row"]).groupBy("file", "owner")
    record = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("offset", "value"))), lambda x: x["value"]), MAGIC)
    return texts.agg(record.alias("value")).where("owner IS NOT NULL").withColumns(_parsed("value")).withColumns(_payload("value"))


def _output(records: DataFrame) -> DataFrame:
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "page_id",
        "url",
        "payload_bytes",
        F.when(revisit, F.col("claimed_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        (revisit | F.col("claimed_digest").eqNullSafe(F.col("payload_digest"))).alias("intact"),
    )
