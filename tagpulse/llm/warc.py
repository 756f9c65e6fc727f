"""Write pages as WARC archives, and read archives back by following the chain of record lengths.

Archives are read in pieces, cut wherever the text that opens a record occurs.
That text may also occur inside a payload.  Every piece therefore names the offset at
which its successor would start, and pointer jumping from the start of each file
finds the pieces that the chain reaches.  Those are the records; any other piece is
part of the payload before it and is put back there.

Spark's text reader and writer do the reading and writing, so archives may lie in any
store that Spark reaches, and a large file is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tagpulse.llm.stored import stored

OPENING = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The offset that stands for the record of text before a file's first one.
NO_RECORD = -1

# Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000


# Control characters and separators of lines: what may not stand in an address.
BREAKING = r"[\x{0}-\x{1F}\x{7F}-\x{9F}\x{2028}\x{2029}]"


def one_line(address: Column) -> Column:
    """The address with control characters and line separators percent-encoded."""
    def encoded(character: Column) -> Column:
        return F.when(character.rlike(BREAKING), F.regexp_replace(F.hex(character), "(..)", "%$1")).otherwise(character)
    return F.when(address.rlike(BREAKING), F.array_join(F.transform(F.split(address, ""), encoded), "")).otherwise(address)


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row to the new folder ``path``, each task its own archive.

    A null payload counts as empty and a null address is left out.  Of the rows with
    equal payloads of LEAST_REVISIT_BYTES or more, the one with the largest id is a response;
    the others are revisits that refer to it and store no payload.  Rows that repeat
    that id are responses too.  Payloads are shuffled only if the table of repeated
    payloads is too large to send to every task.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
    repeated = stored(rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.count("*").alias("n"), F.max("id").alias("original")).where("n > 1").select("digest", "original"), "repeated")
    rows = rows.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("id"), F.lit(False))

    block = F.when(revisit, "").otherwise(F.concat(F.lit(HTTP_HEAD), F.col("size"), F.lit(END), F.col("payload")))
    head = F.concat(
        F.lit(OPENING),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.format_string("<urn:page:%s>", F.col("id").cast("string"))),
        _header("WARC-Date", F.lit(date)),
        F.coalesce(_header("WARC-Target-URI", one_line(F.col("url"))), F.lit("")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("Payload-Length", F.col("size").cast("string")),  # an extension: revisits have no payload to measure
        F.when(revisit, F.concat(_header("WARC-Profile", F.lit(SAME_PAYLOAD)), _header(
            "WARC-Refers-To", F.format_string("<urn:page:%s>", F.col("original").cast("string"))))).otherwise(""),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END))
    rows.select(F.concat(head, block)).write.option("lineSep", END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives' text between openings; file, block and n give each piece's place."""
    text = spark.read.option("lineSep", OPENING).text(path)
    return text.select("value", F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("n"))


def _field(head: Column, name: str) -> Column:
    # With (?d), only a line feed ends a line, not the separators that Unicode has besides.
    found = F.regexp_extract(head, rf"(?imd)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(found != "", found)


def _head(piece: Column) -> Column:
    return F.substring_index(piece, END, 1)


def candidates(pieces: DataFrame) -> DataFrame:
    """Where each piece starts, and where the record after it would: file, block, n, start, next."""
    length = _field(_head(F.col("value")), "Content-Length").try_cast("long")
    sized = stored(pieces.select("file", "block", "n", (F.octet_length("value") + len(OPENING)).alias("size"),
                                 (F.octet_length(_head(F.col("value"))) + length + len(OPENING + END + END))
                                 .alias("record")), "pieces")
    before = W.partitionBy("file").orderBy("block")
    blocks = sized.groupBy("file", "block").agg(F.sum("size").alias("total")).select(
        "file", "block", (F.sum("total").over(before) - F.col("total")).alias("block_at"))
    inside = F.sum("size").over(W.partitionBy("file", "block").orderBy("n")) - F.col("size")
    # A file's first piece is what stands before its first opening.
    start = F.col("block_at") + F.col("inside") - len(OPENING)
    return (sized.withColumn("inside", inside).join(blocks, ["file", "block"])
            .select("file", "block", "n", start.alias("start"), (start + F.col("record")).alias("next")))


def reachable(links: DataFrame) -> DataFrame:
    """The (file, start) pairs that the chain of ``next`` offsets reaches from offset 0.

    Each round doubles both the steps that a jump takes and the part of the chain
    that is known, so a file of n records takes about log n rounds.
    """
    jumps = links.where("next is not null").select("file", "start", "next")
    reached = stored(links.where("start = 0").select("file", "start"), "reached")
    known, count = 0, reached.count()
    while count > known:
        known = count
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = stored(reached.union(further.join(links, ["file", "start"], "left_semi")).distinct(), "reached")
        beyond = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("beyond"))
        jumps = stored(jumps.join(beyond, ["file", "next"]).select("file", "start", F.col("beyond").alias("next")),
                       "jumps")
        count = reached.count()
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``.

    Columns: id, type, url, digest, size (of the full payload), refers_to, and payload, which
    revisits lack.  What a chain does not reach from the start of its file is no record;
    behind a damaged length, that is the rest of the file.
    """
    pieces = _pieces(spark, path)
    places = stored(candidates(pieces), "candidates")
    chain = reachable(places.where("start >= 0"))
    marked = places.join(chain.withColumn("record", F.col("start")), ["file", "start"], "left")
    owner = F.last("record", ignorenulls=True).over(W.partitionBy("file").orderBy("start"))
    # Only pieces of records that were cut need their place; the others are whole as they are.
    owned = marked.select("file", "block", "n", "start", F.coalesce(owner, F.lit(NO_RECORD)).alias("record"))
    cut = owned.groupBy("file", "record").agg(F.count("*").alias("parts")).where(
        (F.col("parts") > 1) | (F.col("record") == NO_RECORD))
    parts = stored(owned.join(cut.drop("parts"), ["file", "record"]), "parts")

    found = pieces.join(parts, ["file", "block", "n"], "left")
    whole = found.where("start is null").select("value")
    glued = found.where(F.col("record") != NO_RECORD).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts")).select(
        F.array_join(F.transform("parts", lambda part: part["value"]), OPENING).alias("value"))
    return _records(whole.union(glued))


def _records(texts: DataFrame) -> DataFrame:
    """Header fields and payload of whole records."""
    head = _head(F.col("value"))
    block = F.substring(F.col("value"), F.length(head) + len(END) + 1,
                        F.length("value") - F.length(head) - 2 * len(END))
    http = F.substring_index(F.col("block"), END, 1)
    page = r"<urn:page:(.*)>"
    fields = texts.select(head.alias("head"), block.alias("block")).select(
        F.regexp_extract(_field(F.col("head"), "WARC-Record-ID"), page, 1).alias("id"),
        _field(F.col("head"), "WARC-Type").alias("type"), _field(F.col("head"), "WARC-Target-URI").alias("url"),
        F.regexp_extract(_field(F.col("head"), "WARC-Payload-Digest"), "sha1:(.*)", 1).alias("stated_digest"),
        _field(F.col("head"), "Payload-Length").cast("long").alias("stated_size"),
        F.regexp_extract(_field(F.col("head"), "WARC-Refers-To"), page, 1).alias("refers_to"),
        F.substring(F.col("block"), F.length(http) + len(END) + 1, F.length("block")).alias("text"))
    payload = F.when(F.col("type") == "response", F.col("text"))
    return fields.select("id", "type", "url", F.coalesce(F.sha1(payload), "stated_digest").alias("digest"),
                         F.coalesce(F.octet_length(payload).cast("long"), "stated_size").alias("size"),
                         "refers_to", payload.alias("payload"))
