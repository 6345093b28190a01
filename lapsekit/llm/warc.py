"""Write pages as WARC archives and read archives back, splittable and on any file system.

An archive's records follow one another; a record's header says how long it is.  Tasks
that start in the middle of a file can find the mark that opens a record, but pages may
quote that mark.  So every mark is a candidate that names its successor's offset, and only
candidates that a chain of successors reaches from the start of the file are records.
Header fields, such as addresses, may hold the mark too: a header goes on across marks up to
the first blank line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.session import cut_lineage

MARK = "WARC/1."
BREAK = "\r\n\r\n"
SENT = 1_000_000  # digests sent to all tasks, at most; about 100 MB
PARTS = "file string, offset long, at long, begin long, size long, data binary, whole boolean"
PARTS_ARROW = pa.schema([("file", pa.string()), *[(name, pa.int64()) for name in ("offset", "at", "begin", "size")], ("data", pa.binary()), ("whole", pa.bool_())])
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: five hexadecimal digits make four characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def _header(*fields: tuple[str, Column]) -> Column:
    return F.concat(*[F.concat(F.lit(f"\r\n{name}: "), value) for name, value in fields])


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", sent: int = SENT) -> None:
    """Write one record per page (``page_id, url, html``) below ``path``.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id is a response; the others are revisits, which refer to it and leave out the
    payload.  Pages without an id get a record id of another kind, which is read back as null.  A null html is an empty payload, a null url an empty address.  Control characters and blanks of
    an address are percent-encoded.  Further columns are ignored.

    If no more than ``sent`` payloads have copies, their digests go to all tasks and the
    payloads stay where they are; otherwise the payloads are shuffled to the digests.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20\\x7F]", "%20").alias("url"),
        html.alias("html"), F.octet_length(html).alias("size"), base32_sha1(html.cast("binary")).alias("digest"))
    copied = cut_lineage(rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(F.broadcast(copied) if copied.count() <= sent else copied, "digest", "left").withColumn("revisit", F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col("page_id")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"),
        F.lit(BREAK), F.when(F.col("revisit"), "").otherwise(F.col("html")))
    refers = F.when(F.col("revisit"), _header(
        ("WARC-Refers-To", name("kept")),
        ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise("")
    record = F.concat(
        F.lit(MARK + "1"),
        _header(("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")), ("WARC-Record-ID", F.coalesce(name("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
                ("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))),
        refers,
        _header(("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length("block").cast("string"))),
        F.lit(BREAK), F.col("block"))
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", BREAK).text(path)


def _length(head: Column) -> Column:
    """The length that a header, or a part of it, states."""
    return F.regexp_extract(head, "(?im)(?<=\\n)Content-Length:[ \\t]*(\\d{1,18})[ \\t]*\\r?$", 1).try_cast("long")


def _stretches(spark: SparkSession, path: str) -> DataFrame:
    """What lies from mark to mark, in the order of the files, as ``rest``.

    ``file`` is a hash of the file's path, ``bytes`` the size with one mark, ``begin`` where behind the mark before it a
    header would end, null without a blank line, and ``size`` the length that this part of a header would state.
    """
    head = F.substring_index("value", BREAK, 1)
    return spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        (F.octet_length("value") + len(MARK)).cast("long").alias("bytes"),
        F.when(F.col("value").contains(BREAK), F.octet_length(head) + len(MARK) + len(BREAK)).cast("long").alias("begin"),
        _length(head).alias("size"), F.col("value").cast("binary").alias("rest"))


def _within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each stretch how far it lies behind the first one that its task read from the same split of a file."""
    split, at = None, 0
    for batch in batches:
        places = []
        for own, size in zip(zip(batch["file"].to_pylist(), batch["start"].to_pylist()), batch["bytes"].to_pylist()):
            split, at = own, at if own == split else 0
            places.append(at)
            at += size
        yield batch.append_column("within", pa.array(places, pa.int64()))


def _successors(marks: DataFrame) -> DataFrame:
    """Where the next record begins if a mark opens one, its header read up to the first blank line."""
    onward = Window.partitionBy("file").orderBy(F.desc("offset"))
    end = F.last(F.when(F.col("begin").isNotNull(), F.struct("offset", (F.col("offset") + F.col("begin")).alias("block"))), ignorenulls=True).over(onward)
    length = F.last(F.when(F.col("size").isNotNull(), F.struct("offset", "size")), ignorenulls=True).over(onward)
    marks = marks.select("file", "offset", end.alias("end"), length.alias("length"))
    return marks.select("file", "offset", F.when(F.col("length.offset") <= F.col("end.offset"), F.col("end.block") + F.col("length.size") + len(BREAK)).alias("successor"))


def _reached(marks: DataFrame) -> DataFrame:
    """``file, offset`` of the candidates that successors reach from offset 0.

    Candidates that follow each other without a gap form a run, so that pointers need to
    jump between runs only.  Each round doubles the length of the jumps.
    """
    order = Window.partitionBy("file").orderBy("offset")
    marks = marks.select("file", "offset", "successor").withColumn("joins", F.coalesce(F.lag("successor").over(order) == F.col("offset"), F.lit(False)))
    marks = marks.withColumn("leaps", F.coalesce(F.lead("offset").over(order) != F.col("successor"), F.lit(True)))
    landed = marks.where("leaps").select("file", F.col("successor").alias("offset"), F.lit(True).alias("landed")).distinct()
    marks = marks.join(landed, ["file", "offset"], "left")
    head = F.when(~F.col("joins") | F.col("landed").isNotNull(), F.col("offset"))
    marks = cut_lineage(marks.withColumn("run", F.last(head, ignorenulls=True).over(order)).select("file", "offset", "successor", "run"))
    jumps = marks.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("to"))
    heads = jumps.select("file", F.col("run").alias("to"))
    jumps = cut_lineage(jumps.join(heads, ["file", "to"]).select("file", F.col("run").alias("at"), "to"))
    reached, count = marks.where("run = 0").select("file", F.col("run").alias("at")).distinct(), -1
    while (now := reached.count()) != count:
        count = now
        reached = cut_lineage(reached.unionByName(reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))).distinct())
        further = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = cut_lineage(jumps.join(further, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")))
    return marks.join(reached.withColumnRenamed("at", "run"), ["file", "run"]).select("file", "offset", "successor")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each split's chain from its first record, and put together payloads that quote the mark.

    A record that goes on in the next split comes in parts, which aren't ``whole``.
    """
    split, at, following, owner, held, need, stated, opened = None, 0, None, None, None, None, None, False
    mark, names = MARK.encode(), [x.split()[0] for x in PARTS.split(", ")]

    def part(whole: bool) -> dict:
        return dict(zip(names, (split[0], owner, owner, *(need or (None, None)), bytes(held), whole)))

    for batch in batches:
        rows = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            file, start, size, begin, length, rest, base, first, earlier = row
            if (file, start) != split:
                if held is not None:
                    rows.append(part(False))
                split, at, following, owner, held, need, opened = (file, start), base, first, earlier, None, None, False
            offset, at = at - len(mark), at + size
            if offset == following:
                if held is not None:
                    rows.append(part(False))
                owner, held, need, stated, following, opened = offset, bytearray(mark + rest), None, None, None, True
            elif held is not None:
                held += mark + rest
            elif not opened and owner is not None:  # the record began in an earlier split
                rows.append(dict(zip(names, (file, owner, offset, None, None, mark + rest, False))))
            if held is not None and need is None:  # still in the header
                stated = length if stated is None else stated
                if begin is not None and stated is None:
                    held = None
                elif begin is not None:
                    need = (offset - owner + begin, stated)
                    following = owner + sum(need) + len(BREAK)
            if held is not None and need is not None and len(held) >= sum(need):
                rows.append(part(True))
                held = None
        yield pa.RecordBatch.from_pylist(rows, PARTS_ARROW)
    if held is not None:
        yield pa.RecordBatch.from_pylist([part(False)], PARTS_ARROW)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``file, offset, header, block`` of every record in uncompressed archives below ``path``.

    A first pass finds the records among all marks, without carrying payloads; a second one
    starts at each split's first record and cuts the records out.  A file that doesn't start
    with a record gives no rows.  A header without a length ends its file's chain and gives
    no row, as nothing says where its block ends.
    """
    stretches = _stretches(spark, path)
    thin = ["file", "start", "bytes", "begin", "size"]
    marks = cut_lineage(stretches.select(thin).mapInArrow(_within, "file long, start long, bytes long, begin long, size long, within long"))
    # one row for each split of a file, so that it can be sent to all tasks
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = marks.groupBy("file", "start").agg(F.sum("bytes").alias("bytes")).select(
        "file", "start", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"))
    offset = F.col("base") + F.col("within") - len(MARK)
    marks = marks.join(F.broadcast(splits), ["file", "start"]).select("file", "start", offset.alias("offset"), "begin", "size")
    found = _reached(_successors(marks.where("offset >= 0"))).select("file", "offset").join(marks, ["file", "offset"]).groupBy("file", "start").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"))
    entries = cut_lineage(splits.join(found, ["file", "start"], "left").select(
        "file", "start", "base", "first", F.last("last", ignorenulls=True).over(earlier).alias("owner")))
    # a split's base depends on its start alone; splits that begin elsewhere than in the first pass are an error
    cut = stretches.join(F.broadcast(entries), ["file", "start"], "left").select(
        "path", *thin[1:], "rest", F.coalesce("base", F.raise_error(F.lit("the archive was split differently; read it again"))).alias("base"), "first", "owner")
    parts = cut.mapInArrow(_records, PARTS)
    mended = parts.where("not whole").groupBy("file", "offset").agg(F.array_sort(F.collect_list(F.struct("at", "data"))).alias("parts"))
    data = F.aggregate("parts", F.lit(b""), lambda all_, x: F.concat(all_, x["data"]))
    mended = mended.where(F.col("parts")[0]["at"] == F.col("offset")).select("file", "offset", data.alias("data"))
    # a header may be among what was mended
    text = F.col("data").cast("string")
    head = F.substring_index(text, BREAK, 1)
    mended = mended.where(text.contains(BREAK)).select("file", "offset", (F.octet_length(head) + len(BREAK)).cast("long").alias("begin"), _length(head).alias("size"), "data")
    every = parts.where("whole").select(mended.columns).unionByName(mended.where("size is not null"))
    header = F.substring("data", F.lit(1), (F.col("begin") - len(BREAK)).cast("int")).cast("string")
    return every.select("file", "offset", header.alias("header"), F.substring("data", (F.col("begin") + 1).cast("int"), F.col("size").cast("int")).alias("block"))


def field(header: str, name: str) -> Column:
    """The value of a header field; null where it is missing."""
    value = F.regexp_extract(header, f"(?im)^{name}:[ \\t]*([^\\r\\n]*)", 1)
    return F.when(value != "", value)


def payloads(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, payload`` of page records.

    The payload is null for revisits.  Responses' sizes and digests are those of the
    payload that was read; revisits' are those that their headers state.
    """
    http = F.substring_index(F.col("block").cast("string"), BREAK, 1)
    rows = records.withColumn("http", http).withColumn("record_type", field("header", "WARC-Type"))
    start = F.octet_length("http") + len(BREAK) + 1
    payload = F.when(F.col("record_type") == "response", F.substring(F.col("block"), start, F.octet_length("block")))
    number = lambda name: F.regexp_extract(field("header", name), "<urn:page:(-?\\d+)>", 1).try_cast("long")
    rows = rows.withColumn("payload", payload)
    return rows.select(
        number("WARC-Record-ID").alias("page_id"),
        F.coalesce(F.octet_length("payload"), field("http", "Content-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), F.substring(field("header", "WARC-Payload-Digest"), 6, 32)).alias("payload_digest"),
        "record_type", number("WARC-Refers-To").alias("refers_to"), "payload")
