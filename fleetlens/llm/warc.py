"""WARC archives written and read as a table of chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import ship_package

START, GAP = "WARC/1.1\r\n", "\r\n\r\n"
CHUNK = 1 << 16
# equal payloads of at least so many bytes are stored once
SHARED = 1000


def chunks_of(payload: Column, size: int = CHUNK) -> Column:
    """Cut text into an array of binary chunks of at most ``size`` bytes; empty text is one chunk.

    Text that looks like the start of a record is cut inside, so that no chunk holds it and
    archives can be split at record starts without reading them from the beginning.
    """

    def cut(text: Column) -> Column:
        data = text.cast("binary")
        last = F.floor(F.greatest(F.octet_length(text) - 1, F.lit(0)) / size).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))

    pieces = F.split(payload, r"(?<=WARC)(?=/1\.1\r\n)")
    plain = (F.octet_length(payload) <= size) & ~F.contains(payload, F.lit(START))
    return F.when(plain, F.array(payload.cast("binary"))).otherwise(F.flatten(F.transform(pieces, cut)))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", chunk: int = CHUNK) -> None:
    """Write a record per row to gzipped WARC files below ``path``.

    Of rows with equal payloads of ``SHARED`` bytes or more, the one with the largest key is stored
    in full and the others become ``revisit`` records that refer to it. A payload of over ``chunk`` bytes
    becomes a record and its ``continuation`` records, one per chunk, so neither a writer nor a
    reader holds more than a chunk of it. Null payloads are empty; rows that repeat a key are
    records of their own, told apart by ``Segment-Set``; a null key is written as 'null'.
    """
    text = F.coalesce(payload, F.lit(""))
    x = pages.select(F.col(key).alias("key"), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", "").alias("url"), text.alias("text"))
    x = x.withColumns({"digest": F.sha1(F.col("text").cast("binary")), "size": F.octet_length("text")})
    # payloads that occur again: counted per task before they are dealt out
    shared = x.where(F.col("size") >= SHARED).groupBy("digest").agg(F.max("key").alias("full"), F.count(F.lit(1)).alias("n")).where("n > 1")
    x = x.join(shared.select("digest", "full"), "digest", "left").withColumn("revisit", F.coalesce((F.col("size") >= SHARED) & (F.col("key") != F.col("full")), F.lit(False)))
    x = x.withColumn("set", F.monotonically_increasing_id())
    x = x.withColumn("chunks", F.when(F.col("revisit"), F.array(F.lit(b""))).otherwise(chunks_of(F.col("text"), chunk)))
    x = x.select("*", F.posexplode("chunks").alias("chunk", "data")).withColumn("last", F.size("chunks") - 1)

    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("key").cast("string"), F.lit("null")))
    first = F.col("chunk") == 0
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(GAP))).otherwise("")

    def line(field: str, value: Column | str, when: Column | None = None) -> Column:
        text = F.concat(F.lit(f"{field}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))
        return text if when is None else F.when(when, text).otherwise("")

    segmented = F.col("last") > 0
    head = F.concat(
        F.lit(START),
        line("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(name, F.when(first, ">").otherwise(F.concat(F.lit(":"), F.col("chunk") + 1, F.lit(">"))))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url"), F.col("url") != ""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("full").cast("string"), F.lit(">")), F.col("revisit")),
        line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", F.col("revisit")),
        line("WARC-Segment-Number", (F.col("chunk") + 1).cast("string"), segmented),
        line("WARC-Segment-Origin-ID", F.concat(name, F.lit(">")), ~first),
        line("WARC-Segment-Total-Length", F.col("size").cast("string"), segmented & (F.col("chunk") == F.col("last"))),
        line("Segment-Set", F.col("set").cast("string"), segmented),
        line("Content-Type", "application/http; msgtype=response", first),
        F.lit("Content-Length: "),
        (F.octet_length(http) + F.octet_length("data")).cast("string"),
        F.lit(GAP),
        http,
    )
    record = F.concat(head.cast("binary"), F.col("data")).cast("string")
    x.select(record.alias("value")).write.option("lineSep", GAP).option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read archives as a table with one row per chunk.

    ``record`` names the record that a chunk belongs to and ``chunk`` is its number in it, from 1.
    The first chunk has the record's ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``named_digest``; ``intact`` is false if a chunk is shorter than its header says.
    """
    value = F.col("value")
    x = spark.read.option("lineSep", GAP + START).text(path)
    x = x.withColumn("head", F.substring_index(value, GAP, 1))

    def field(name: str, pattern: str = r"([^\r]*)") -> Column:
        found = F.regexp_extract("head", rf"(?m)^{name}: {pattern}", 1)
        return F.when(found != "", found)

    size = field("Content-Length", r"(\d+)").cast("int")
    x = x.withColumn("block", F.substring(value.cast("binary"), F.octet_length("head") + 5, size))
    kind = field("WARC-Type")
    http = F.when(kind != "continuation", F.substring_index(F.col("block").cast("string"), GAP, 1))
    x = x.withColumn("http", http)
    return x.select(
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record"),
        F.coalesce(field("Segment-Set"), F.lit("")).alias("set"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk"),
        field("WARC-Segment-Number").isNotNull().alias("segmented"),
        F.when(kind != "continuation", kind).alias("record_type"),
        field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:(.*?)\r?$").alias("named_digest"),
        F.regexp_extract("http", r"(?m)^Content-Length: (\d+)", 1).try_cast("long").alias("payload_bytes"),
        (F.octet_length("block") == size).alias("intact"),
        F.substring("block", F.coalesce(F.octet_length("http") + 5, F.lit(1)), F.lit(2**31 - 1)).alias("data"),
    )


def payload_digests(chunks: DataFrame) -> DataFrame:
    """Return ``record``, ``set``, ``chunk``, ``bytes`` and ``digest``: size and SHA-1 of each record up to that chunk.

    The row of a record's last chunk has those of its whole payload. The chunks of a record meet
    in order and pass one digest along, so no more than a batch of chunks is in memory, however
    long the record is.
    """
    ship_package(chunks.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, size, digest = None, 0, hashlib.sha1()
        for batch in batches:
            sizes, digests = [], []
            for name, own, data in zip(batch["record"].to_pylist(), batch["set"].to_pylist(), batch["data"], strict=True):
                if (name, own) != record:
                    record, size, digest = (name, own), 0, hashlib.sha1()
                digest.update(data.as_buffer())
                size += len(data.as_buffer())
                sizes.append(size)
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], ["record", "set", "chunk", "bytes", "digest"])

    parts = chunks.select("record", "set", "chunk", "data").repartition("record", "set").sortWithinPartitions("record", "set", "chunk")
    return parts.mapInArrow(run, "record string, set string, chunk int, bytes long, digest string")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``record``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``intact``.

    Size and digest of stored payloads are computed from the chunks that were read, and ``intact``
    says whether they are those that the record names. A revisit has what it names.
    """
    chunks = read_chunks(spark, path)
    long = chunks.where("segmented")
    ends = payload_digests(long).groupBy("record", "set").agg(F.max(F.struct("chunk", "bytes", "digest")).alias("end"))
    broken = long.groupBy("record", "set").agg(F.min("intact").alias("intact"))
    long = long.where("record_type is not null").drop("data", "chunk", "segmented", "intact").join(ends, ["record", "set"]).join(broken, ["record", "set"])
    end = F.struct(F.lit(1).alias("chunk"), F.octet_length("data").cast("long").alias("bytes"), F.sha1("data").alias("digest"))
    short = chunks.where("not segmented").withColumn("end", end)
    names = ["record", "record_type", "refers_to", "payload_bytes", "named_digest", "intact", "end"]
    x = short.select(names).union(long.select(names))
    stored = F.col("record_type") == "response"
    return x.select(
        "record",
        "record_type",
        "refers_to",
        F.when(stored, F.col("end.bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.col("end.digest")).otherwise(F.col("named_digest")).alias("payload_digest"),
        (F.col("intact") & (~stored | ((F.col("end.digest") == F.col("named_digest")) & (F.col("end.bytes") == F.col("payload_bytes"))))).alias("intact"),
    )
