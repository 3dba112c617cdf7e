"""Web archives of individually compressed records that share one Zstandard dictionary.

An archive file is a sequence of Zstandard frames.  The first is a skippable
frame with the dictionary, trained on archived pages; each record follows in a
frame of its own.  Spark's text writer puts the files into whatever store the
cluster uses: its line separator is an empty skippable frame, which every
decoder passes over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.samples import share_of

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame (magic 0x184D2A50, length 0), which is plain ASCII.
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def train_dictionary(pages: DataFrame, samples: int = 1000, sample_chars: int = 16_384,
                     size: int = 65_536) -> bytes:
    """A dictionary from about ``samples`` pages, chosen by hash, of which at most ``sample_chars`` are used.

    Empty bytes if there are too few pages to train on.
    """
    html = F.substring(F.coalesce(pages["html"], F.lit("")), 1, sample_chars)
    chosen = sorted(r[0].encode() for r in share_of(pages, samples, "page_id", "url").select(html).collect() if r[0])
    try:
        return zstandard.train_dictionary(size, chosen).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """page_id, url, html and ``refers_to``: the page that holds an equal payload, or null.

    Of pages with equal payloads of ``least_bytes`` or more, the largest page_id holds it.
    """
    html = F.coalesce(pages["html"].cast("string"), F.lit(""))
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"),
                        html.alias("html"), F.sha2(html, 256).alias("digest"))
    holders = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return (rows.join(holders, "digest", "left")
            .select("page_id", "url", "html",
                    F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to")))


def _record(page_id: str | None, url: str | None, html: str, refers_to: str | None, date: str) -> bytes:
    """One record: a response, or a revisit that keeps the HTTP header and refers to the response."""
    payload = html.encode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{page_id or ''}>", f"WARC-Date: {date}",
             "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", level: int = 3) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archive files in ``folder``.

    A null html is an empty payload, a null url is left out, white space in a url
    is percent-encoded.  Rows that repeat both the id and the payload of a
    response are responses too.  No pages, no records.
    """
    trained = train_dictionary(pages)

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head = struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained
        codec = zstandard.ZstdCompressor(level, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        for batch in batches:
            out = [codec.compress(_record(*row, date)) for row in
                   zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"])]
            yield pd.DataFrame({"frame": [head, *out] if head else out})
            head = b""

    # Ids pass as text: pandas would turn integers with nulls into inexact numbers.
    records = with_revisits(pages).select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    (records.mapInPandas(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).text(folder))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive file."""
    if not content:
        return
    _, length = struct.unpack("<II", content[:8])
    trained = content[8:8 + length]
    codec = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    stream = io.BufferedReader(codec.stream_reader(content[8 + length:], read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(": ")
            fields[name] = value.rstrip("\r\n")
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def read_archives(spark: SparkSession, folder: str, rows: int = 256) -> DataFrame:
    """The records of all archive files in ``folder``; a revisit has a null payload.

    ``payload_bytes`` and the bare hexadecimal SHA-1 describe the full payload, as
    read back from responses and as stated by revisits.
    """
    def number(field: str | None) -> str | None:
        digits = re.search(r"-?\d+", field or "")
        return digits[0] if digits else None

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        table = lambda out: pd.DataFrame(out, columns=names)
        for content in (c for batch in batches for c in batch["content"]):
            out = []
            for fields, block in parse_archive(content):
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = fields["WARC-Type"] == "revisit"
                if revisit:  # only the headers know what the page held
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                else:
                    length, digest = len(payload), hashlib.sha1(payload).hexdigest()
                out.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                            number(fields.get("WARC-Refers-To")), length, digest, None if revisit else payload))
                if len(out) >= rows:
                    yield table(out)
                    out = []
            yield table(out)

    texts = RECORDS.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    return (spark.read.format("binaryFile").load(folder).select("content").mapInPandas(records, texts)
            .withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")}))
