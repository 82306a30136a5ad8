"""WARC archives compressed with a Zstandard dictionary.

Every archive starts with a skippable frame that holds the dictionary, trained
on a sample of the archived records; each record then is a frame of its own, so
a reader can start at any record. Records with the same payload are stored
once; later ones are ``revisit`` records that point to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otzyv.llm.files import create_file, read_file
from otzyv.plans.storage import materialize, run_folder

# First four bytes of the skippable frame that holds an archive's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on about this many records, and on a piece of this size from a random place of each.
SAMPLE_RECORDS = 500
SAMPLE_CHARS = 16_000
# Payloads below this size are always stored in full.
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    """A record URI that carries the page id: a version 8 UUID with the id in its outer halves; random without an id."""
    if page_id is None:
        return uuid.uuid4().urn
    bits = page_id & (1 << 64) - 1
    return uuid.UUID(int=(bits >> 32) << 96 | 8 << 76 | 2 << 62 | bits & 0xFFFFFFFF).urn


def page_of(urn: str) -> int | None:
    """The page id in a record URI."""
    value = uuid.UUID(urn).int
    if uuid.UUID(urn).version != 8:
        return None
    return struct.unpack(">q", struct.pack(">Q", (value >> 96) << 32 | value & 0xFFFFFFFF))[0]


def make_record(page_id: int | None, url: str | None, payload: bytes, first_page: int | None, date: str) -> bytes:
    """One record; ``first_page`` names the page that holds the same payload, if another does."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_page is not None else http + payload
    fields = {
        "WARC-Type": "response" if first_page is None else "revisit",
        "WARC-Record-ID": f"<{record_id(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first_page is not None:
        fields |= {"WARC-Refers-To": f"<{record_id(first_page)}>", "WARC-Profile": PROFILE}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, html_col: str = "html") -> bytes:
    """A dictionary from about SAMPLE_RECORDS pages; empty if they are too few to train on."""
    total = pages.count()
    pieces = F.ceil(F.length(html_col) / SAMPLE_CHARS)
    start = (F.floor(F.rand(7) * pieces) * SAMPLE_CHARS + 1).cast("int")
    sample = pages.select(F.substring(F.col(html_col), start, F.lit(SAMPLE_CHARS))).sample(
        fraction=min(1.0, SAMPLE_RECORDS / max(1, total)), seed=5
    )
    records = [make_record(n, None, (r[0] or "").encode(), None, "") for n, r in enumerate(sample.toLocalIterator())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Archive every row of ``pages``; returns the finished archives as (archive, records).

    The payload is the HTML in UTF-8, empty for null. Of equal payloads of at
    least LEAST_SHARED_BYTES the row with the smallest page id is the response
    and rows with other ids revisit it. An empty table gives no archives. Page
    ids must be whole numbers; rows without one are always responses. Other columns are not read. Archives
    go to ``folder``, by default a new one in the shared folder. A task that is
    run again writes new files, and only those named in the result count.
    """
    spark = pages.sparkSession
    folder = folder or run_folder(spark, "warc")
    dictionary = train_dictionary(pages, html_col)
    html = F.coalesce(F.col(html_col), F.lit(""))
    read = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html")
    ).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    shared = (
        read.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.min("page_id").alias("first_page"), F.max("page_id").alias("_last"))
        .where("first_page < _last")
    )
    placed = read.join(shared, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("first_page"), F.col("first_page")).alias("first_page")
    )

    def run(batches):
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=trained)
        out, uri, records = None, None, 0
        for batch in batches:
            for page_id, url, text, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    out, uri = create_file(folder, f"{uuid.uuid4().hex}.warc.zst")
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                    records = 0
                out.write(compressor.compress(make_record(page_id, url, text.encode(), first, date)))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"archive": [uri], "records": pa.array([records], pa.int64())})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [uri], "records": pa.array([records], pa.int64())})

    return materialize(placed.mapInArrow(run, "archive string, records long"))


def read_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of one archive, in order, one at a time."""
    with read_file(uri) as raw:
        magic, size = struct.unpack("<II", raw.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{uri} does not start with a dictionary frame")
        dictionary = raw.read(size)
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        with zstandard.ZstdDecompressor(dict_data=trained).stream_reader(raw, read_across_frames=True) as stream:
            data = b""

            def upto(length: int) -> None:
                nonlocal data
                parts, have = [data], len(data)
                while have < length and (more := stream.read(max(1 << 16, length - have))):
                    parts.append(more)
                    have += len(more)
                data = b"".join(parts)

            while True:
                upto(1)
                if not data:
                    return
                while (end := data.find(b"\r\n\r\n")) < 0:
                    upto(len(data) + 1)
                fields = dict(line.split(": ", 1) for line in data[:end].decode().split("\r\n")[1:])
                start, length = end + 4, int(fields["Content-Length"])
                upto(start + length + 4)
                yield fields, data[start : start + length]
                data = data[start + length + 4 :]


def read_archives(archives: DataFrame) -> DataFrame:
    """What the archives hold, one row per record.

    Columns: page_id, payload_bytes, payload_digest, record_type and refers_to.
    The digest of a response is computed from the payload read; a revisit keeps
    size and digest of the full payload in its headers.
    """

    def run(batches):
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows = []
                for fields, block in read_records(uri):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    full = fields["WARC-Type"] == "response"
                    refers = fields.get("WARC-Refers-To")
                    rows.append(
                        {
                            "page_id": page_of(fields["WARC-Record-ID"].strip("<>")),
                            "payload_bytes": len(payload) if full else int(http.rpartition(b": ")[2]),
                            "payload_digest": hashlib.sha256(payload).hexdigest()
                            if full
                            else fields["WARC-Payload-Digest"].partition(":")[2],
                            "record_type": fields["WARC-Type"],
                            "refers_to": refers and page_of(refers.strip("<>")),
                        }
                    )
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)

    each = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return each.mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)
