"""WARC archives of web pages: a deterministic, sharded writer and a reader.

Pages are dealt to shards by ranges of their id and sorted inside them. A shard is written as a series of files, each
closed once its compressed size reaches a limit. A file is written under a temporary name and renamed when complete;
only then is it entered in the manifest, and readers open just the files that the manifest names. A task that is
repeated after a lost executor writes the same bytes under the same names.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from math import ceil, sqrt
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import fresh_dir, written

MANIFEST = "file string, shard int, records long, bytes long"
_SAFE = "".join(chr(c) for c in range(33, 127))


def _file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))


def digest(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def _name(page: int | None, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page} {payload_digest}')}>"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the page holding the same payload."""
    own = digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _name(page, own)), ("WARC-Date", date),
              ("WARC-Target-URI", None if url is None else quote(url, safe=_SAFE)), ("WARC-Page-ID", page), ("WARC-Payload-Digest", "sha1:" + own),
              ("WARC-Block-Digest", "sha1:" + digest(block)), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", _name(refers_to, own)), ("WARC-Refers-To-Page-ID", refers_to)]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n").encode() + block + b"\r\n\r\n"


def _writer(folder: str, file_bytes: int, date: str, level: int):
    def write(batches):
        files, base = _file_system(folder)
        out = temporary = None
        shard, number, records, size = None, 0, 0, 0

        def close():
            out.close()
            name = f"pages-{shard:06d}-{number:05d}.warc.gz"
            # An earlier run of this task has written the same bytes if the name is taken.
            if files.get_file_info(f"{base}/{name}").type == FileType.NotFound:
                files.move(temporary, f"{base}/{name}")
            else:
                files.delete_file(temporary)
            return pa.RecordBatch.from_pydict({"file": [name], "shard": pa.array([shard], pa.int32()), "records": [records], "bytes": [size]})

        repeats, of_page = {}, None
        for batch in batches:
            for of, page, same, refers_to, url, html in zip(*(column.to_pylist() for column in batch.columns)):
                if same is not None:  # says what the next pages with this id revisit, by the digest of their payload
                    repeats = {**(repeats if of_page == page else {}), same: refers_to}
                    of_page = page
                    continue
                payload = (html or "").encode()
                refers_to = repeats.get(hashlib.sha1(payload).digest()) if page is not None and of_page == page else None
                if out and (of != shard or size >= file_bytes):
                    yield close()
                    out, number = None, number + 1 if of == shard else 0
                if out is None:
                    shard, records, size, temporary = of, 0, 0, f"{base}/.{uuid4().hex}.part"
                    out = files.open_output_stream(temporary)
                packer = zlib.compressobj(level, wbits=31)
                packed = packer.compress(record(page, url, payload, refers_to, date)) + packer.flush()
                out.write(packed)
                records, size = records + 1, size + len(packed)
        if out:
            yield close()
    return write


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0,
                  file_bytes: int = 1 << 30, date: str = "1970-01-01T00:00:00Z", level: int = 6) -> DataFrame:
    """Write a record for each page and return the manifest, which is also kept as ``manifest`` in the new ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that of the smallest id is a response and the others
    are revisits to it. A NULL payload is empty; a page without an id or address is written without that field, and one
    without an id is a response. Rows that repeat an id are records of their own. Other columns, whatever their names, play
    no part. A payload has to fit into a worker's memory a few times. The number of shards follows the square root of the
    total size.
    """
    spark = pages.sparkSession
    files, base = _file_system(folder)
    files.create_dir(base, recursive=True)
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    known = written(pages.select(F.col(key).cast("long").alias("page"), F.unhex(F.sha1(body)).alias("digest"), F.octet_length(body).cast("long").alias("size")), "warc")
    count, total = known.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(1, ceil(sqrt(total / (1 << 20))))
    # The ids whose hash falls on a multiple give the same evenly spread bounds on every run.
    step = max(1, count // (shards * 64))
    sample = np.sort(known.filter(F.pmod(F.xxhash64("page"), F.lit(step)) == 0).select("page").dropna().toPandas()["page"].to_numpy(np.int64))
    bounds = sample[np.arange(1, shards) * len(sample) // shards] if len(sample) else sample

    @F.pandas_udf("int")
    def shard_of(page: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page.fillna(-2**63).to_numpy(np.int64), "right"))

    firsts = known.filter(F.col("size") >= least_bytes).groupBy("digest", "size").agg(F.min("page").alias("refers_to"))
    revisits = known.join(firsts, ["digest", "size"]).filter("refers_to < page").select("page", "digest", "refers_to").distinct()
    # What a page revisits travels beside the pages and sorts before its page, so that payloads are shuffled once.
    revisits = revisits.select("page", F.col("digest").alias("same"), "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    rows = pages.select(F.col(key).cast("long").alias("page"), F.lit(None).cast("binary").alias("same"), F.lit(None).cast("long").alias("refers_to"),
                        F.col(url).cast("string").alias("url"), F.col(payload).cast("string").alias("html"))
    (rows.union(revisits).select(shard_of("page").alias("shard"), "*").repartitionById(shards, "shard")
     .sortWithinPartitions("shard", "page", F.desc("same"), "url", "html")
     .mapInArrow(_writer(folder, file_bytes, date, level), MANIFEST).write.parquet(f"{folder}/manifest"))
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def records(stream, step: int = 1 << 20):
    """(header fields, block) of each record of an archive file whose records are gzip members of their own."""
    left = b""
    while left := left or stream.read(step):
        member, parts = zlib.decompressobj(wbits=31), []
        while True:
            parts.append(member.decompress(left))
            left = member.unused_data
            if member.eof:
                break
            left = stream.read(step)
            if not left:
                raise ValueError("an archive ends within a record")
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[:int(fields["Content-Length"])]


def _reader(folder: str, with_payload: bool):
    def read(batches):
        files, base = _file_system(folder)
        rows = []
        held = 0
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for fields, block in records(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size, named = int(head.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Block-Digest"] != "sha1:" + digest(block) or fields["WARC-Type"] == "response" and (digest(payload), len(payload)) != (named, size):
                            raise ValueError(f"a record of {name} doesn't match its digest")
                        number = lambda k: int(fields[k]) if k in fields else None
                        rows.append((number("WARC-Page-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To-Page-ID"), size, named,
                                     payload if with_payload and fields["WARC-Type"] == "response" else None))
                        held += len(payload) * with_payload + 200
                        if held > 1 << 23:
                            yield _batch(rows)
                            rows, held = [], 0
        if rows:
            yield _batch(rows)
    return read


_FIELDS = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _FIELDS.values())], list(_FIELDS))


def read_archive(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the files that a manifest names, each checked against its digests.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits, whose ``payload`` is NULL.
    """
    return (manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(
        _reader(folder, with_payload), "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"))


def new_archive_folder(spark) -> str:
    """A new folder for one archive, in the cluster's shared folder."""
    return fresh_dir(spark, "warc")
