"""Web archives and the audit of their replicas by hash trees.

:func:`write_archive` writes pages as WARC files.  For an audit every record of
a replica is hashed; records that begin in the same stretch of a file make a
leaf, 64 neighbouring nodes make the node above, and so on up to one root
for each file.  Two replicas are compared from the roots down: only the children
of nodes that differ are looked at, so sound files cost one comparison, and a
damaged record is found in as many steps as the tree is high.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.llm.tables import prepare, stored
from glowgrid.session import checkpoint_dir

RANGE_BYTES = 1 << 16
CHILDREN_BITS = 6
LEVELS = 3  # 64 ** 3 stretches of 64 KiB are 16 GiB, more than a file of an archive has
FILE_PAGES = 2000
FIELDS = "file string, number int, start long, length long, record string, digest string"


def write_archive(pages: DataFrame, page: str = "html") -> str:
    """Write ``page_id``, ``url`` and the page itself as response records; returns the new folder.

    Records are in the order of the rows, in packed files of at most ``FILE_PAGES``
    records.  Null pages have an empty body.
    """
    body = F.coalesce(page, F.lit(""))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body)
    path = f"{checkpoint_dir(pages.sparkSession).rstrip('/')}/archive-{uuid.uuid4().hex}"
    pages.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_PAGES).text(path, compression="gzip")
    return path


def records(data: bytes):
    """Start, length and id of each record; what can't be read as one ends the list as a record of its own."""
    at = 0
    while at < len(data):
        head = data.find(b"\r\n\r\n", at)
        fields = dict(line.split(b": ", 1) for line in data[at:head].split(b"\r\n")[1:] if b": " in line) if head >= 0 else {}
        size = fields.get(b"Content-Length", b"")
        if not data.startswith(b"WARC/", at) or not size.isdigit():
            following = data.find(b"\r\n\r\nWARC/", at + 1)
            end = len(data) if following < 0 else following + 4
        else:
            end = min(len(data), head + 4 + int(size) + 4)
        yield at, end - at, fields.get(b"WARC-Record-ID", b"").decode("utf-8", "replace")
        at = end


def read_archive(files: DataFrame) -> DataFrame:
    """Every record of the given files (``path``, ``content``): file, number, start, length, id and SHA-256 digest.

    Places and digests are those of the unpacked records.
    """
    import gzip
    import hashlib
    import zlib

    prepare(files.sparkSession)

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if (content or b"").startswith(b"\x1f\x8b"):
                    try:
                        content = gzip.decompress(content)
                    except (OSError, EOFError, zlib.error):
                        pass  # damaged as a whole: it counts as one record that differs
                own = [(path.rsplit("/", 1)[-1], k, a, n, name, hashlib.sha256(content[a:a + n]).hexdigest())
                       for k, (a, n, name) in enumerate(records(content or b""))]
                kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*own)) or [()] * 6, kinds)],
                                                 names=["file", "number", "start", "length", "record", "digest"])

    return files.select("path", "content").mapInArrow(parse, FIELDS)


def tree(found: DataFrame) -> list[DataFrame]:
    """The levels of the hash tree, leaves first: ``file``, ``node`` (a stretch of the file) and ``hash``."""
    together = F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list("part")), lambda p: p["hash"]), ","), 256).alias("hash")
    part = F.struct("start", "length", F.concat_ws(":", "start", "length", "digest").alias("hash"))
    levels = [stored(found.select("file", F.floor(F.col("start") / RANGE_BYTES).alias("node"), part.alias("part"))
                     .groupBy("file", "node").agg(together), "leaves")]
    for _ in range(LEVELS):
        part = F.struct(F.col("node").alias("at"), F.col("hash").alias("hash"))
        levels.append(stored(levels[-1].select("file", F.shiftright("node", CHILDREN_BITS).alias("node"), part.alias("part"))
                             .groupBy("file", "node").agg(together), "nodes"))
    return levels


def audit(kept: DataFrame, copy: DataFrame) -> DataFrame:
    """Records that differ between two replicas, given by :func:`read_archive`.

    ``state`` is ``damaged`` (other content under the same id), ``missing`` (not
    in the copy) or ``extra`` (only in the copy).  A record that merely begins
    elsewhere, because one before it changed its length, isn't reported.
    """
    kept, copy = stored(kept, "records"), stored(copy, "records")
    open_nodes = None
    for ours, theirs in reversed(list(zip(tree(kept), tree(copy)))):
        if open_nodes is not None:  # go down into the children of what differs
            above = F.shiftright("node", CHILDREN_BITS).alias("above")
            ours, theirs = (x.withColumn("above", above).join(open_nodes.withColumnRenamed("node", "above"), ["file", "above"], "left_semi")
                            for x in (ours, theirs))
        a, b = ours.select("file", "node", F.col("hash").alias("ours")), theirs.select("file", "node", F.col("hash").alias("theirs"))
        open_nodes = stored(a.join(b, ["file", "node"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("file", "node"), "differing")

    def near(replica: DataFrame, side: int) -> DataFrame:
        stretch = F.floor(F.col("start") / RANGE_BYTES)
        return replica.withColumn("node", stretch).join(open_nodes, ["file", "node"], "left_semi").withColumn("side", F.lit(side))

    once = near(kept, 1).unionByName(near(copy, -1)).groupBy("file", "record", "digest").agg(
        F.sum("side").alias("balance"), F.min("start").alias("start"), F.max("length").alias("length")).where("balance != 0")
    ours, theirs = F.max(F.col("balance") > 0), F.max(F.col("balance") < 0)
    first = F.coalesce(F.min(F.when(F.col("balance") > 0, F.struct("start", "length"))), F.min(F.struct("start", "length")))
    return once.groupBy("file", "record").agg(
        first.alias("at"), F.when(ours & theirs, "damaged").when(ours, "missing").otherwise("extra").alias("state")).select(
        "file", "record", "at.start", "at.length", "state")
