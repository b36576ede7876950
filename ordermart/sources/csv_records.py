"""The records of CSV files whose quoted fields may hold line breaks, read in parallel.

Spark reads such a file in one task, since a line break ends a record only outside quotes,
and a task that starts inside a file can't tell. Here every block of a file is first read
for one thing: whether a quoted field is open at its end, if none or if one was open at its
start. From these two answers per block follows where each block really starts. The second
read then puts the lines of each record together. Only records that cross the border of
two blocks are put together in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHOLE, HEAD, MIDDLE, TAIL = range(4)


def quote_open_after(line: str, quoted: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``, given whether one was at its start."""
    at = 0
    if not quoted and line.startswith('"'):
        quoted, at = True, 1
    while True:
        while quoted:
            at = line.find('"', at)
            if at < 0:
                return True
            quoted = line.startswith('""', at)
            at += 2 if quoted else 1
        at = line.find(",", at) + 1
        if not at:
            return False
        if line.startswith('"', at):
            quoted, at = True, at + 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The lines of each block that a task reads."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for block, lines in groupby(rows, key=lambda row: row[:2]):
        yield block, (line for _, _, line in lines)


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, start), lines in _blocks(batches):
        closed, quoted = False, True
        for line in lines:
            if '"' in line:
                closed, quoted = quote_open_after(line, closed), quote_open_after(line, quoted)
        yield pa.RecordBatch.from_pydict({"file": [file], "start": [start], "closed": [closed], "quoted": [quoted]})


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record (``record``), without the header of each file and without empty lines.

    Lines end in LF or CRLF. Where a record ends in CRLF, those inside its fields become LF.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    starts_quoted: dict[tuple[str, int], bool] = {}
    last, quoted = None, False
    ends = lines.mapInArrow(_block_ends, "file string, start long, closed boolean, quoted boolean")
    for end in sorted(ends.collect()):  # one row per block
        quoted = quoted and end.file == last
        starts_quoted[end.file, end.start] = quoted
        last, quoted = end.file, end.quoted if quoted else end.closed

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[str, int, int, str]] = []

        def batch() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*found, strict=True)]
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.string()), strict=True)],
                ["file", "start", "part", "record"])

        for (file, start), block in _blocks(batches):
            quoted = before = starts_quoted[file, start]
            header = start == 0
            record: list[str] = []
            for line in block:
                record.append(line)
                quoted = quote_open_after(line, quoted) if quoted or '"' in line else False
                if quoted:
                    continue
                text = "\n".join(record)
                record.clear()
                if before:
                    found.append((file, start, TAIL, text))
                elif text.strip("\r"):
                    if not header:
                        found.append((file, start, WHOLE, text))
                    header = False
                before = False
                if len(found) >= 4096:
                    yield batch()
            if record:
                found.append((file, start, MIDDLE if before else HEAD, "\n".join(record)))
        if found:
            yield batch()

    parts = lines.mapInArrow(put_together, "file string, start long, part int, record string")
    whole = parts.where(F.col("part") == WHOLE).select("record")
    if any(starts_quoted.values()):
        # at most two parts per block, in the order of the file; each head starts a record
        in_file = Window.partitionBy("file").orderBy("start", F.col("part") == HEAD)
        cut = parts.where(F.col("part") != WHOLE).withColumn("n", F.count_if(F.col("part") == HEAD).over(in_file))
        pieces = F.array_sort(F.collect_list(F.struct("start", "record")))
        whole = whole.unionByName(cut.groupBy("file", "n").agg(
            F.array_join(F.transform(pieces, lambda p: p["record"]), "\n").alias("record")).select("record"))
    ends_in_crlf = F.col("record").endswith("\r")
    return whole.select(F.when(ends_in_crlf, F.regexp_replace(F.regexp_replace("record", "\r\n", "\n"), "\r$", ""))
                        .otherwise(F.col("record")).alias("record"))
