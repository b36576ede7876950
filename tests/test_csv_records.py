"""CSV records with line breaks inside quotes survive wherever a file is cut into blocks."""

import tempfile

import pytest

from ordermart.sources.files import BOM, read_csv_typed
from ordermart.sources.tables import RAW_SCHEMAS


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_a_large_file_is_read_in_parts_and_no_record_is_split(spark, line_end):
    schema = RAW_SCHEMAS["order_reviews"]
    names = schema.fieldNames()
    # made-up reviews; the long one reaches over several blocks
    texts = ['plain', 'two\nlines, and "quotes"', '\n\n",\n"', '",', 'é😀\n' * 200, None, 'a,b\n"c"', '5" pipe']
    rows = [tuple([f"r{i:04}", "o", str(i % 5), None, texts[i % len(texts)], "007", None]) for i in range(400)]

    def cell(value):
        return "" if value is None else '"' + value.replace('"', '""').replace("\n", line_end) + '"'

    path = tempfile.mkdtemp(prefix="reviews-") + "/reviews.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(line_end.join([BOM + ",".join(reversed(names)), *(",".join(map(cell, reversed(r))) for r in rows)]) + line_end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "701b")
    try:
        read = read_csv_typed(spark, path, schema, multi_line=True)
        got = sorted(tuple(r) for r in read.collect())
        assert read.rdd.getNumPartitions() > 50
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == rows
