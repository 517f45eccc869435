"""Product catalogs as CSV files, whose quoted text may span lines.

Spark reads such a file in one task, as a line end may lie within a text.  Here
a large file is read in blocks by many.  Whether a block starts within a text
follows from the blocks before it: a first pass notes how each block would end
if it started outside a text, and how if inside.  The second pass puts lines
together to records; those that cross blocks are joined from their pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import materialize, ship_package

COLUMNS = ("sample_id", "catalog_content", "image_link", "price")
# Fields that exporting tools write for a missing text.
MISSING = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
           "None", "n/a", "nan", "null")
_BAD = "_malformed"
# A line that starts outside quotes and ends within a quoted field.
_OPEN = re.compile(rb'(?:"(?:[^"]|"")*+"[^,]*+,|[^",][^,]*+,|,)*+"(?:[^"]|"")*+', re.DOTALL)


def _ends_inside(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is still open at the end of the line."""
    if b'"' not in line:
        return inside
    return _OPEN.fullmatch(b'"' + line if inside else line) is not None


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes]]:
    for batch in batches:
        yield from zip(zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()), batch.column("line").to_pylist())


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each block ends if it starts outside a quoted field, and if inside."""
    ends: dict[tuple[str, int], tuple[bool, bool]] = {}
    for block, line in _lines(batches):
        outside, inside = ends.get(block, (False, True))
        ends[block] = _ends_inside(line, outside), _ends_inside(line, inside)
    yield pa.RecordBatch.from_pylist([{"file": f, "start": s, "outside": o, "inside": i} for (f, s), (o, i) in ends.items()],
                                     pa.schema({"file": pa.string(), "start": pa.int64(), "outside": pa.bool_(), "inside": pa.bool_()}))


def _records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of every record but the header of each file."""
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line"))
    begins_inside, before = {}, (None, False)
    for r in lines.mapInArrow(_block_ends, "file string, start bigint, outside boolean, inside boolean").orderBy("file", "start").collect():
        inside = before[1] if before[0] == r.file else False
        begins_inside[r.file, r.start] = inside
        before = r.file, r.inside if inside else r.outside

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records, and the pieces (numbered from 1) of those that cross blocks."""
        done: list[dict] = []
        block, held, inside, opened, header, pieces = None, [], False, True, False, 0

        def finish(whole: bool) -> None:
            nonlocal held, opened, header, pieces
            text = b"\n".join(held).decode("utf-8", "replace")
            if header and whole and text.strip("\r"):
                header = False
            elif whole and opened:
                done.append({"record": text})
            elif held:
                pieces += 1
                done.append({"file": block[0], "start": block[1], "piece": pieces, "opens": int(opened), "record": text})
            held, opened = [], True

        kinds = pa.schema({"file": pa.string(), "start": pa.int64(), "piece": pa.int32(), "opens": pa.int32(), "record": pa.string()})
        for own, line in _lines(batches):
            if own != block:
                finish(False) if held else None
                block, inside, pieces = own, begins_inside[own], 0
                opened, header = not inside, own[1] == 0
            held.append(line)
            inside = _ends_inside(line, inside)
            if not inside:
                finish(True)
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, kinds)
                done.clear()
        finish(False) if held else None
        yield pa.RecordBatch.from_pylist(done, kinds)

    found = materialize(lines.mapInArrow(join, "file string, start bigint, piece int, opens int, record string"), "csv_records")
    # At most two pieces for each block.
    number = F.sum("opens").over(Window.partitionBy("file").orderBy("start", "piece"))
    pieces = found.where("piece IS NOT NULL").withColumn("number", number).groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("start", "piece", "record"))).alias("pieces"))
    return found.where("piece IS NULL").select("record").unionByName(pieces.select(F.array_join("pieces.record", "\n").alias("record")))


def read_catalog_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The catalog in a headered CSV file or folder, and its malformed records.

    Columns are found by name; those that the file lacks are missing in every
    row, and others are left out.  Text keeps its commas, quotes, backslashes,
    white space and line ends, and is missing where the field is empty or says
    so.  The price stays text.  Records with too few or too many fields or
    without an integer id are returned as ``record``, the text of the line or
    of its fields.  The files are parsed once; both results read what that wrote.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}
    names = spark.read.options(**options).csv(path).columns
    records = _records(spark, path)
    if names[-1].endswith("\r"):
        # Records end with both characters; line ends within texts stay as they are.
        names[-1], records = names[-1][:-1], records.select(F.regexp_replace("record", "\r$", "").alias("record"))
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in [*names, _BAD])
    parsed = F.from_csv("record", schema, {"multiLine": "true", "escape": '"', "lineSep": "\n", "columnNameOfCorruptRecord": _BAD})
    raw = materialize(records.where("record != ''").select(parsed.alias("_r")).select("_r.*"), "catalog_csv")
    key = F.col("sample_id").try_cast("bigint")
    good = F.col(_BAD).isNull() & key.isNotNull()

    def text(name: str):
        if name not in names:
            return F.lit(None).cast("string").alias(name)
        return F.when((F.col(name) != "") & ~F.col(name).isin(*MISSING), F.col(name)).alias(name)

    price = F.col("price") if "price" in names else F.lit(None).cast("string")
    return (raw.where(good).select(key.alias("sample_id"), text("catalog_content"), text("image_link"), price.alias("price")),
            raw.where(~good).select(F.coalesce(_BAD, F.to_csv(F.struct(*(F.col(f"`{n}`") for n in names)))).alias("record")))
