"""Delimited-text sources and sinks: header CSV in, ';'-separated header CSV out."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType, StructType

from agroclima.functions.numbers import parse_lab_number


#: Cells keep their blanks, quotes, line breaks and microseconds. Because cells may hold line
#: breaks, Spark's own reader gives each file to one task; ``read_records`` shares large ones.
FORMAT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
#: An empty cell is missing, a quoted empty one is an empty text. Spark tells them apart only
#: if the mark for missing cells is not itself empty.
READ_FORMAT = FORMAT | {"nullValue": "\0"}


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read header CSV with every column as text; type it afterwards with the parsers."""
    return spark.read.options(**READ_FORMAT).csv(path, sep=sep, inferSchema=False)


def read_inferred(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read header CSV with inferred column types; the text ``NA`` is a missing value.

    Inference costs an extra pass over the file; use it for small report tables only.
    """
    return spark.read.options(**FORMAT).csv(path, sep=sep, inferSchema=True, nullValue="NA")


def read_records(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read header CSV with every column as text, each file by as many tasks as it has blocks.

    Gives the cells that ``read_delimited`` gives. A line break belongs to a cell if the
    quotes before it in the file are odd in number. A first pass counts the quotes of each
    block, so that tasks know whether their block starts inside a cell; records that cross
    into the next block are put together afterwards. Lines end in a line feed, or carriage
    return and line feed.
    """
    names = spark.read.options(**FORMAT).csv(path, sep=sep).columns
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (quotes % 2).cast("int").alias("odd"),
        "value",
    )
    upto = Window.partitionBy("file").orderBy("block")
    blocks = (
        lines.groupBy("file", "block")
        .agg(F.sum("odd").alias("odd"))
        .withColumn("end", F.sum("odd").over(upto) % 2)
        .select("file", "block", ((F.col("end") + F.col("odd")) % 2).cast("int").alias("inside"), "end")
    )

    def records_of(blocks: DataFrame) -> DataFrame:
        # One short row per block of 128 MB: 40 MB for 100 TB. Lines must stay in order.
        return lines.join(F.broadcast(blocks.drop("end")), ["file", "block"]).mapInArrow(
            _whole_records, "file string, block long, part int, record string"
        )

    # Only blocks that start or end inside a cell hold pieces; most exports have none to read again.
    cut = records_of(blocks.where("inside + end > 0"))
    begun = Window.partitionBy("file").orderBy("block", "part")
    pieces = (
        cut.where("part > 0")
        .withColumn("_begun", F.sum(F.when(F.col("part") == OPENED, 1).otherwise(0)).over(begun))
        .groupBy("file", "_begun")
        .agg(F.sort_array(F.collect_list(F.struct("block", "part", "record"))).alias("pieces"))
        .select(F.array_join("pieces.record", "\n").alias("record"))
    )
    whole = records_of(blocks).where("part = 0").select("record").unionByName(pieces)
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    options = {k: str(v) for k, v in READ_FORMAT.items()} | {"sep": sep}
    cells = F.from_csv(F.regexp_replace("record", "\r$", ""), schema, options)
    return whole.where(~F.col("record").isin("", "\r")).select(cells.alias("cells")).select("cells.*").toDF(*names)


#: Pieces of records that cross into another block: the end of one, and the start of one.
CONTINUED, OPENED = 1, 2


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record of a block; the first record of a file is its header.

    What belongs to a record of an earlier block, and the record that the block leaves
    unfinished, are marked as pieces (``part``).
    """

    def made(at: tuple[str, int], parts: list[int], records: pa.Array) -> pa.RecordBatch:
        n = len(records)
        columns = [pa.repeat(at[0], n), pa.repeat(pa.scalar(at[1], pa.int64()), n), pa.array(parts, pa.int32()), records]
        return pa.RecordBatch.from_arrays(columns, ["file", "block", "part", "record"])

    at, left, inside, first, header = None, [], False, False, False

    def unfinished() -> Iterator[pa.RecordBatch]:
        if left and not header:
            yield made(at, [CONTINUED if first else OPENED if inside else 0], pa.array(["\n".join(left)]))

    for batch in batches:
        files, starts = batch.column("file"), batch.column("block")
        moved = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1]))
        cuts = [0, *(np.flatnonzero(moved) + 1).tolist(), len(files)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            place = files[a].as_py(), starts[a].as_py()
            if place != at:
                yield from unfinished()
                at, left = place, []
                inside = first = bool(part.column("inside")[0].as_py())
                header = at[1] == 0
            odd = part.column("odd").to_numpy()
            after = (np.cumsum(odd) + inside) % 2
            ends = np.flatnonzero(after == 0) + 1
            values = part.column("value")
            inside = bool(after[-1])
            if not len(ends):
                left += values.to_pylist()
                continue
            # The first record goes on from earlier lines; the others lie in this batch.
            head = "\n".join([*left, *values.slice(0, ends[0]).to_pylist()])
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
            records = pa.concat_arrays([pa.array([head]), pc.binary_join(lists, "\n")])
            parts = [CONTINUED if first else 0] + [0] * (len(records) - 1)
            yield made(at, parts[header:], records.slice(int(header)))
            left, first, header = values.slice(ends[-1]).to_pylist(), False, False
    yield from unfinished()


def read_export(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Read header CSV as the columns of ``schema``, found by name in any order and case.

    Large files are read by many tasks.

    A cell that does not hold a value of its column's type is missing. Raises
    ``ValueError`` naming every column that the header lacks.
    """
    text = read_records(spark, path, sep)
    names = match_columns(text.columns, tuple(schema.names))
    return text.select(*[_typed(F.col(f"`{names[f.name]}`"), f.dataType).alias(f.name) for f in schema])


def _typed(cell: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return cell
    if isinstance(kind, FractionalType):
        return parse_lab_number(cell, ("NaN", "Infinity", "-Infinity"))
    if isinstance(kind, IntegralType):
        # Some exports write whole numbers with a decimal point.
        number = parse_lab_number(cell)
        return F.coalesce(cell.try_cast(kind), F.when(number == F.floor(number), number.try_cast(kind)))
    return cell.try_cast(kind)


def match_columns(present: list[str], wanted: tuple[str, ...]) -> dict[str, str]:
    """Map each wanted name to the present column with the same name in any case.

    Raises ``ValueError`` naming every wanted column that is missing.
    """
    by_lower = {c.lower(): c for c in present}
    missing = [w for w in wanted if w.lower() not in by_lower]
    if missing:
        raise ValueError(f"column(s) missing: {', '.join(missing)}; found {', '.join(present)}")
    return {w: by_lower[w.lower()] for w in wanted}


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ";",
    order_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write ``df`` as header CSV, replacing any earlier output at ``path``.

    ``order_by`` sorts the written rows (a range shuffle, so the file parts are in key
    order). ``single_file`` funnels the output through one writer task; keep it for
    small report tables.
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**FORMAT).csv(path, sep=sep)
