"""CSV files of any size, each read once and by many tasks.

Spark's text source cuts a file into byte ranges and gives each task the lines
of its ranges.  A newline inside quotes ends a line but no record, and a task
can't know whether its range starts inside quotes.  So each line is stored with
its place for either case, and each range with how it would end.  These few
ends, taken in file order, tell where each range really starts, and so which
record each stored line belongs to.  Only records of several lines are put
together by a shuffle.

The dialect is that of ``tributary.functions.csv``.  One record must fit in
memory, a file need not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.csv import first_record, split_fields
from tributary.session import BROADCAST_LIMIT_BYTES, UNSORTED_WRITES, preferred_settings, reliable_checkpoint, work_dir

# A field that leaves no quote open, up to its comma or the end of the line.
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_CLOSED_FIELDS = "(?:," + _CLOSED_FIELD + r")*+\z"
# Lines that end outside quotes, when they start outside and when they start inside.
CLOSED_LINE = r"\A" + _CLOSED_FIELD + _CLOSED_FIELDS
CLOSING_LINE = r'\A(?:[^"]++|"")*+"[^,]*+' + _CLOSED_FIELDS

RANGE = ["path", "start"]
# What is stored: lines, and for each range one row with its ``end``, which counts its ``line``s.
# ``outside_no`` and ``inside_no`` count the records that begin up to there if the range starts
# outside or inside quotes; ``opens`` and ``stays`` tell whether it then ends inside.
_STORED = {
    "path": "string", "start": "bigint", "line": "bigint", "text": "string", "outside_no": "bigint", "inside_no": "bigint",
    "size": "bigint", "bytes": "bigint", "opens": "boolean", "stays": "boolean", "part": "string",
}
# Whether a line is a whole record: never, only if its range starts inside or outside quotes, or always.
PARTS = ["piece", "inside", "outside", "whole"]
_RANGE_STARTS = "path string, start bigint, inside boolean, records_before bigint, unended bigint"


def _lines(spark: SparkSession, path: str, keep: tuple) -> DataFrame:
    """Every line with its range, and whether it ends inside quotes if it starts outside (``opens``) or inside (``stays``)."""
    schema = ", ".join(["value string", *(f"`{c}` string" for c in keep)])
    files = spark.read.schema(schema).option("lineSep", "\n").text(path)
    lines = files.select(
        *keep,
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("size"),
        (F.octet_length("value") + 1).alias("bytes"),
        F.make_valid_utf8("value").alias("text"),
    )
    return lines.withColumns(
        {"opens": ~F.col("text").rlike(CLOSED_LINE), "stays": ~F.col("text").rlike(CLOSING_LINE), "blank": F.col("text").isin("", "\r")}
    )


def inside_quotes(opens, stays, start: bool):
    """Whether each line starts inside quotes, and last whether a next one would.

    A line either ends alike from both starts, keeps the state or turns it, so the
    state is that after the latest line of the first kind, turned once for each
    line of the last kind since.
    """
    import numpy as np

    turns = np.cumsum(opens & ~stays)
    latest = np.maximum.accumulate(np.where(opens == stays, np.arange(len(opens)), -1))
    known = latest >= 0
    state = np.where(known, opens[latest], start)
    turned = (turns - np.where(known, turns[latest], 0)) % 2 == 1
    return np.concatenate([[start], state ^ turned])


def _by_range(batches):
    """Slices of the batches that lie in one range each, with whether the slice begins its range."""
    import numpy as np
    import pyarrow.compute as pc

    before = None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        changes = np.zeros(n - 1, dtype=bool)
        for name in RANGE:
            column = batch.column(name)
            changes |= pc.not_equal(column.slice(1), column.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist(), n]
        for first, end in zip(bounds, bounds[1:]):
            rows = batch.slice(first, end - first)
            here = tuple(rows.column(name)[0].as_py() for name in RANGE)
            yield rows, here != before
            before = here


def _flags(rows, *names):
    return [rows.column(name).to_numpy(zero_copy_only=False) for name in names]


def _number_in_ranges(keep: tuple):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        types = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}
        schema = pa.schema([*((c, pa.string()) for c in keep), *((c, types[t]) for c, t in _STORED.items())])
        parts, end = pa.array(PARTS), None
        for rows, begins in _by_range(batches):
            if begins:
                if end:
                    yield pa.RecordBatch.from_pylist([end], schema)
                end = {name: rows.column(name)[0].as_py() for name in (*RANGE, "size")} | {"part": "end", "line": 0, "bytes": 0}
                end |= {"opens": False, "stays": True, "outside_no": 0, "inside_no": 0}
            opens, stays, blank, sizes = _flags(rows, "opens", "stays", "blank", "bytes")
            columns = {f.name: pa.nulls(len(opens), f.type) for f in schema} | {c: rows.column(c) for c in (*keep, *RANGE, "text")}
            columns["line"] = end["line"] + np.arange(len(opens))
            whole = {}
            for state, number in (("opens", "outside_no"), ("stays", "inside_no")):
                inside = inside_quotes(opens, stays, end[state])
                whole[state] = ~inside[:-1] & ~inside[1:]
                columns[number] = end[number] + np.cumsum(~inside[:-1] & ~blank)
                end |= {state: bool(inside[-1]), number: int(columns[number][-1])}
            columns["part"] = parts.take(pa.array(2 * whole["opens"] + whole["stays"]))
            yield pa.RecordBatch.from_pydict(columns, schema)
            end |= {"line": end["line"] + len(opens), "bytes": end["bytes"] + int(sizes.sum())}
        if end:
            yield pa.RecordBatch.from_pylist([end], schema)

    return run


def _range_starts(ranges):
    """How each range of one file starts, from how all of them would end."""
    import numpy as np

    ranges = ranges.sort_values("start", ignore_index=True)
    ranges["inside"] = inside_quotes(ranges["opens"].to_numpy(), ranges["stays"].to_numpy(), False)[:-1]
    records = np.where(ranges["inside"], ranges["inside_no"], ranges["outside_no"])
    ranges["records_before"] = records.cumsum() - records
    # The lines were counted with a line end each and without the byte-order mark
    # (3 bytes), so one byte too many means that the last line has no end.
    ranges["unended"] = -1
    if (ranges["bytes"].sum() - ranges["size"][0]) % 3 == 1:
        ranges.loc[len(ranges) - 1, "unended"] = ranges["line"].iloc[-1] - 1
    return ranges[["path", "start", "inside", "records_before", "unended"]]


def _joined_small(rows: DataFrame, small: DataFrame, on: list, size) -> DataFrame:
    """``rows`` with the columns of ``small``, which is broadcast if the sum of ``size`` allows it."""
    fits = (small.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES
    return rows.join(F.broadcast(small) if fits else small, on, "left")


def _numbered_lines(spark: SparkSession, path: str, keep: tuple) -> tuple[DataFrame, DataFrame]:
    """Every line with the ``record_no`` it belongs to and whether it is a ``whole`` record, and those of the headers alone."""
    schema = "".join(f"`{c}` string, " for c in keep) + ", ".join(f"{c} {t}" for c, t in _STORED.items())
    lines_path = work_dir(spark, "large_csv_lines")
    with preferred_settings(spark, UNSORTED_WRITES):
        _lines(spark, path, keep).mapInArrow(_number_in_ranges(keep), schema).write.partitionBy("part").parquet(lines_path)
    stored = spark.read.schema(schema).parquet(lines_path)
    ends = stored.where("part = 'end'").drop(*keep, "text", "part")
    starts = reliable_checkpoint(ends.groupBy("path").applyInPandas(_range_starts, _RANGE_STARTS))
    # Records, and headers among them, that go on in another range.
    records_go_on, headers_go_on = starts.agg(F.max("inside"), F.max(F.expr("inside AND records_before = 1"))).first()
    whole = F.col("part").isin("whole", "outside")
    if records_go_on:
        whole = (F.col("part") == "whole") | (F.col("part") == F.when(F.col("inside"), "inside").otherwise("outside"))
    lines = _joined_small(stored.where("part <> 'end'"), starts, RANGE, F.octet_length("path") + 32).withColumns(
        {"whole": whole, "ended": F.col("line") != F.col("unended"), "blank": F.col("text").isin("", "\r")}
    )
    # Blank lines between records are none, but a last CR without a line end is one.
    lines = lines.where("NOT (whole AND blank AND ended)")
    number = F.when(F.col("inside"), F.col("inside_no")).otherwise(F.col("outside_no"))
    last = F.expr("whole AND blank").cast("long")
    lines = lines.withColumns(
        {"record_no": F.col("records_before") + number + last - 1, "text": F.concat("text", F.when(F.col("ended"), "\n").otherwise(""))}
    )
    headers = lines.where("record_no = 0")
    return lines, headers if headers_go_on else headers.where("outside_no <= 1")


def _records(lines: DataFrame, keep: tuple) -> DataFrame:
    key = [*keep, "path", "record_no"]
    # The conditions on ``part`` are implied; they let each side skip the other's files.
    pieces = lines.where("part <> 'whole' AND NOT whole").groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("start", "line", "text"))).alias("pieces"))
    joined = pieces.select(*key, F.array_join("pieces.text", "").alias("text"))
    texts = lines.where("part <> 'piece' AND whole").select(*key, "text").unionByName(joined)
    # Cut in a step of its own, as ``split_fields`` reads its argument twice.
    return texts.select(*key, first_record(F.col("text")).alias("record")).select(*key, split_fields(F.col("record")).alias("fields"))


def large_csv_records(spark: SparkSession, path: str, keep: tuple = (), with_header: bool = False) -> DataFrame:
    """Every record of the CSV files at ``path``: ``keep..., path, record_no, fields``.

    ``record_no`` counts through the whole file, from 0 for the header.  ``keep``
    names columns that the folders below ``path`` carry (``name=value``).  With
    ``with_header``, each record has its own file's ``header`` too.  Files are cut
    into ranges of ``spark.sql.files.maxPartitionBytes`` at most, and the records
    don't depend on where.  The lines are stored under the checkpoint folder.
    Files without records give no rows.
    """
    lines, header_lines = _numbered_lines(spark, path, keep)
    records = _records(lines, keep)
    if not with_header:
        return records
    headers = reliable_checkpoint(_records(header_lines, keep).select("path", F.col("fields").alias("header")))
    return _joined_small(records, headers, ["path"], F.octet_length("path") + F.octet_length(F.array_join("header", ",")))


def large_csv_data_records(spark: SparkSession, path: str, keep: tuple = ()) -> DataFrame:
    """The data records of ``large_csv_records``, each with its own file's ``header``."""
    return large_csv_records(spark, path, keep, with_header=True).where("record_no > 0")
