"""Zipped CSV export drops: unzip on executors, type and validate in Spark.

Each landed archive is one row (path, arrival time, bytes). The only Python
step (an Arrow-batched ``mapInArrow`` task) is per archive: open the ZIP, take the first entry in archive order (later
entries are ignored), and split its CSV text into records. Quoted fields may
span lines and quotes are doubled, as the standard ``csv`` module reads them.
Records leave Python as sixteen raw strings; null tokens, number and date
conversion and record rejection are Spark expressions, so they run in
generated code. Archives are independent, so the work spreads over as many
tasks as there are archives.
"""

from __future__ import annotations

import csv
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


from staylens.schema import LISTING_COLUMNS, LISTING_FIELDS
from staylens.session import materialize

# Executors need not have this package installed: its task functions travel
# with the job, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field values read as missing, in every column: the empty field and the
# default missing-value tokens of the pandas CSV reader.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

N_FIELDS = len(LISTING_COLUMNS)
RAW_COLUMNS = [f"f{i}" for i in range(N_FIELDS)]
_ROWS_PER_BATCH = 10_000

_INT_PATTERN = r"^[ \t]*[+-]?[0-9]+[ \t]*$"
_DECIMAL_PATTERN = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _records_of(payload: bytes) -> list[list[str]] | None:
    """Data records of the first entry, header and blank lines dropped; None if unreadable."""
    csv.field_size_limit(sys.maxsize)  # a field may be as long as the archive
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as zf:
            entries = zf.infolist()
            if not entries:
                return None
            text = zf.read(entries[0]).decode("utf-8")
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError, UnicodeDecodeError, csv.Error, ValueError, RuntimeError, NotImplementedError, zlib.error, lzma.LZMAError, struct.error):
        return None
    return rows[1:]


_RECORD_NAMES = ["archive_path", "received_at", "readable", "record_no", "n_fields", *RAW_COLUMNS]


def _record_batch(source: pa.RecordBatch, rows: list[int], readable: list, record_no: list, n_fields: list, fields: list[list]) -> pa.RecordBatch:
    paths = source.column("archive_path").take(pa.array(rows, type=pa.int64()))
    received = source.column("received_at").take(pa.array(rows, type=pa.int64()))
    arrays = [
        paths,
        received,
        pa.array(readable, type=pa.bool_()),
        pa.array(record_no, type=pa.int32()),
        pa.array(n_fields, type=pa.int32()),
        *[pa.array(f, type=pa.string()) for f in fields],
    ]
    return pa.RecordBatch.from_arrays(arrays, names=_RECORD_NAMES)


def _split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of archives in; Arrow batches of raw records out, explicitly typed."""
    for source in batches:
        payloads = source.column("payload").to_pylist()
        rows, readable, record_no, n_fields = [], [], [], []
        fields: list[list] = [[] for _ in range(N_FIELDS)]
        for row, payload in enumerate(payloads):
            records = _records_of(payload) if payload is not None else None
            units = [(None, None)] if records is None else list(enumerate(records, start=1))
            for no, rec in units:
                rows.append(row)
                readable.append(rec is not None)
                record_no.append(no)
                n_fields.append(None if rec is None else len(rec))
                for i in range(N_FIELDS):
                    fields[i].append(rec[i] if rec is not None and i < len(rec) else None)
                if len(rows) >= _ROWS_PER_BATCH:
                    yield _record_batch(source, rows, readable, record_no, n_fields, fields)
                    rows, readable, record_no, n_fields = [], [], [], []
                    fields = [[] for _ in range(N_FIELDS)]
        if rows:
            yield _record_batch(source, rows, readable, record_no, n_fields, fields)


def archive_records(archives: DataFrame) -> DataFrame:
    """Raw records of every archive.

    Columns: archive_path, received_at, readable, record_no (1-based among data
    records), n_fields, f0..f15 (raw strings). An archive that cannot be opened
    gives one row with readable false.
    """
    received_type = archives.schema["received_at"].dataType
    schema = T.StructType(
        [
            T.StructField("archive_path", T.StringType()),
            T.StructField("received_at", received_type),
            T.StructField("readable", T.BooleanType()),
            T.StructField("record_no", T.IntegerType()),
            T.StructField("n_fields", T.IntegerType()),
            *[T.StructField(c, T.StringType()) for c in RAW_COLUMNS],
        ]
    )
    return archives.select("archive_path", "received_at", "payload").mapInArrow(_split_archives, schema)


def unopened(archives: DataFrame, handled: DataFrame | None = None) -> DataFrame:
    """One row for each archive path, without those of ``handled``.

    The bytes of archives stay where they are: a row is chosen by its address, the file
    it lies in and its number there. Addresses are stored first, either of the rows
    to read or of those to leave out, whichever are fewer. Archives are shuffled only if even these
    exceed the size that Spark broadcasts. Archives that don't come straight from files
    are stored in files first.
    """
    columns = ["archive_path", "received_at", "payload"]
    address = F.struct(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"))
    try:
        addressed = archives.select(*columns, address.alias("address"))
    except AnalysisException:
        addressed = materialize(archives.select(*columns), "archives").select(*columns, address.alias("address"))
    first = addressed.groupBy("archive_path").agg(F.min("address").alias("address"))
    if handled is not None:
        first = first.join(handled.select("archive_path").distinct(), "archive_path", "left_anti")
    wanted = materialize(first.select("address"), "archives_to_open")
    if 2 * wanted.count() <= addressed.count():
        return addressed.join(wanted, "address", "left_semi").select(*columns)
    others = materialize(addressed.select("address").join(wanted, "address", "left_anti"), "archives_to_skip")
    return addressed.join(others, "address", "left_anti").select(*columns)


def _unblank(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def _convert(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, conversion failed) for one raw field."""
    value = F.when(~raw.isin(NULL_TOKENS), raw)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        typed = F.when(value.rlike(_INT_PATTERN), _unblank(value).try_cast(dtype))
    elif isinstance(dtype, T.DoubleType):
        typed = F.when(value.rlike(_DECIMAL_PATTERN), _unblank(value).try_cast(dtype))
    elif isinstance(dtype, T.DateType):
        trimmed = _unblank(value)
        typed = F.when(trimmed.rlike(_DATE_PATTERN), F.try_to_timestamp(trimmed, F.lit("yyyy-MM-dd")).cast("date"))
    else:
        return value, F.lit(False)
    return typed, value.isNotNull() & typed.isNull()


def typed_records(records: DataFrame) -> DataFrame:
    """Records with the sixteen typed export columns and ``reject_column``.

    ``reject_column`` is null for a good record; otherwise the first export
    column, in export order, that is missing where forbidden (id) or fails
    conversion, or '*' for a wrong field count.
    """
    typed_cols, fail_flags = [], []
    for (name, dtype), raw in zip(LISTING_FIELDS, RAW_COLUMNS):
        typed, failed = _convert(F.col(raw), dtype)
        if name == "id":
            failed = failed | typed.isNull()
        typed_cols.append(typed.alias(name))
        fail_flags.append(F.when(failed, F.lit(name)))
    reject = F.when(F.col("n_fields") != N_FIELDS, F.lit("*")).otherwise(F.coalesce(*fail_flags))
    return records.select("archive_path", "received_at", "readable", "record_no", *typed_cols, reject.alias("reject_column"))


@dataclass
class ArchiveIngest:
    """Accepted listing rows and quarantined units of one ingest."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_archives(archives: DataFrame) -> ArchiveIngest:
    """Read every distinct archive path once; split records into accepted rows and a quarantine.

    ``accepted``: archive_path, the sixteen typed columns, received_at.
    ``quarantine``: archive_path, record_no, column_name; an unreadable archive
    has null record_no and column_name. The typed records are stored once, so
    that reading both does not open every archive twice.
    """
    return ingest_unopened(unopened(archives))


def ingest_unopened(archives: DataFrame) -> ArchiveIngest:
    """As :func:`ingest_archives`, for archives of which each path comes once."""
    typed = materialize(typed_records(archive_records(archives)), "archive_records")
    accepted = typed.where(F.col("readable") & F.col("reject_column").isNull()).select(
        "archive_path", *LISTING_COLUMNS, "received_at"
    )
    quarantine = typed.where(~F.col("readable") | F.col("reject_column").isNotNull()).select(
        "archive_path",
        F.col("record_no"),
        F.when(F.col("readable"), F.col("reject_column")).alias("column_name"),
    )
    return ArchiveIngest(accepted=accepted, quarantine=quarantine)


def load_archives_strict(archives: DataFrame) -> DataFrame:
    """All-or-nothing load: the typed rows, or an error naming the first bad unit.

    Every row carries a check that raises when its archive is unreadable or the
    record is rejected, so any action over the result fails as a whole. Run an
    action over all columns (a write, or ``count`` of the full row) before using
    the rows.
    """
    typed = typed_records(archive_records(unopened(archives)))
    problem = F.when(~F.col("readable"), F.concat(F.lit("unreadable archive "), F.col("archive_path"))).when(
        F.col("reject_column").isNotNull(),
        F.concat(
            F.lit("bad value in column "), F.col("reject_column"), F.lit(" of record "), F.col("record_no").cast("string"),
            F.lit(" in "), F.col("archive_path"),
        ),
    )
    checked = typed.withColumn("_ok", F.when(problem.isNull(), F.lit(True)).otherwise(F.raise_error(problem).cast("boolean")))
    return checked.where(F.col("_ok")).select(*LISTING_COLUMNS)


def latest_versions(accepted: DataFrame) -> DataFrame:
    """Per listing id, the record of the latest drop (received_at, then archive_path).

    Values come whole from the winning record; nothing is taken from older drops.
    """
    row = F.struct("received_at", "archive_path", *LISTING_COLUMNS)
    return accepted.groupBy("id").agg(F.max(row).alias("r")).select(
        "r.archive_path", *[F.col(f"r.{c}").alias(c) for c in LISTING_COLUMNS], "r.received_at"
    )


def latest_records(accepted: DataFrame) -> DataFrame:
    """All distinct records that the latest drop of each listing id has of it."""
    records = accepted.select("archive_path", *LISTING_COLUMNS, "received_at").distinct()
    drop = F.struct("received_at", "archive_path")
    last = records.groupBy("id").agg(F.max(drop).alias("last"))
    return records.join(last, "id").where(drop == F.col("last")).select(*records.columns)


def archive_revisions(accepted: DataFrame) -> DataFrame:
    """Listings re-exported in later drops, with the export columns that changed.

    One row per occurrence after the first: archive_path, id, previous_path and
    changed_columns (export order, nulls equal).
    """
    from pyspark.sql import Window

    others = [c for c in LISTING_COLUMNS if c != "id"]
    w = Window.partitionBy("id").orderBy("received_at", "archive_path")
    prev = accepted.select(
        "id",
        "archive_path",
        "received_at",
        *others,
        F.lag("archive_path").over(w).alias("previous_path"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in others],
    )
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in others]))
    return prev.where(F.col("previous_path").isNotNull()).select("archive_path", "id", "previous_path", changed.alias("changed_columns"))


def summarise_archives(archives: DataFrame, ingest: ArchiveIngest) -> DataFrame:
    """Per archive: whether it opens, its accepted and rejected records, and the column that fails most.

    Ties between columns go to the earlier one in export order; '*', a wrong
    number of fields, comes last.
    """
    order = F.array_position(F.array(*[F.lit(c) for c in [*LISTING_COLUMNS, "*"]]), F.col("column_name"))
    accepted = ingest.accepted.groupBy("archive_path").agg(F.count(F.lit(1)).alias("n_accepted"))
    failing = ingest.quarantine.groupBy("archive_path", "column_name").agg(F.count("record_no").alias("n"))
    rejected = failing.groupBy("archive_path").agg(
        F.sum("n").alias("n_rejected"), F.max_by(F.struct("column_name", "n"), F.struct("n", -order)).alias("top"), F.bool_and(F.col("column_name").isNotNull()).alias("opens")
    )
    known = archives.select("archive_path", "received_at").dropDuplicates(["archive_path"])
    return known.join(accepted, "archive_path", "left").join(rejected, "archive_path", "left").select(
        "archive_path",
        "received_at",
        F.coalesce("opens", F.lit(True)).alias("readable"),
        F.coalesce("n_accepted", F.lit(0)).cast("bigint").alias("n_accepted"),
        F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        F.col("top.column_name").alias("top_failing_column"),
        F.coalesce("top.n", F.lit(0)).cast("bigint").alias("n_top_failing"),
    )
