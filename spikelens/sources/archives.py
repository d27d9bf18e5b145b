"""Zipped daily event archives: classify them, pick one per day and unpack their lines.

Spark has no zip reader, so decoding runs in Python workers through
``mapInArrow``; everything else (naming, choosing, joining) is Spark SQL.
An archive cannot be split, so parallelism is one archive per task slot.
Its members are inflated as streams, first to check them and then to read
the lines, so a worker never holds more of an unpacked file than one piece.

For very large archives keep Arrow input batches small, for example
``spark.sql.execution.arrow.maxRecordsPerBatch=16`` (or a
``maxBytesPerBatch`` limit), so that a batch holds few compressed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NAME_PATTERN = r"([0-9]{8})\.export\.CSV\.zip\z"
#: Bytes of an unpacked file that a worker reads at a time.
PIECE = 1 << 20

#: A row for every archive with its classification, and a row for every line where they are wanted.
UNPACKED = "path string, landed_at timestamp_ntz, reason string, n_lines long, line string"


def archive_day(path_col: str = "path") -> F.Column:
    """The ``yyyyMMdd`` of the archive's file name, as a date (null if the name does not fit)."""
    raw = F.regexp_extract(F.col(path_col), NAME_PATTERN, 1)
    return F.when(raw != "", F.try_to_date(raw, "yyyyMMdd"))


def archives_of_days(archives: DataFrame, days: DataFrame) -> DataFrame:
    """The archives of the wanted ``day``s, chosen by their names before any content is looked at."""
    # Distinct calendar days are few by nature, so contents are never shuffled for this.
    wanted = F.broadcast(days.select(F.col("day").alias("_day")).distinct())
    return archives.join(wanted, archive_day() == F.col("_day"), "left_semi")


def _decoder(with_lines: bool, piece: int = PIECE):
    """The worker function, built as a closure with nothing imported from this package.

    Workers are pickled by value, so executors need only the Python standard
    library and pyarrow, not this package.
    """

    def pieces(archive, info):
        with archive.open(info) as member:  # raises at the end on a checksum mismatch
            while data := member.read(piece):
                yield data

    def check(content: bytes, name: str):
        """Classification, line count, and the opened archive with its member."""
        import io
        import lzma
        import zipfile
        import zlib

        if not content:
            return "empty", None, None, None
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            found, n_lines = None, None
            for info in archive.infolist():
                ends = sum(data.count(b"\n") for data in pieces(archive, info))
                if info.filename == name:
                    found, n_lines = info, ends
        except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, RuntimeError):
            # Damage can set any flag: encrypted members and unknown methods are runtime errors.
            return "corrupt", None, None, None
        return ("no_member", None, None, None) if found is None else ("ok", n_lines, archive, found)

    def line_groups(archive, info):
        """Lines cut at line feeds; a carriage return before one is dropped; a tail without one is no line."""
        rest = b""
        for data in pieces(archive, info):
            *lines, rest = (rest + data).split(b"\n")
            if lines:
                yield [line.removesuffix(b"\r").decode("utf-8", errors="replace") for line in lines]

    def decode(batches):
        import pyarrow as pa

        def rows(path, landed_at, reason, n_lines, lines):
            columns = [[path] * len(lines), [landed_at] * len(lines), [reason] * len(lines), [n_lines] * len(lines), lines]
            types = [pa.string(), pa.timestamp("us"), pa.string(), pa.int64(), pa.string()]
            names = ["path", "landed_at", "reason", "n_lines", "line"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for i in range(batch.num_rows):
                path, landed_at, name, content = (batch.column(c)[i].as_py() for c in range(4))
                reason, n_lines, archive, info = check(content, name)
                yield rows(path, landed_at, reason, n_lines, [None])
                if with_lines and reason == "ok":
                    for lines in line_groups(archive, info):
                        yield rows(path, landed_at, None, None, lines)

    return decode


def unpack(archives: DataFrame, with_lines: bool = True) -> DataFrame:
    """One row per archive with its classification and, if wanted, one for each of its lines.

    ``path, day, landed_at, reason, n_lines, line``: a line has no ``reason``, a classification no
    ``line``. ``reason`` is ``ok`` for a complete archive (its directory can be read, every member
    inflates with a matching checksum) with a member named for its day. Others give no lines at all,
    and none fails the job. The content is read once.
    """
    named = archives.select(
        "path",
        F.col("modification_time").alias("landed_at"),
        F.concat(F.regexp_extract("path", NAME_PATTERN, 1), F.lit(".export.CSV")).alias("member"),
        F.when(F.col("length") != 0, F.col("content")).alias("content"),
    )
    return named.mapInArrow(_decoder(with_lines), UNPACKED).select(
        "path", archive_day().alias("day"), "landed_at", "reason", "n_lines", "line"
    )


def scan_archives(archives: DataFrame) -> DataFrame:
    """(path, day, usable, reason, n_lines) for every archive; no archive fails the job."""
    return unpack(archives, with_lines=False).select(
        "path", "day", (F.col("reason") == "ok").alias("usable"), "reason", "n_lines"
    )


def winning_archives(classified: DataFrame, archives: DataFrame) -> DataFrame:
    """Per day, the usable archive with the latest modification_time (ties: greater path)."""
    usable = classified.where("usable").select("path", "day").join(
        archives.select("path", "modification_time"), "path"
    )
    w = Window.partitionBy("day").orderBy(F.desc("modification_time"), F.desc("path"))
    return usable.select("*", F.row_number().over(w).alias("r")).where("r = 1").select("day", "path")


def unpack_archives(archives: DataFrame, paths: DataFrame) -> DataFrame:
    """(day, line) of the archives whose path is in ``paths``, lines in file order, repeats kept."""
    chosen = archives.join(paths.select("path"), "path", "left_semi")
    return unpack(chosen).where("line IS NOT NULL").select("day", "line")
