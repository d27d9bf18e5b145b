"""Jobs over daily event files and archives: classify, plan against, land and refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikelens.operators import events as ev
from spikelens.operators import spikes as sp
from spikelens.plans.spikes import main_spikes, planned_days
from spikelens.sources import archives as ar
from spikelens.sources import event_files, tables
from spikelens.sources.event_store import EventStore
from spikelens.sources.stores import write_parquet
from spikelens.workspace import Workspace, materialise


def scan_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable or not, with the reason, and the line count of usable archives."""
    return ar.scan_archives(tables.event_archives(spark, tables_dir))


def land_archives(store: EventStore, archives: DataFrame, reports_path: str, days: DataFrame | None = None) -> None:
    """Land the archives (only those of ``days`` when given) that the store hasn't seen yet.

    Archives are chosen by name and time; only the chosen ones are unpacked, each once. Days whose
    archives are all unusable are reported under ``<reports_path>/unlandable_days``.
    """
    if days is None:
        archives = archives.where(ar.archive_day().isNotNull())
    else:
        archives = ar.archives_of_days(archives, days)
    new = store.new_files(archives.select("path", "modification_time"))
    if not new.isEmpty():
        chosen = archives.join(new, ["path", "modification_time"], "left_semi")
        # All archives of a day go to one task, so that its folder gets one file however many there are.
        store.land(ar.unpack(chosen.repartition(ar.archive_day())))
    status = day_status(store.manifest(), days)
    write_parquet(status.where("status = 'unusable'").select("day"), f"{reports_path}/unlandable_days")


def day_status(files: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """(day, status, path): ``found`` with the archive to take, ``unusable`` or ``missing``.

    ``files`` has ``path, day, landed_at, reason``. One row per day of ``plan``, or of ``files``.
    """
    usable = F.col("reason") == "ok"
    per_day = files.where("day IS NOT NULL").groupBy("day").agg(
        F.max(F.when(usable, F.struct("landed_at", "path"))).alias("best")
    )
    if plan is not None:
        per_day = plan.select("day", F.lit(True).alias("planned")).join(
            per_day.withColumn("any", F.lit(True)), "day", "left"
        )
    else:
        per_day = per_day.withColumn("any", F.lit(True))
    status = F.when(F.col("best").isNotNull(), "found").when(F.col("any"), "unusable").otherwise("missing")
    return per_day.select("day", status.alias("status"), "best.path")


def archive_store(spark: SparkSession, tables_dir: str, ws: Workspace) -> EventStore:
    """The event lines of a workspace: the input lines overlaid by landed archives."""
    return EventStore(spark, tables.event_lines(spark, tables_dir), ws.event_store)


def land_event_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack every day's winning archive into the event store; return the landed lines."""
    ws = Workspace.for_inputs(spark, tables_dir)
    store = archive_store(spark, tables_dir, ws)
    land_archives(store, tables.event_archives(spark, tables_dir), ws.reports)
    return store.landed_lines()


def select_event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each planned day: found (with the archive to take), unusable or missing."""
    plan = materialise(planned_days(spark, tables_dir).select("day"))
    archives = ar.archives_of_days(tables.event_archives(spark, tables_dir), plan)
    return day_status(ar.unpack(archives, with_lines=False), plan)


def refresh_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day that has a usable archive; return the refreshed store's lines.

    Only the landed days change; every other day keeps its stored lines untouched.
    """
    ws = Workspace.for_inputs(spark, tables_dir)
    store = archive_store(spark, tables_dir, ws)
    land_archives(store, tables.event_archives(spark, tables_dir), ws.reports)
    return store.lines()


def missing_archive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days in the stored span with neither stored lines nor a usable archive."""
    lines = tables.event_lines(spark, tables_dir)
    stored_days = lines.select(F.col("archive_day").alias("day")).distinct()
    lo = lines.select(F.min("archive_day")).scalar()
    hi = lines.select(F.max("archive_day")).scalar()
    calendar = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    usable = scan_archives(spark, tables_dir).where("usable").select("day")
    missing = calendar.join(stored_days, "day", "left_anti").join(usable, "day", "left_anti")
    return missing.select("day", ev.iso_day_of_week("day").alias("day_of_week"))


def ingest_event_files(spark: SparkSession, folder: str, store: EventStore) -> DataFrame:
    """Load the daily event files of ``folder`` into ``store`` and return all its lines.

    A file that came again, known by its time, replaces its day, also when it is empty now. All other
    days stay as they are. Files whose names hold no day are left out.
    """
    new = materialise(store.new_files(event_files.event_files(spark, folder), "landed_at").where("day IS NOT NULL"))
    if not new.isEmpty():
        # The list of files is broadcast, so that lines are stored by the tasks that read them.
        lines = event_files.event_file_lines(spark, folder).join(
            F.broadcast(new), ["path", "day", "landed_at"], "left_semi"
        )
        store.land(lines, new)
    return store.lines()


def window_store(spark: SparkSession, tables_dir: str) -> EventStore:
    """The input lines overlaid by the archives downloaded around large rises."""
    ws = Workspace.for_inputs(spark, tables_dir)
    return EventStore(spark, tables.event_lines(spark, tables_dir), ws.path("window_event_store"))


def landed_day_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which file supplies every day's lines after all window archives have landed, and what it replaced."""
    ws = Workspace.for_inputs(spark, tables_dir)
    store = window_store(spark, tables_dir)
    land_archives(store, tables.window_archives(spark, tables_dir), ws.path("reports", "window_archives"))
    base = store.base.groupBy(F.col("archive_day").alias("day")).agg(F.count("*").alias("stored"))
    files = store.manifest().groupBy("day").agg(F.count("*").alias("archives"))
    days = base.join(files, "day", "full").join(store.sources(), "day", "left")
    landed, stored = F.col("path").isNotNull(), F.coalesce("stored", F.lit(0))
    return days.select(
        "day",
        F.when(landed, "archive").when(F.col("stored") > 0, "stored").otherwise("none").alias("source"),
        "path",
        "landed_at",
        F.coalesce("archives", F.lit(0)).alias("archives"),
        F.when(landed, F.col("n_lines")).otherwise(stored).alias("n_lines"),
        F.when(landed, stored).otherwise(0).cast("long").alias("replaced_lines"),
    )


def spike_window_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News volume and tone on each of the days before the largest rises, from archives of those days alone.

    Days that could not be landed are reported under ``reports/window_news/unlanded_days``.
    """
    ws = Workspace.for_inputs(spark, tables_dir)
    spikes = materialise(main_spikes(spark, tables_dir))
    plan = sp.plan_days(spikes).select("day")
    store = window_store(spark, tables_dir)
    reports = ws.path("reports", "window_news")
    land_archives(store, tables.window_archives(spark, tables_dir), reports, plan)
    status = materialise(day_status(store.manifest(), plan))
    write_parquet(status.where("status != 'found'"), f"{reports}/unlanded_days")

    planned = store.landed_lines().join(F.broadcast(plan), "day", "left_semi")
    news = ev.daily_event_scores(
        planned.select(F.lit(None).cast("string").alias("file_name"), F.col("day").alias("archive_day"), F.col("line").alias("value"))
    )
    window = sp.spike_window(spikes).join(status, "day", "left")
    return window.join(news.withColumnRenamed("date", "day"), "day", "left").select(
        "rank", "offset", "day", "status", F.coalesce("lines", F.lit(0)).alias("volume"), "avg_tone"
    )
