"""Raw news-event lines: parse, match keywords and reduce to daily signals.

A raw line is tab-separated with no header or quoting; field 0 is the event
id and field 1 the event date as ``yyyyMMdd``. Lines are dirty (cut short,
bad dates, carriage returns, repeats), so parsing never raises: a field that
cannot be read is null.

Daily signals are partial-then-final hash aggregates keyed by date. The
map-side partial aggregate collapses every task's rows to one row per date
before the shuffle, so a day holding a large share of all lines (or a hot
archive file) costs no more shuffle than any other day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikelens.functions import event_id, extract_field, is_decimal_text, parse_yyyymmdd

KEYWORD = "KOR"
TONE_FIELD = 18
IMPACT_FIELD = 14
# Keywords per generated matching expression; longer lists are split into pieces.
MAX_INLINE_KEYWORDS = 200


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Add ``event_id`` (field 0) and ``event_date`` (field 1, strict yyyyMMdd) to every line."""
    return lines.select(
        "file_name",
        "archive_day",
        event_id("value").alias("event_id"),
        parse_yyyymmdd(extract_field("value", 1)).alias("event_date"),
        "value",
    )


def matches(value: Column | str, keyword: str) -> Column:
    """Case-sensitive substring match anywhere in the line."""
    v = F.col(value) if isinstance(value, str) else value
    return v.contains(keyword)


def filter_keyword(lines: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Lines whose raw text contains ``keyword``, repeats kept."""
    return lines.where(matches("value", keyword))


def daily_volume(lines: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Matching lines per event date (``date``, ``volume``); unparseable dates share one null row.

    The raw date field is grouped before it is parsed, so the date parser
    runs once per distinct field value rather than once per line.
    """
    raw = filter_keyword(lines, keyword).select(extract_field("value", 1).alias("raw_date"))
    per_text = raw.groupBy("raw_date").agg(F.count("*").alias("volume"))
    return (
        per_text.select(parse_yyyymmdd("raw_date").alias("date"), "volume")
        .groupBy("date")
        .agg(F.sum("volume").cast("bigint").alias("volume"))
    )


def distinct_event_volume(lines: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Per event date: distinct event ids and matching lines, null dates left out."""
    parsed = parse_event_lines(filter_keyword(lines, keyword)).where(
        F.col("event_date").isNotNull()
    )
    # Pre-aggregate to one row per (date, event id) so the distinct count
    # never shuffles repeated lines.
    per_event = parsed.groupBy("event_date", "event_id").agg(F.count("*").alias("n"))
    return per_event.groupBy(F.col("event_date").alias("date")).agg(
        F.count("*").alias("events"), F.sum("n").cast("bigint").alias("lines")
    )


def approx_distinct_events(
    lines: DataFrame, keyword: str = KEYWORD, lg_config_k: int = 12
) -> DataFrame:
    """Estimated distinct event ids per event date from a mergeable HLL sketch.

    The DataSketches HLL sketch (relative standard error about
    1.04 / sqrt(2**lg_config_k), 1.6 % at the default) keeps small
    cardinalities as an exact list of hashed coupons and switches to the
    fixed-size HLL array only when it grows, so small days are counted
    exactly and large days cost a few kilobytes. Sketches merge, so the
    per-date states of several archive parts can be unioned instead of
    recounted.
    """
    parsed = parse_event_lines(filter_keyword(lines, keyword)).where(
        F.col("event_date").isNotNull()
    )
    sketches = parsed.groupBy(F.col("event_date").alias("date")).agg(
        F.hll_sketch_agg("event_id", lg_config_k).alias("sketch")
    )
    return sketches.select("date", F.hll_sketch_estimate("sketch").alias("approx_events"))


def number_field(index: int) -> Column:
    """Tab field ``index`` read as a decimal number, null when absent or not a number."""
    field = F.trim(extract_field("value", index))
    # A cast alone would read texts such as 5d as numbers.
    return F.when(is_decimal_text(field), field.try_cast("double"))


def daily_event_scores(
    lines: DataFrame,
    keyword: str = KEYWORD,
    tone_field: int = TONE_FIELD,
    impact_field: int = IMPACT_FIELD,
) -> DataFrame:
    """Per event date: matching lines, mean tone and mean impact of the readable fields."""
    parsed = parse_event_lines(filter_keyword(lines, keyword)).where(
        F.col("event_date").isNotNull()
    )
    return _scores(parsed, [], tone_field, impact_field)


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def _scores(parsed: DataFrame, keys: Sequence[str], tone_field: int, impact_field: int) -> DataFrame:
    scored = parsed.select(
        *keys,
        "event_date",
        _finite(number_field(tone_field)).alias("tone"),
        _finite(number_field(impact_field)).alias("impact"),
    )
    return scored.groupBy(*keys, F.col("event_date").alias("date")).agg(
        F.count("*").alias("lines"),
        F.avg("tone").alias("avg_tone"),
        F.avg("impact").alias("avg_impact"),
    )


def target_keywords(catalog: DataFrame) -> DataFrame:
    """Distinct non-null keywords of target series, compared exactly."""
    return (
        catalog.where((F.col("role") == "target") & F.col("keyword").isNotNull())
        .select("keyword")
        .distinct()
    )


def keyword_list(catalog: DataFrame) -> list[str]:
    """The target keywords as a sorted list.

    The list is a dimension of the catalog (one entry per target keyword),
    read once on the driver to build the matching expression.
    """
    return sorted(r.keyword for r in target_keywords(catalog).collect())


def matched_keywords(value: Column, keywords: Sequence[str]) -> Column:
    """Array of the keywords that ``value`` contains, in list order, each at most once.

    Built from plain ``CASE WHEN contains`` expressions (compiled by
    whole-stage codegen, unlike lambda functions), then compacted.
    """
    return F.array_compact(
        F.array(*[F.when(value.contains(k), F.lit(k)) for k in keywords])
    )


def tag_keywords(
    lines: DataFrame, keywords: Sequence[str], chunk: int = MAX_INLINE_KEYWORDS
) -> DataFrame:
    """One row per (line, keyword it contains); a line with several keywords repeats.

    Matching runs in the scan's codegen stage: no join and no shuffle. Very
    long keyword lists are matched in chunks of ``chunk`` keywords whose
    results are concatenated, still in a single pass over the lines.
    """
    if not keywords:
        return lines.select("*", F.lit(None).cast("string").alias("keyword")).where(F.lit(False))
    value = F.col("value")
    pieces = [
        matched_keywords(value, keywords[start : start + chunk])
        for start in range(0, len(keywords), chunk)
    ]
    hits = pieces[0] if len(pieces) == 1 else F.concat(*pieces)
    return lines.select("*", F.explode(hits).alias("keyword"))


def daily_volume_by_keyword(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per (keyword, event date): lines containing the keyword; null dates share a row per keyword."""
    tagged = tag_keywords(lines.select("value"), keywords).select(
        "keyword", extract_field("value", 1).alias("raw_date")
    )
    per_text = tagged.groupBy("keyword", "raw_date").agg(F.count("*").alias("volume"))
    return (
        per_text.select("keyword", parse_yyyymmdd("raw_date").alias("date"), "volume")
        .groupBy("keyword", "date")
        .agg(F.sum("volume").cast("bigint").alias("volume"))
    )


def daily_event_scores_by_keyword(
    lines: DataFrame,
    keywords: Sequence[str],
    tone_field: int = TONE_FIELD,
    impact_field: int = IMPACT_FIELD,
) -> DataFrame:
    """Per (keyword, event date): lines, mean tone and mean impact."""
    tagged = tag_keywords(lines, keywords)
    parsed = tagged.select(
        "keyword",
        parse_yyyymmdd(extract_field("value", 1)).alias("event_date"),
        "value",
    ).where(F.col("event_date").isNotNull())
    return _scores(parsed, ["keyword"], tone_field, impact_field)


ACTOR_COUNTRY_FIELDS = (7, 10)


def country_volume(lines: DataFrame, fields: Sequence[int] = ACTOR_COUNTRY_FIELDS) -> DataFrame:
    """Per (country code, event date): lines naming the country as either actor.

    A line counts once per distinct non-empty code among ``fields``; lines
    without a readable event date are left out. This is the daily news
    volume of every country at once, from which new target keywords can be
    chosen.
    """
    codes = F.array_distinct(
        F.array_compact(
            F.array(*[F.nullif(extract_field("value", i), F.lit("")) for i in fields])
        )
    )
    tagged = lines.select(
        parse_yyyymmdd(extract_field("value", 1)).alias("date"), F.explode(codes).alias("country")
    ).where(F.col("date").isNotNull())
    return tagged.groupBy("country", "date").agg(F.count("*").alias("volume"))


def event_line_quality(lines: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Per archive day: lines, short, badly dated, late, early, repeated and keyword lines.

    Repeats are counted as rows beyond the first among identical
    (file_name, value); the grouping by the full line is the one full
    shuffle here, pre-combined on the map side.
    """
    parsed = parse_event_lines(lines)
    short = ~F.col("value").contains("\t")
    per_line = parsed.groupBy("archive_day", "file_name", "value").agg(
        F.count("*").alias("n"),
        F.first("event_date").alias("event_date"),
    )
    flags = per_line.select(
        "archive_day",
        "n",
        short.alias("short"),
        (~short & F.col("event_date").isNull()).alias("bad"),
        (F.col("event_date") < F.col("archive_day")).alias("late"),
        (F.col("event_date") > F.col("archive_day")).alias("future"),
        matches("value", keyword).alias("kw"),
    )
    return flags.groupBy("archive_day").agg(
        F.sum("n").cast("bigint").alias("lines"),
        _rows_where("short").alias("short_lines"),
        _rows_where("bad").alias("bad_dates"),
        _rows_where("late").alias("late_lines"),
        _rows_where("future").alias("future_lines"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated_lines"),
        _rows_where("kw").alias("keyword_lines"),
    )


def _rows_where(flag: str) -> Column:
    """Sum of the row counts ``n`` of the groups where ``flag`` holds."""
    return F.coalesce(F.sum(F.when(F.col(flag), F.col("n"))), F.lit(0)).cast("bigint")


def late_event_lines(lines: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Lines per reporting delay (archive day minus event date), and keyword lines."""
    parsed = parse_event_lines(lines).where(F.col("event_date").isNotNull())
    return parsed.groupBy(
        F.date_diff("archive_day", "event_date").cast("int").alias("delay_days")
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(matches("value", keyword)).alias("keyword_lines"),
    )


def duplicate_event_lines(lines: DataFrame) -> DataFrame:
    """Raw lines occurring in more than one row: rows, files, first and last archive day."""
    per_file = lines.groupBy("value", "file_name").agg(
        F.count("*").alias("n"),
        F.min("archive_day").alias("first_day"),
        F.max("archive_day").alias("last_day"),
    )
    return (
        per_file.groupBy("value")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count("*").alias("n_files"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .where(F.col("n_rows") > 1)
    )


def iso_day_of_week(day: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(day) + 1).cast("int")


def weekend_event_loss(volume: DataFrame, panel_dates: DataFrame) -> DataFrame:
    """Dated volume whose event date is not a panel date, with its day of week (1 = Monday)."""
    lost = volume.where(F.col("date").isNotNull()).join(
        panel_dates.select("date"), "date", "left_anti"
    )
    return lost.select("date", "volume", iso_day_of_week("date").alias("day_of_week"))
