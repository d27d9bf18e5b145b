"""How long news takes to show in a rate: correlation of its moves with earlier news, by kind of event."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikelens.functions import extract_field, parse_yyyymmdd
from spikelens.operators.events import keyword_list, tag_keywords
from spikelens.operators.spikes import changes
from spikelens.operators.windows import ordered
from spikelens.workspace import materialise

CODE_FIELD = 12
MAX_LAG = 5


def target_keywords(catalog: DataFrame) -> DataFrame:
    """``series_id, keywords`` of every target that has one; a series listed more than once has several.

    ``keywords`` is a JSON list, as aggregates and joins by text hold less than those by array.
    """
    targets = catalog.where((F.col("role") == "target") & F.col("keyword").isNotNull())
    return targets.groupBy("series_id").agg(F.to_json(F.sort_array(F.collect_list("keyword"))).alias("keywords"))


def coded_volume(catalog: DataFrame, lines: DataFrame, code_field: int = CODE_FIELD) -> DataFrame:
    """``keywords, code, date, volume`` of lines with the keywords of any target; never 0.

    Targets with the same keywords share their rows, so these don't grow with the number of targets.
    """
    code = extract_field("value", code_field)
    tagged = tag_keywords(lines.select("value"), keyword_list(catalog))
    coded = tagged.select("keyword", code.alias("code"), extract_field("value", 1).alias("raw")).where("code != ''")
    sought = target_keywords(catalog).select("keywords").distinct()
    # One row per keyword of the catalog: broadcast, so that the lines stay where they are.
    terms = F.broadcast(sought.select("keywords", F.explode(F.from_json("keywords", "array<string>")).alias("keyword")))
    # Only one text is read as a given date, so the counts by text are those by date.
    per_day = coded.join(terms, "keyword").groupBy("keywords", "code", "raw").agg(F.count("*").alias("volume"))
    return per_day.select("keywords", "code", parse_yyyymmdd("raw").alias("date"), "volume").where("date IS NOT NULL")


def reaction_times(panels: DataFrame, keywords: DataFrame, volumes: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """``series_id, code, lag, n, corr``: moves against the volume ``lag`` panel rows earlier.

    ``panels`` has ``series_id, date, target``, ``keywords`` has ``series_id, keywords``; ``volumes`` is
    sparse, and days it lacks count as 0. They add nothing to the sums that a correlation is made of, so
    only days with news are joined, whatever the number of codes. ``corr`` is null where a side is constant
    or fewer than two pairs exist.
    """
    moves = changes(panels, "target", ["series_id"]).select(
        "series_id", "date", F.when(~F.isnan("change"), F.abs("change")).alias("move")
    )
    lags = range(max_lag + 1)
    later = [F.lead("move", lag).over(ordered(["series_id"])).alias(f"move_{lag}") for lag in lags]
    rows = materialise(moves.select("series_id", "date", *later))

    def by_lag(df: DataFrame, keys: list[str], sums: Callable[[Column], dict[str, Column]]) -> DataFrame:
        """``sums`` of every lag's moves, as one row for each of the ``keys`` and lag."""
        named = {lag: sums(F.col(f"move_{lag}")) for lag in lags}
        wide = df.groupBy(*keys).agg(*[c.alias(f"{name}_{lag}") for lag in lags for name, c in named[lag].items()])
        each = [F.struct(F.lit(lag).alias("lag"), *[F.col(f"{name}_{lag}").alias(name) for name in named[lag]]) for lag in lags]
        return wide.select(*keys, F.inline(F.array(*each)))

    sides = by_lag(rows, ["series_id"], lambda move: {
        "n": F.count(move),
        "mean": F.avg(move),
        "x": F.sum(move),
        "xx": F.sum(move * move),
        "even": F.min(move) == F.max(move),
    })
    volume = F.col("volume").cast("double")
    news = rows.join(keywords, "series_id").join(volumes, ["keywords", "date"])
    sums = by_lag(news, ["series_id", "code"], lambda move: {
        "days": F.count(move),
        "least": F.min(F.when(move.isNotNull(), F.col("volume"))),
        "most": F.max(F.when(move.isNotNull(), F.col("volume"))),
        "y": F.sum(F.when(move.isNotNull(), volume)),
        "yy": F.sum(F.when(move.isNotNull(), volume * volume)),
        "xy": F.sum(move * volume),
    })
    constant = F.col("even") | (F.col("days") == 0) | (
        (F.col("days") == F.col("n")) & (F.col("least") == F.col("most"))
    )
    spread = (F.col("xx") - F.col("x") * F.col("mean")) * (F.col("yy") - F.col("y") * F.col("y") / F.col("n"))
    corr = (F.col("xy") - F.col("mean") * F.col("y")) / F.sqrt(spread)
    return sums.join(sides, ["series_id", "lag"]).select(
        "series_id", "code", "lag", "n", F.when((F.col("n") >= 2) & ~constant, corr).alias("corr")
    )
