"""Detect structural breaks in yearly time series: persistent level shifts and unit changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numeraire.frames import with_column_once
from numeraire.functions.money import finite_or_null

# The level on each side of a step is estimated from up to five observations; confirming it requires two.
SIDE_LENGTH, CONFIRMING_LENGTH = 5, 2

# Break threshold as a multiple of the median size of the series' other steps: about six standard deviations.
TYPICAL_STEP_MULTIPLIER = 9

# With fewer other steps the baseline is unreliable, so each missing step adds this log-scale threshold penalty.
ENOUGH_STEPS, PER_LACKING_STEP = 4, 0.2


def collect_series_points(
    df: DataFrame, series_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collect each series into one row with a ``points`` array sorted by year.

    Expects at most one point per calendar year. Zeros are dropped because their log level is undefined.
    """
    return (
        df.withColumn("level", finite_or_null(F.log(F.abs(value_col))))
        .where(F.isnotnull("level"))
        .repartition(*series_keys)
        .groupBy(*series_keys)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("year", "level", F.col(value_col).alias("value"))
                )
            ).alias("points")
        )
    )


def detect_level_shifts(
    series: DataFrame, min_rise: Column, min_fall: Column
) -> DataFrame:
    """Find level shifts in the output of :func:`collect_series_points` that persist in the available data.

    Changes are measured on the log of the absolute value, detrended by the median growth of the series'
    other steps. Both the step and the change in median level around it must be several times a typical step,
    and at least a factor of ``min_rise`` or ``min_fall``. A transient spike fails the second check. Every
    step of every series is evaluated; a step with only one observation on either side is not ``confirmed``.

    Returns the series columns, the ``point``, the ``previous`` point, ``confirmed``, and ``shift_factor``,
    the part of the change not explained by the trend.
    """
    pos = F.col("step.place")
    jump = F.col("jump")
    threshold = F.col("threshold")
    level_change = F.col("lasting")
    # Flip the sign for downward jumps so that every shift can be treated as an increase.
    levels = F.transform(
        "points",
        lambda point: F.signum(jump)
        * (point["level"] - F.col("trend") * point["year"]),
    )
    length_before = F.least(pos, F.lit(SIDE_LENGTH))
    before = F.slice(levels, pos + 1 - length_before, length_before)
    after = F.slice(levels, pos + 1, SIDE_LENGTH)
    # For even-length windows, use the median closer to the other side, so a majority of each side must agree.
    # Also bound by the step's endpoints, or a spike next to a break would be reported as a second break.
    old_level = F.greatest(_array_median(before, upper=True), F.get(levels, pos - 1))
    new_level = F.least(_array_median(after, upper=False), F.get(levels, pos))
    shift = F.signum(jump) * F.when(
        F.abs(jump) - level_change < threshold, F.abs(jump)
    ).otherwise(level_change)

    return (
        _find_large_steps(series, min_rise, min_fall)
        .transform(with_column_once, "lasting", new_level - old_level)
        .where(level_change >= threshold)
        .select(
            *series.drop("points").columns,
            F.get("points", pos).alias("point"),
            F.get("points", pos - 1).alias("previous"),
            pos.between(CONFIRMING_LENGTH, F.size("points") - CONFIRMING_LENGTH).alias(
                "confirmed"
            ),
            F.exp(shift).alias("shift_factor"),
        )
    )


def detect_unit_changes(series: DataFrame, unit_col: str) -> DataFrame:
    """Find series that start at or after the end of another series whose key differs only in ``unit_col``.

    Takes the output of :func:`collect_series_points`. Returns the columns of :func:`detect_level_shifts`
    plus ``previous_unit``, the unit of the most recently ended series. Units reported concurrently do not
    count as a change.
    """
    keys = series.drop("points", unit_col).columns
    first = F.get("points", 0)
    last = F.element_at("points", -1)
    has_enough_points = F.size("points") >= CONFIRMING_LENGTH
    # Within a year, end events sort before start events, except for the end of a single-point series.
    start = F.struct(first["year"].alias("year"), F.lit(1).alias("turn"))
    end = F.struct(
        last["year"].alias("year"),
        F.when(has_enough_points, 0).otherwise(2).alias("turn"),
    )
    end_state = F.struct(
        F.col(unit_col).alias("unit"),
        last.alias("point"),
        has_enough_points.alias("is_long"),
    )
    is_start = F.col("event.turn") == 1
    event_window = Window.partitionBy(*keys).orderBy("event", unit_col)
    return (
        series.where(F.isnotnull(unit_col))
        .withColumns({"point": first, "is_long": has_enough_points, "ended": end_state})
        .select(
            *keys,
            unit_col,
            "point",
            "is_long",
            "ended",
            F.explode(F.array(start, end)).alias("event"),
        )
        .withColumn(
            "ended",
            F.last(F.when(~is_start, F.col("ended")), ignorenulls=True).over(
                event_window
            ),
        )
        .where(is_start & F.isnotnull("ended"))
        .select(
            *keys,
            unit_col,
            "point",
            F.col("ended.point").alias("previous"),
            (F.col("is_long") & F.col("ended.is_long")).alias("confirmed"),
            F.exp(F.col("point.level") - F.col("ended.point.level")).alias(
                "shift_factor"
            ),
            F.col("ended.unit").alias("previous_unit"),
        )
    )


def _find_large_steps(
    series: DataFrame, min_rise: Column, min_fall: Column
) -> DataFrame:
    """Return one row per ``step`` whose detrended change (``jump``) reaches its ``threshold``.

    Each step ends at ``points[step.place]``.
    """

    def build_step(point: Column, index: Column) -> Column:
        previous = F.get("points", index)
        year_gap = point["year"] - previous["year"]
        log_change = point["level"] - previous["level"]
        return F.struct(
            (index + 1).alias("place"), year_gap.alias("gap"), log_change.alias("rise")
        )

    def detrend(step: Column) -> Column:
        return step["rise"] - F.col("trend") * step["gap"]

    def min_log_change(step: Column) -> Column:
        return F.log(F.when(step["rise"] > 0, min_rise).otherwise(min_fall))

    candidate = F.col("step")
    slopes = F.transform("others", lambda step: step["rise"] / step["gap"])
    # Use the value closest to zero between the lower and upper median slopes.
    trend = F.greatest(
        _array_median(slopes, upper=False),
        F.least(_array_median(slopes, upper=True), F.lit(0.0)),
    )
    sizes = F.transform(
        "others", lambda step: F.abs(detrend(step)) / F.sqrt(step["gap"])
    )
    penalty = PER_LACKING_STEP * F.greatest(ENOUGH_STEPS - F.size("others"), F.lit(0))
    threshold = F.greatest(
        TYPICAL_STEP_MULTIPLIER
        * _array_median(sizes, upper=False)
        * F.sqrt(candidate["gap"]),
        min_log_change(candidate) + penalty,
    )
    return (
        with_column_once(
            series,
            "steps",
            F.transform(F.slice("points", 2, F.size("points")), build_step),
        )
        .withColumn(
            "step",
            F.explode(
                F.filter(
                    "steps", lambda step: F.abs(step["rise"]) >= min_log_change(step)
                )
            ),
        )
        .transform(with_column_once, "others", F.array_remove("steps", candidate))
        .transform(with_column_once, "trend", trend)
        .transform(with_column_once, "threshold", threshold)
        .withColumn("jump", detrend(candidate))
        .where(F.signum(candidate["rise"]) * F.col("jump") >= F.col("threshold"))
    )


def _array_median(values: Column, upper: bool) -> Column:
    return F.get(F.sort_array(values, asc=upper), (F.size(values) / 2).cast("int"))
