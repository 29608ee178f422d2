"""Evapotranspiration and crop water demand.

Days of region readings get the month's extraterrestrial radiation (Ra) from the
latitude lookup, a Hargreaves-Samani ET0, a monthly mean and six crop-stage demands.
The lookup is a fixed-size dimension (one row per whole degree, twelve months), so it is
unpivoted once; the only large shuffle is hour -> day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroclima.config import CROP_STAGES, GDD_BASE_C, MONTH_COLUMNS, Et0Formula
from agroclima.functions.numbers import null_double, is_present


def radiation_long(lookup: DataFrame, months: Sequence[str] = MONTH_COLUMNS) -> DataFrame:
    """Unpivot the lookup to (latitude, mo, Ra); NULL cells stay as rows with NULL Ra."""
    names = F.array(*[F.lit(m) for m in months])
    return lookup.unpivot(
        ids=["latitude"], values=list(months), variableColumnName="_month", valueColumnName="Ra"
    ).select(
        "latitude",
        F.array_position(names, F.col("_month")).cast("int").alias("mo"),
        F.col("Ra").cast("double").alias("Ra"),
    )


def whole_degree(latitude: str | Column = "latitude") -> Column:
    """Truncate toward zero to a whole degree: 24.9 -> 24."""
    c = F.col(latitude) if isinstance(latitude, str) else latitude
    return c.try_cast("int")


def attach_radiation(daily: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``latitude`` as an int degree and ``Ra`` from the lookup.

    ``Ra`` is the cell of the day's month at the row whose latitude equals the whole
    degree, NULL without such a row or for a NULL cell, and 0 for a month outside 1-12.
    The lookup must hold one row per latitude, otherwise days would multiply.
    """
    ra = radiation_long(lookup).select(
        F.col("latitude").alias("_ra_lat"), F.col("mo").alias("_ra_mo"), F.col("Ra").alias("_ra")
    )
    days = daily.withColumn("latitude", whole_degree("latitude"))
    joined = days.join(
        ra,
        (days["latitude"].cast("double") == ra["_ra_lat"]) & (days["mo"] == ra["_ra_mo"]),
        "left",
    )
    return joined.withColumn(
        "Ra", F.when(F.col("mo").between(1, 12), F.col("_ra")).otherwise(F.lit(0.0))
    ).drop("_ra_lat", "_ra_mo", "_ra")


def et0_expression(formula: Et0Formula = Et0Formula()) -> Column:
    """coefficient * (med_temp + offset) * sqrt(tmax - tmin) * Ra, in that order."""
    return (
        F.lit(formula.coefficient)
        * (F.col("med_temp") + F.lit(formula.offset))
        * F.sqrt(F.col("tmax") - F.col("tmin"))
        * F.col("Ra")
    )


def et0_inputs_valid() -> Column:
    """All four inputs present (not NULL, not NaN) and tmax not below tmin."""
    return (
        is_present("med_temp")
        & is_present("tmax")
        & is_present("tmin")
        & is_present("Ra")
        & (F.col("tmax") >= F.col("tmin"))
    )


def daily_et0(days_with_ra: DataFrame, missing_value: float | None = 0.0,
              formula: Et0Formula = Et0Formula()) -> DataFrame:
    """Add ``ET0``; a day with a missing input or tmax < tmin gets ``missing_value``.

    With the default 0 such days pull the monthly mean down; with ``None`` they are
    left out of it.
    """
    fill = null_double() if missing_value is None else F.lit(float(missing_value))
    et0 = et0_expression(formula)
    return days_with_ra.withColumn(
        "ET0", F.when(et0_inputs_valid() & ~F.isnan(et0), et0).otherwise(fill)
    )


def monthly_et0(days: DataFrame) -> DataFrame:
    """``ET0_MES``: the mean daily ET0 over each (city, yr, mo)'s observed days."""
    return days.groupBy("city", "yr", "mo").agg(F.avg("ET0").alias("ET0_MES"))


def crop_demand(monthly: DataFrame, stages: Sequence[tuple[str, float]] = CROP_STAGES) -> DataFrame:
    """One column per crop stage: ``ET0_MES`` times the stage's coefficient."""
    return monthly.withColumns({name: F.col("ET0_MES") * F.lit(k) for name, k in stages})


def water_balance(days: DataFrame) -> DataFrame:
    """Per (city, yr, mo): days, rain total, ET0 total and their difference.

    ``days`` carries each day's ``prcp_dia`` and ``ET0``. Rain sums skip days without a
    rain value and are NULL when none has one.
    """
    return days.groupBy("city", "yr", "mo").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("prcp_dia").alias("rain_mm"),
        F.sum("ET0").alias("et0_mm"),
    ).withColumn("balance_mm", F.col("rain_mm") - F.col("et0_mm"))


def stage_deficit(days: DataFrame, stages: Sequence[tuple[str, float]] = CROP_STAGES) -> DataFrame:
    """Per (city, yr, mo): days, rain total, and rain minus each crop stage's demand.

    A stage demands its coefficient times the month's ET0, summed over the days in ``days``.
    Negative values are irrigation needs. All are NULL in a month without any rain value.
    """
    monthly = days.groupBy("city", "yr", "mo").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("prcp_dia").alias("rain_mm"),
        F.avg("ET0").alias("_daily"),
    )
    return monthly.withColumns(
        {name: F.col("rain_mm") - F.col("days") * F.col("_daily") * F.lit(k) for name, k in stages}
    ).drop("_daily")


def soil_storage(days: DataFrame, capacity: float = 100.0) -> DataFrame:
    """Water stored in the soil day by day, full before a city's first day.

    ``days`` has one row per (city, yr, mo, da) with ``rain_mm`` and ``et0_mm``. Adds
    ``storage_mm`` (the day before's plus rain minus ET0, kept between 0 and ``capacity``),
    ``surplus_mm`` and ``deficit_mm`` (what is above and below). Days without a row change
    nothing.

    A day adds water and limits the sum. Days on end do the same as one such step: they add
    their total and have narrower limits. So each city-year is folded to one step, the steps
    give the storage at the start of every year, and years are followed side by side.
    """

    def limited(water: Column, low: Column, high: Column) -> Column:
        return F.least(F.greatest(water, low), high)

    def fold(step: Column, day: Column) -> Column:
        net = day["rain_mm"] - day["et0_mm"]
        return F.struct(
            (step["added"] + net).alias("added"),
            limited(step["low"] + net, empty, full).alias("low"),
            limited(step["high"] + net, empty, full).alias("high"),
        )

    def follow(sofar: Column, day: Column) -> Column:
        water = sofar["storage"] + day["rain_mm"] - day["et0_mm"]
        stored = limited(water, empty, full)
        row = F.struct(
            day["mo"].alias("mo"),
            day["da"].alias("da"),
            day["rain_mm"].alias("rain_mm"),
            day["et0_mm"].alias("et0_mm"),
            stored.alias("storage_mm"),
            F.greatest(water - full, empty).alias("surplus_mm"),
            F.greatest(-water, empty).alias("deficit_mm"),
        )
        return F.struct(stored.alias("storage"), F.array_append(sofar["days"], row).alias("days"))

    empty, full = F.lit(0.0), F.lit(float(capacity))
    untouched = F.struct(
        F.lit(0.0).alias("added"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")
    )
    none_yet = F.array().cast(
        "array<struct<mo: int, da: int, rain_mm: double, et0_mm: double, storage_mm: double, surplus_mm: double, "
        "deficit_mm: double>>"
    )
    years = (
        days.groupBy("city", "yr")
        .agg(F.sort_array(F.collect_list(F.struct("mo", "da", "rain_mm", "et0_mm"))).alias("_days"))
        .withColumn("_step", F.aggregate("_days", untouched, fold))
    )
    earlier = Window.partitionBy("city").orderBy("yr").rowsBetween(Window.unboundedPreceding, -1)
    start = F.aggregate(
        F.collect_list("_step").over(earlier),
        full,
        lambda stored, step: limited(stored + step["added"], step["low"], step["high"]),
    )
    followed = F.aggregate("_days", F.struct(F.col("_start").alias("storage"), none_yet.alias("days")), follow)
    return years.withColumn("_start", start).select("city", "yr", F.inline(followed["days"]))


def crop_cycle_plan(balance: DataFrame, stages: Sequence[tuple[str, float]] = CROP_STAGES) -> DataFrame:
    """Demand, rain and irrigation over a whole crop cycle, for each month as planting month.

    ``balance`` has one row per (city, yr, mo) with ``rain_mm`` and ``et0_mm``. A stage such as
    ``1_6`` covers those calendar months from planting on, and demands its coefficient times
    ET0. Months without a row or without rain data don't count and shift nothing. Returns
    ``months`` (how many count) and, over these, ``demand_mm``, ``rain_mm`` and
    ``irrigation_mm``: each month's demand beyond its rain. All are NULL when none counts.

    Each stage is a sum over a range of month numbers. A city's window holds one row per
    month of record, however many readings it has.
    """
    spans = [(int(first) - 1, int(last) - 1, k) for (first, last), k in ((name.split("_"), k) for name, k in stages)]
    cycle = Window.partitionBy("city").orderBy("_month")
    counted = F.col("rain_mm").isNotNull()
    months = balance.filter(F.col("mo").between(1, 12)).withColumn("_month", F.col("yr") * 12 + F.col("mo"))

    def over_stages(monthly: Callable[[float], Column]) -> Column:
        sums = [F.sum(F.when(counted, monthly(k))).over(cycle.rangeBetween(a, b)) for a, b, k in spans]
        return reduce(add, [F.coalesce(s, F.lit(0.0)) for s in sums])

    whole = cycle.rangeBetween(min(a for a, _, _ in spans), max(b for _, b, _ in spans))
    planned = months.select(
        "city",
        "yr",
        "mo",
        F.count("rain_mm").over(whole).cast("int").alias("months"),
        over_stages(lambda k: F.col("et0_mm") * k).alias("demand_mm"),
        F.sum("rain_mm").over(whole).alias("rain_mm"),
        over_stages(lambda k: F.greatest(F.col("et0_mm") * k - F.col("rain_mm"), F.lit(0.0))).alias("irrigation_mm"),
    )
    return planned.withColumns({c: F.when(F.col("months") > 0, F.col(c)) for c in ("demand_mm", "irrigation_mm")})


def et0_climatology(monthly: DataFrame) -> DataFrame:
    """Per (city, calendar month) across years: count, mean, least and greatest ET0_MES."""
    return monthly.groupBy("city", "mo").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("ET0_MES").alias("et0_mean"),
        F.min("ET0_MES").alias("et0_min"),
        F.max("ET0_MES").alias("et0_max"),
    )


def growing_degree_days(daily: DataFrame, base: float = GDD_BASE_C) -> DataFrame:
    """Per (city, yr, mo): observed days and the sum of daily growing degree-days.

    A day adds ``max((tmax + tmin) / 2 - base, 0)`` from its highest and lowest
    temperature; a day lacking either (NULL or NaN) adds nothing and does not count in
    ``gdd_days``. ``gdd`` is NULL when no day of the month has both.
    """
    ok = is_present("tmax") & is_present("tmin")
    mean = (F.col("tmax") + F.col("tmin")) / F.lit(2.0)
    day_gdd = F.when(ok, F.greatest(mean - F.lit(float(base)), F.lit(0.0)))
    return daily.groupBy("city", "yr", "mo").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(day_gdd).alias("gdd_days"),
        F.sum(day_gdd).alias("gdd"),
    )
