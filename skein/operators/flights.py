"""Ranked summaries of on-time flight records.

All of them are a filter (pushed into the Parquet scan), a grouped count with map-side
partial aggregation, and a top-k that never sorts the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.ranking import grouped_count, top_k


def _ranked(df: DataFrame, keys: list[str], name: str, k: int, rank: str | None) -> DataFrame:
    counted = grouped_count(df, keys, name)
    order: list[Column] = [F.col(name).desc(), *[F.col(c).asc() for c in keys]]
    return top_k(counted, order, k, rank)


def since(flights: DataFrame, year: int) -> DataFrame:
    return flights.where(F.col("year") >= F.lit(year))


def top_departure_airports(flights: DataFrame, since_year: int = 2000, k: int = 10, rank: str | None = None) -> DataFrame:
    """Origins with the most flights in or after ``since_year``."""
    return _ranked(since(flights, since_year), ["origin"], "total_departures", k, rank)


def top_delay_airports(
    flights: DataFrame, since_year: int = 2000, min_delay: int = 15, k: int = 10, rank: str | None = None
) -> DataFrame:
    """Origins with the most departures delayed ``min_delay`` minutes or more (inclusive)."""
    kept = since(flights, since_year).where(F.col("dep_delay") >= F.lit(min_delay))
    return _ranked(kept, ["origin"], "cnt", k, rank)


def top_long_delay_airports(
    flights: DataFrame, since_year: int = 2000, over_delay: int = 60, k: int = 10, rank: str | None = None
) -> DataFrame:
    """Origins with the most departures delayed strictly more than ``over_delay`` minutes."""
    kept = since(flights, since_year).where(F.col("dep_delay") > F.lit(over_delay))
    return _ranked(kept, ["origin"], "total_delays", k, rank)


def top_cancellation_airports(flights: DataFrame, since_year: int = 2000, k: int = 10, rank: str | None = None) -> DataFrame:
    """Origins with the most cancelled flights."""
    kept = since(flights, since_year).where(F.col("cancelled") == F.lit(1))
    return _ranked(kept, ["origin"], "total_cancellations", k, rank)


def cancellations_by_quarter(flights: DataFrame, k: int = 10, rank: str | None = None) -> DataFrame:
    """Quarters ranked by cancelled flights, over all years."""
    kept = flights.where(F.col("cancelled") == F.lit(1))
    return _ranked(kept, ["quarter"], "total_cancellations", k, rank)


def top_routes(flights: DataFrame, since_year: int = 2000, k: int = 10, rank: str | None = None) -> DataFrame:
    """Busiest directed (origin, dest) routes."""
    return _ranked(since(flights, since_year), ["origin", "dest"], "total_flights", k, rank)


MINUTES_PER_DAY = 24 * 60


def departure_minute() -> Column:
    """Minutes from 1970 to a flight's scheduled departure, taken as UTC. 2400 is midnight at the day's end; NULL
    without a real date and time."""
    day = F.unix_date(F.try_make_timestamp(*map(F.col, ("year", "month", "day_of_month")), F.lit(0), F.lit(0), F.lit(0)).cast("date"))
    time = F.col("crs_dep_time")
    minutes = F.floor(time / 100) * 60 + time % 100
    return F.when(time.between(0, 2400) & (time % 100 < 60), day * MINUTES_PER_DAY + minutes)


def flights_near_cancellations(flights: DataFrame, minutes: int = 60) -> DataFrame:
    """Departures that took place, with the number of ``cancellations`` at their airport at most ``minutes`` before or
    after them, and the distance of the nearest. Departures without one are left out; repeated rows count.

    Cancellations are counted for each minute, and each count is put into the time slot of ``minutes`` that it falls in
    and the two beside it. So every departure finds all of its neighbours in its own slot, and a busy airport's
    slots spread over the tasks."""
    timed = flights.withColumn("_at", departure_minute()).where("_at IS NOT NULL")
    departures = timed.where("cancelled = 0")
    slot = F.floor(F.col("_at") / minutes)
    cancelled = timed.where("cancelled = 1").groupBy("origin", F.col("_at").alias("_when")).agg(F.count(F.lit(1)).alias("_n"))
    own = F.floor(F.col("_when") / minutes)
    cancelled = cancelled.withColumn("_slot", F.explode(F.array(own - 1, own, own + 1)))
    apart = F.abs(F.col("_at") - F.col("_when"))
    near = departures.select("origin", "_at").distinct().withColumn("_slot", slot).join(cancelled, ["origin", "_slot"]).where(apart <= minutes)
    near = near.groupBy("origin", "_at").agg(F.sum("_n").alias("cancellations"), F.min(apart).cast("int").alias("nearest_minutes"))
    return departures.join(near, ["origin", "_at"]).select(
        "carrier", "flight_num", "origin", "dest", F.timestamp_seconds(F.col("_at") * 60).alias("departure"), "dep_delay", "cancellations", "nearest_minutes"
    )
