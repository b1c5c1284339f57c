"""Bed occupancy and discharge outcomes for inpatient wards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    percentile,
    posexplode,
    sequence,
    trunc,
    when,
)

from chartspark.functions.clinical import is_inpatient_stay
from chartspark.sources.hospital import Hospital, Source

_WARD_COLUMN = "service_unit_name"


def daily_inpatient_census(
    spark: SparkSession,
    source: Source,
    first_day: str = "2024-10-01",
    last_day: str = "2026-09-30",
) -> DataFrame:
    """Return admissions, discharges and midnight bed occupancy per ward and day.

    Occupancy is the cumulative sum of admissions minus discharges, so each stay expands to two rows
    regardless of its length. Stays with no discharge date continue to count as occupied; stays
    discharged before their admission date are excluded.
    """
    start_date = date.fromisoformat(first_day)
    end_date = date.fromisoformat(last_day)
    if start_date > end_date:
        raise ValueError(
            f"the census cannot start on {start_date} and end on {end_date}"
        )
    admitted = col("visit_date")
    discharged = col("discharge_date")
    stays = _load_stays(spark, source).where(
        admitted.isNotNull() & (discharged.isNull() | (discharged >= admitted))
    )
    daily_counts = (
        stays.select(
            _WARD_COLUMN,
            posexplode(array(admitted, discharged)).alias("is_exit", "census_date"),
        )
        .where(isnotnull("census_date"))
        .groupBy(_WARD_COLUMN, "census_date")
        .agg(
            F.sum(1 - col("is_exit")).alias("admissions"),
            F.sum("is_exit").alias("discharges"),
        )
    )
    census_date = explode(sequence(lit(start_date), lit(end_date))).alias("census_date")
    date_spine = (
        daily_counts.select(_WARD_COLUMN).distinct().select(_WARD_COLUMN, census_date)
    )
    net_admissions = F.sum(col("admissions") - col("discharges"))
    return (
        daily_counts.join(date_spine, [_WARD_COLUMN, "census_date"], "full")
        .fillna(0, ["admissions", "discharges"])
        .withColumn(
            "occupied_beds",
            net_admissions.over(
                Window.partitionBy(_WARD_COLUMN).orderBy("census_date")
            ),
        )
        .where(col("census_date").between(start_date, end_date))
    )


def discharge_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Discharges, deaths and length of stay per ward and quarter.

    The median is exact, and is taken from a histogram of the few distinct lengths of stay.
    """
    los_days = when(col("los_in_day") >= 0, col("los_in_day")).alias("days")
    histogram = (
        _load_stays(spark, source)
        .where(isnotnull("discharge_date"))
        .groupBy(
            _WARD_COLUMN,
            trunc("discharge_date", "quarter").alias("quarter_start"),
            los_days,
        )
        .agg(count("*").alias("stays"), count("date_of_death").alias("deaths"))
    )
    valid_los_count = F.sum(when(isnotnull("days"), col("stays")))
    return histogram.groupBy(_WARD_COLUMN, "quarter_start").agg(
        F.sum("stays").alias("discharges"),
        F.sum("deaths").alias("deaths"),
        (F.sum(col("days") * col("stays")) / valid_los_count).alias("mean_los"),
        percentile("days", 0.5, col("stays")).alias("median_los"),
        F.max("days").alias("max_los"),
    )


def _load_stays(spark: SparkSession, source: Source) -> DataFrame:
    hospital = Hospital.at(spark, source)
    return (
        hospital["visits"]
        .where(is_inpatient_stay(hospital.codes))
        .fillna({_WARD_COLUMN: "UNKNOWN"})
    )
