"""Great-circle distance by the spherical law of cosines.

Degrees of arc are turned into statute miles with 60 nautical miles per degree
and 1.1515 statute miles per nautical mile; ``K`` converts to kilometres and
``N`` to nautical miles.  The warehouse's historical rule returns 0 whenever
the two latitudes *or* the two longitudes are equal; ``fixed=True`` returns 0
only for identical points and also clamps the cosine at -1.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MILES_PER_DEGREE = 60 * 1.1515
KM_PER_MILE = 1.609344
NAUTICAL_PER_MILE = 0.8684
KM_PER_DEGREE = MILES_PER_DEGREE * KM_PER_MILE


def _unit_factor(units: str | Column) -> Column:
    u = F.lit(units) if isinstance(units, str) else units
    return (F.when(u == "K", F.lit(KM_PER_MILE))
            .when(u == "N", F.lit(NAUTICAL_PER_MILE))
            .otherwise(F.lit(1.0)))


def distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
             units: str | Column = "M", fixed: bool = False) -> Column:
    """Distance between two points in degrees; any null coordinate gives null."""
    cosine = (F.sin(F.radians(lat1)) * F.sin(F.radians(lat2))
              + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.cos(F.radians(lon1 - lon2)))
    cosine = F.when(cosine > 1, F.lit(1.0)).otherwise(cosine)
    if fixed:
        cosine = F.when(cosine < -1, F.lit(-1.0)).otherwise(cosine)
        zero = (lat1 == lat2) & (lon1 == lon2)
    else:
        zero = (lat1 == lat2) | (lon1 == lon2)
    miles = F.degrees(F.acos(cosine)) * F.lit(MILES_PER_DEGREE)
    value = F.when(zero, F.lit(0.0)).otherwise(miles * _unit_factor(units))
    any_null = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    return F.when(any_null, F.lit(None).cast("double")).otherwise(value)


def km_fixed(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Corrected distance in kilometres, the measure the network analyses use."""
    return distance(lat1, lon1, lat2, lon2, "K", fixed=True)


# SQL body of the same function, with the historical zero rule, so it can be
# called from SQL as calculate_distance(lat1, lon1, lat2, lon2, units).
CALCULATE_DISTANCE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION calculate_distance(
    lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE, units STRING)
RETURNS DOUBLE
RETURN CASE
  WHEN lat1 IS NULL OR lon1 IS NULL OR lat2 IS NULL OR lon2 IS NULL THEN CAST(NULL AS DOUBLE)
  WHEN lat1 = lat2 OR lon1 = lon2 THEN 0.0D
  ELSE degrees(acos(least(1.0D,
         sin(radians(lat1)) * sin(radians(lat2))
         + cos(radians(lat1)) * cos(radians(lat2)) * cos(radians(lon1 - lon2)))))
       * 60 * 1.1515
       * CASE WHEN units = 'K' THEN 1.609344 WHEN units = 'N' THEN 0.8684 ELSE 1.0D END
END
"""


def register_distance_function(spark: SparkSession) -> None:
    """Expose ``calculate_distance(lat1, lon1, lat2, lon2, units)`` to SQL in this session."""
    spark.sql(CALCULATE_DISTANCE_SQL)
