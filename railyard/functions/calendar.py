"""Calendar attributes of a date column, as the date dimension publishes them.

Day and month names are English and blank-padded to nine characters;
``year_actual`` and the ISO week text use the ISO week-numbering year, while the
year bounds are calendar-year bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def day_suffix(d: Column) -> Column:
    """Day of month with its English ordinal suffix: 1st, 2nd, 3rd, 11th, 21st."""
    day = F.dayofmonth(d)
    suffix = (F.when((day % 100).between(11, 13), F.lit("th"))
              .when(day % 10 == 1, F.lit("st"))
              .when(day % 10 == 2, F.lit("nd"))
              .when(day % 10 == 3, F.lit("rd"))
              .otherwise(F.lit("th")))
    return F.concat(day.cast("string"), suffix)


def calendar_columns(d: Column) -> list[Column]:
    """The 29 columns of the date dimension for date column ``d``, in order."""
    iso_dow = F.weekday(d) + 1
    iso_year = F.extract(F.lit("YEAROFWEEK"), d).cast("int")
    first_of_quarter = F.trunc(d, "quarter")
    first_of_week = F.date_sub(d, F.weekday(d))
    return [
        F.date_format(d, "yyyyMMdd").cast("int").alias("id"),
        d.alias("date_actual"),
        (F.unix_date(d).cast("bigint") * F.lit(86400)).alias("epoch"),
        day_suffix(d).alias("day_suffix"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        iso_dow.cast("int").alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.datediff(d, first_of_quarter) + 1).alias("day_of_quarter"),
        F.dayofyear(d).alias("day_of_year"),
        ((F.dayofmonth(d) - 1) / 7 + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.format_string("%d-W%02d-%d", iso_year, F.weekofyear(d), iso_dow).alias("week_of_year_iso"),
        F.month(d).alias("month_actual"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        F.quarter(d).alias("quarter_actual"),
        F.element_at(F.array(*[F.lit(q) for q in QUARTER_NAMES]), F.quarter(d)).alias("quarter_name"),
        iso_year.alias("year_actual"),
        first_of_week.alias("first_day_of_week"),
        F.date_add(first_of_week, 6).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        first_of_quarter.alias("first_day_of_quarter"),
        F.last_day(F.add_months(first_of_quarter, 2)).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMddyyyy").alias("mmddyyyy"),
        (F.weekday(d) >= 5).alias("weekend_indr"),
    ]
