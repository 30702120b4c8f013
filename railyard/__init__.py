"""railyard: a Spark-native analytics engine for regional public-transport data.

It lands network feeds, timetables, live stop-time polls and ridership survey
workbooks, reshapes them into flat tables, and builds a star schema of stops,
lines, dates, time bands, services and passenger flows.  Every job is a plain
function from DataFrames to DataFrames, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
