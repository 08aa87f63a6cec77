"""adpulse: mobile advertising log analytics on Spark.

Raw delimited logs become a typed Parquet log; reports count the request, bid, win,
impression and click funnel by area, app, channel, device or time; records are tagged and
summed into user profiles; geocoder answers become a business-district dictionary; and
device identifiers are merged into persons with a distributed connected-components job.
Every operator is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
