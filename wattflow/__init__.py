"""wattflow: Spark jobs for hourly, multi-series generation data.

Raw fetches of hourly generation by fuel type are cleaned, merged into a
current observation table, turned into calendar, lag, rolling, mix and
statistical features, cut into training sequences, and forecast per series.
Every step is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.2.0"
