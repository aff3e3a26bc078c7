"""floodlake: flood and weather feature engineering on Apache Spark.

The package turns raw flood reports, weather observations, reanalysis grids,
station records, radar-scene metadata and land-use polygons into event
catalogs, feature tables and labelled training sets. Every job is a lazy
DataFrame plan; nothing is collected to the driver except tiny pivot headers
and scalar checks.
"""

__version__ = "0.1.0"
