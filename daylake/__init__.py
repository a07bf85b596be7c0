"""daylake: a Spark-native engine for loading day-windowed time-tracking REST data into a lakehouse.

The library plans one request per owner and UTC day, validates and lands the raw responses, converts
them into day-partitioned Parquet with a joint inferred schema, publishes a bronze table under a catalog
name and answers reporting queries over the published entries. Every function takes and returns Spark
DataFrames and uses the caller's SparkSession; storage roots are passed in as paths.
"""

__version__ = "0.1.0"
