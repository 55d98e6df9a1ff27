"""tripledger: load monthly bike-trip archives into a partitioned Parquet table
and build ridership, seasonality, duration and rider-mix reports with Spark."""

__version__ = "0.1.0"
