"""fleetlens: sensor-telemetry analytics for whole device fleets on Apache Spark.

The library turns raw broker messages from a fleet of devices into validated readings, delivery
events and latency metrics (ingest); turns stored readings into regular, cleaned, gap-filled and
featurised time series (preprocess); and answers monitoring questions about liveness, alerts,
latency, data quality and storage (monitor). Every operator is a function from DataFrames to a
DataFrame that handles all devices in one plan, keyed by ``device_id``.
"""

__version__ = "0.1.0"
