"""sensorlake: a Spark-native bronze / silver / gold lakehouse for sensor readings.

Raw JSON landing files become a bronze table of raw text rows; bronze rows are
validated, deduplicated, enriched from the sensor dimension and upserted into a
silver table partitioned by sensor; silver is summarised per sensor and day into
a gold table partitioned by date, which is then compacted and clustered.

Every step is a DataFrame job on stock Apache Spark and Parquet tables:

* ``sensorlake.functions``  column expressions (text parsing, time buckets)
* ``sensorlake.sources``    landing JSON parsing, table access, generators
* ``sensorlake.operators``  validation, joins, merges, aggregations, reports
* ``sensorlake.plans``      the layer jobs and the named queries
* ``sensorlake.streaming``  Structured Streaming versions of the layer jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
