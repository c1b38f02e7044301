"""fareline: taxi and for-hire trip analytics on Apache Spark.

The package ingests monthly trip files into a Parquet lake, stages and
deduplicates trips, joins them to the zone dimension, builds fact and revenue
tables, runs data-quality checks and answers questions about trips and zones.
Everything is expressed with Spark's DataFrame, SQL and Structured Streaming
APIs so that Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
