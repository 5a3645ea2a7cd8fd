"""kestrel: DataFrame and Structured Streaming jobs for text, Q&A, survey, feed,
raster, spatial, graph and update-stream analytics on Spark.

Every public function takes and returns DataFrames (or a SparkSession and an
input folder) so that Catalyst can prune columns, push filters into the Parquet
scan and plan joins and aggregations with adaptive execution.
"""

__version__ = "0.1.0"
