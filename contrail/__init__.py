"""contrail: airline operations analytics on Spark.

Ingests landed flight CSV files, audits and types them, reports on delays,
cancellations and flying time by carrier and airport, maintains a serving
table, analyses the route network and runs streaming and model jobs, all as
lazy DataFrame plans for Spark to optimize and distribute.
"""

__version__ = "0.1.0"
