"""tidemark: registry-driven landing -> bronze -> silver ingestion on Apache Spark.

Every transformation is a DataFrame plan: sources land as text, loads become change-feed
versions, silver tables are built with windowed ranking and key joins. Only registry
records (configuration) and scalar values ever reach the Spark driver.
"""

__version__ = "0.1.0"
