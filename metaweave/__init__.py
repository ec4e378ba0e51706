"""metaweave: research-metadata harvesting and normalisation on Apache Spark.

Landed OAI-PMH records, JSON catalogue pages and recorded side lookups are
turned into typed DataCite resources, change events, rejects and run
summaries with DataFrame operators, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
