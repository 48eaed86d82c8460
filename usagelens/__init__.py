"""usagelens: usage analytics for an entity catalog on Apache Spark.

The library turns a catalog of entities (header rows, typed slots, base stats,
abilities) and monthly usage reports (what share of teams in each play format
used each entity) into a dimension, a fact, marts, quality checks, a usage
model and dashboard exports.  Every step is a function from DataFrames to
DataFrames, so Catalyst plans the whole job and the work scales with the
cluster.
"""

__version__ = "0.1.0"
