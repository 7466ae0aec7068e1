"""rivulet: event analytics on Spark tables and streams.

Event-time and row-count windows, per-key running aggregates, jump alerts,
matching against rules that change over time, flattening of nested JSON
telemetry, and delivery to files, topics, key-value stores and warehouse
tables.  Every operator is a plain function over DataFrames built from Spark
SQL expressions, so Catalyst plans, prunes and pushes down as usual.
"""

__version__ = "0.1.0"
