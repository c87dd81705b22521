"""fleetlens: DataFrame and Structured Streaming jobs over operational data from fleets of SQL Server instances.

Operators are plain functions from DataFrames to DataFrames built from Spark's native expressions;
plans bind them to snapshot tables and parameters; streaming wraps the same operators in
checkpointed streaming queries.
"""

__version__ = "0.1.0"
