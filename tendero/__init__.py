"""tendero: retail point-of-sale and inventory analytics on Spark DataFrames.

Every operator is a pure function from DataFrames to DataFrames. The caller owns the
SparkSession and passes the business parameters (month, as_of, tz, now) explicitly.
Jobs that take a data folder and run an operator end to end live in ``tendero.plans``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
