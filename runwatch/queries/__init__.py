"""Built-in queries: functions that take a SparkSession and a data directory and return a DataFrame.

The directory may also be the root of a state store, and is never modified. Queries that execute a job
do so as a dry run: they commit to a scratch store in the shared checkpoint directory and return the
written output.
"""
