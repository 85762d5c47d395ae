"""Structured Streaming jobs over roster rows and raw CSV lines as they arrive.

Sources are folders that receive Parquet files over time. Each job runs as a
restartable query: progress lives in its checkpoint folder, state in Spark's
state store, and outputs are written per micro-batch into write-once attempt
folders keyed by batch id. Readers take one committed attempt per batch, so a
batch replayed after a failure is neither lost nor counted twice, and no
output is ever deleted.
"""
