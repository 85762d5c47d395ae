"""squadlens: Spark jobs for a daily football roster feed.

The library ingests daily roster deliveries incrementally, cleans and parses
their text money and dates, and answers per-day questions about clubs,
nations, positions and players. Every job is a DataFrame -> DataFrame
function built from Spark's own operators, so the same code runs on a laptop
session and on a large cluster.
"""

__all__ = ["schema"]
