"""gatehouse: load batches of delimited sensor files into checked, typed tables with Spark.

The pipeline gates whole files, stages their rows as text, checks each row against ordered
data-quality rules, tells new keys from re-delivered and repeated ones, upserts the valid rows
into a typed "golden" table and keeps a row-level history for run summaries and audits.
Every step is a DataFrame -> DataFrame function built from Spark's own expressions.
"""

from gatehouse.contract import READINGS, DatasetContract, Rule

__all__ = ["READINGS", "DatasetContract", "Rule"]
