"""citespark: bibliographic citation analytics on Spark.

Cleans raw citation records (parsed structs, XML fragments, interchange CSV)
into typed paper, author and authorship tables, searches them by keyword,
date range and author name, and computes gap-filled monthly publication
trends with their summary statistics.  Every job is a DataFrame-to-DataFrame
function built from Spark's own expressions, so Catalyst plans it and it runs
unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
