"""reviewhouse: batch and streaming loads of a business-review dataset into warehouse tables.

The package turns raw JSON-lines and CSV exports (members, venues, tips, check-ins,
reviews, review words, sentiment scores) into analytics-ready tables, and ships the
audits, reports and analyses a data team runs over them.  Everything is expressed with
the Spark DataFrame API so that Catalyst plans it and the cluster scales it.
"""

__version__ = "0.1.0"
