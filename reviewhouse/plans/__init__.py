"""Jobs: the warehouse loads and the reports, audits, exports and models built on them.

Every job takes a Spark session and the folder holding the raw inputs, and returns a
DataFrame.  Jobs that write (loads, exports, staging) write under the session's shared
checkpoint folder and return what they wrote, read back.
"""
