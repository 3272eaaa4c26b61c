"""End-to-end jobs: read a tables folder, run operators, write results.

Each public job takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame.  Jobs that write put their output in a fresh run folder
under the session's shared checkpoint folder and return a DataFrame read
back from what they wrote.
"""
