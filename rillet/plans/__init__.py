"""Jobs over the data folder's tables: each takes (spark, folder) and returns a DataFrame.

Reference SQL constants beside the jobs state the same results in plain SQL
over the tables and are used by the tests.
"""
