"""Jobs: operators bound to snapshot tables and their standard parameters.

Every job takes a session and the folder holding the snapshot tables and returns a DataFrame.
Jobs whose result can be stated in SQL carry that SQL beside them as a constant; the tests run
it on DuckDB over the same files and compare.
"""
