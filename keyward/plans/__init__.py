"""Job definitions. Each job reads its tables from a directory, applies operators and returns a report DataFrame.

Jobs that also publish tables take an `output_dir`, which defaults to a new directory in the shared workspace.
Where a job's result can be expressed in SQL, `sql/` holds the equivalent query for the tests.
"""
