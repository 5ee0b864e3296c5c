"""Column expressions for business rules shared across jobs.

Most take no arguments and expect the DataFrame to use the source tables' column names.
"""
