"""Column expressions for codes, dates, numbers and regimens, using only Spark built-ins."""
