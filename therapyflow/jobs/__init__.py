"""Jobs that read and validate inputs and stored tables, then write results to a warehouse."""
