"""DataFrame operators: cleaning, star schema, checks and reports."""
