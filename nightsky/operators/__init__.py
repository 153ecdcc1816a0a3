"""DataFrame -> DataFrame operators: staging, the scored mart, checks and reports."""
