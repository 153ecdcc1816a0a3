"""Ready-to-run jobs: reports over the raw tables, and publishing runs that write tables."""
