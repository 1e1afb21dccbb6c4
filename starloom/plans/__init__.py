"""The marketplace models: staging, star schema, checks, reports and whole-run jobs."""
