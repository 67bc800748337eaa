"""Column expressions and text functions shared by the jobs."""
