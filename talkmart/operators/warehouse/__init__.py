"""Star schema transformations. Each takes the current table and returns the updated one."""
