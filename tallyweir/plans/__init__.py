"""Published reports: the query plan for each result and the jobs that write them as JSON."""
