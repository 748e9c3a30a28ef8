"""DataFrame -> DataFrame jobs, grouped by the data they work on."""
