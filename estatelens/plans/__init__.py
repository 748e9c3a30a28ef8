"""End-to-end jobs built from the operators: crawl replay, stores and exports."""
