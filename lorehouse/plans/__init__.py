"""Models and reports: staging, links, dimensions, facts, wide tables and report queries."""
