"""Data quality: profiling, cleaning rules and audits for issues that the rules miss."""
