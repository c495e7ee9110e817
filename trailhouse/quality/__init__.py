"""Data quality checks that fail a job, and audits that profile the feeds and the report."""
