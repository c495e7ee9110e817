"""Analyses built on the cleaned feeds and the daily report."""
