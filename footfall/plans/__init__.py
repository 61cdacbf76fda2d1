"""Composite plans: the campaign report, batch reports and breakdowns."""
