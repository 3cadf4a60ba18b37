"""Composed jobs: the billing run, its reports, and the named jobs over a collection root."""
