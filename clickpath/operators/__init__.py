"""Lazy DataFrame-to-DataFrame operators of the clickstream reports."""
