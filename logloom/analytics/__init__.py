"""Analyses of parsed, typed requests.

Unless documented otherwise, ``requests`` has the schema of ``request_archive`` (see
``sources.tables``), days and hours are in UTC, and a null response size counts as 0. Per-site
analyses require the column added by ``operators.joins.with_site``; requests with a null site form
their own group.
"""
