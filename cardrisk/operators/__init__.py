"""Analyses over latest-version fact rows (see ``cardrisk.sources.fact_rows``)."""
