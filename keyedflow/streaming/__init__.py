"""Structured Streaming forms of the jobs: stream sources, stateful
processors and drivers that run a query until its input is exhausted."""
