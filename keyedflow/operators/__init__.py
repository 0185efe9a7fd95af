"""Operators: blocked keyed scans, rolling aggregates, windows, watermarks and
lateness, alerts, changelogs, top-n, routing, text counts, keyed state and
per-task resources - each a ``DataFrame -> DataFrame`` function."""
