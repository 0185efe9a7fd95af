"""Sources: table loaders, text readers and validating parsers."""

from keyedflow.sources.files import as_table, read_csv_table, read_lines
from keyedflow.sources.tables import read_table, readings, sensor_temp_table, text_lines, reading_lines, sensor_messages

__all__ = [
    "as_table",
    "read_csv_table",
    "read_lines",
    "read_table",
    "readings",
    "sensor_temp_table",
    "text_lines",
    "reading_lines",
    "sensor_messages",
]
