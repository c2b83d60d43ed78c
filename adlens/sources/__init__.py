"""Sources and sinks: landed tables, raw JSON-array files, JSON reports."""
