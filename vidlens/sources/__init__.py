"""Sources and sinks: landed responses, CSV and JSON files, warehouse tables."""
