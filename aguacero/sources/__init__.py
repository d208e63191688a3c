"""Sources and sinks: landed tables, provider responses, CSV texts, requests, CSV folders and tables."""
