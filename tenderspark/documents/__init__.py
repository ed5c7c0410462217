"""JSON and XML export formats for stored notices."""
