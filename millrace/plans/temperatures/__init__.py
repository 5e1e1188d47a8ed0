"""Series of temperature readings, one array per row."""
