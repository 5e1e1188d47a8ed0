"""Reports on candy counts by state and color."""
