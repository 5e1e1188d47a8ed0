"""Country-to-country flight summaries, ingested from five file formats."""
