"""Bank marketing contacts: cleaning, star schema, data quality, conversion and targeting."""
