"""Country indicators: flattening, star schema tables, current values and time-series reports."""
