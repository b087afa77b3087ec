"""Student loan sheets: reshaping, star schema tables, archives, history and reports."""
