"""Generic DataFrame operators: merges, anti-joins, lookups and landing shaping."""
