"""Column-level functions: tax ids, seeded draws, dates and clock times, text, money and Extended JSON."""
