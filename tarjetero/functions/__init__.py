"""Column expressions for dates, balance bands, numeric parsing and text cleaning."""
