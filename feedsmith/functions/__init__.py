"""Column functions: text cleaning, numeric parsing, run stamps, arrays and name similarity."""
