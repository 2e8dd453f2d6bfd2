"""Column expressions for monetary amounts, timestamps and CSV cells."""
