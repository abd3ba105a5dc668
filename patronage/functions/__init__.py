"""Column expressions and small numerical helpers shared by the operators."""
