"""Column-expression helpers shared by the operators (JSON typing, number formatting, quantiles)."""
