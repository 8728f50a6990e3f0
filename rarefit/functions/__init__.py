"""Column expressions: labels, repeatable hash draws, scoring."""
