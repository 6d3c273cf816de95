"""Column builders shared by the operators: rounding, clipping, texts, scores, profit."""
