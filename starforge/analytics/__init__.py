"""Reports and models on energy consumption and production.

They read the source tables rather than the fact tables, where ambiguous codes cause join fan-out.
Sums include duplicate rows, ignore nulls, and are null when every value is null.
"""
