"""Data quality checks for the energy sources and the star schemas built from them."""
