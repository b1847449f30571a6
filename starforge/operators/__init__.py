"""Generic ``DataFrame`` operators for dimensional modelling, independent of any specific table."""
