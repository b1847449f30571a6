"""University directory pipeline: load JSON API responses into a table and export it to files."""
