"""Column expressions shared by all loaders: field splitting, tolerant typing, layouts."""
