"""DataFrame-to-DataFrame transformations. They do not write tables or output files."""
