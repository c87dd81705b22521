"""Column-expression helpers: text rules, version parsing and value rendering."""
