"""Full and incremental loads of the tables that downstream jobs read."""
