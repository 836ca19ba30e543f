"""Reading and writing tables, prepared splits, models and experiment records."""
