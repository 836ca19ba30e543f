"""DataFrame transformations and summary statistics. These operators do not take file paths."""
