"""DataFrame transformations that take their column names as arguments."""
