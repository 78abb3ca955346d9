"""DataFrame transformations, from frame tagging to classifier metrics."""
