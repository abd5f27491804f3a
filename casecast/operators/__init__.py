"""DataFrame transformations, from general-purpose operators to feature preparation."""
