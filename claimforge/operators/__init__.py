"""DataFrame transformations: cleaning, star schema, profiling and skew-aware primitives."""
