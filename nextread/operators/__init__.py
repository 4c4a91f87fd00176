"""DataFrame transformations that neither read configured tables nor write outputs."""
