"""Extract readers, loaders and table sinks."""
