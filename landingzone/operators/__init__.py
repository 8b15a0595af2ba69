"""DataFrame building blocks and table sinks."""
