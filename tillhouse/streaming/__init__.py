"""Tables maintained incrementally with Structured Streaming. Each update processes the new data, then stops."""
