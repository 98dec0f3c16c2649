"""Tables updated incrementally as logs arrive, using Structured Streaming or daily batches."""
