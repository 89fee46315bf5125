"""Read specifications, SQL text and key batching."""
