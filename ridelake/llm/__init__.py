"""Jobs that turn a document corpus into training data: filtering, deduplication, mixing, packing,
token storage, sharding and vector search."""
