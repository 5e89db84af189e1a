"""Data-quality audits of the raw feed, the staged batches and the warehouse."""
