"""Reusable DataFrame operators: chunked running and sliding aggregates,
latest-row and as-of resolution, bounded buffers and exact ranking."""
