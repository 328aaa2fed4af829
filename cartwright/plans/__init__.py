"""Jobs over a feed folder, incremental refreshes and multi-step pipelines."""
