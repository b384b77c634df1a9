"""Multi-step runs that write to the lake or the warehouse: gold build, publish, daily run."""
