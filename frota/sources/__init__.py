"""Data sources and sinks: input tables, landing files, the lake and the run log."""
