"""Jobs and pipelines composed from sources, operators and sinks."""
