"""End-to-end jobs. Each composes sources, operators and sinks and takes its paths as arguments."""
