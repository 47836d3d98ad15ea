"""Individual job steps that can be run in isolation to inspect a single transformation."""
