"""Film pipelines that compose the operators to apply source-specific rules."""
