"""DataFrame-to-DataFrame building blocks for graphs, walks and vectors."""
