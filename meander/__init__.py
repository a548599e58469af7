"""Node embeddings from a stream of edges, on PySpark."""

from meander.params import EmbeddingParams, GraphParams, TrainParams, WalkParams

__all__ = ["EmbeddingParams", "GraphParams", "TrainParams", "WalkParams"]
