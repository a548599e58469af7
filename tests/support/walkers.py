"""Helpers for inspecting the walker state columns propagated through each move."""

from meander.operators import sampling

# Two cycles, a self-loop and a sink node.
PAIRS = [(1, 2), (2, 3, 5.0), (2, 1, 2.0), (3, 1, 9.0), (3, 3), (3, 4), (4, 1), (4, 5)]


def record_carried_columns(monkeypatch) -> set[str]:
    """Spy on ``sampling._land`` and return a set updated with the walker columns on each move."""
    carried_columns = set()
    original_land = sampling._land

    def land_spy(sampled_df, walker_columns, *args, **kwargs):
        carried_columns.update(walker_columns)
        return original_land(sampled_df, walker_columns, *args, **kwargs)

    monkeypatch.setattr(sampling, "_land", land_spy)
    return carried_columns
