"""Result comparisons that ignore row order and tolerate floating-point summation error."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meander.params import WalkParams
from tests.support.brute_force import Neighbors, expected_counts, link_auc, move_kind
from tests.support.tables import run_sql


def collect_sorted_rows(source: DataFrame | pa.Table) -> list[tuple]:
    table = source.toArrow() if isinstance(source, DataFrame) else source
    return sorted(_to_tuples(table), key=_sort_key)


def read_parquet_rows(directory: Path, *columns: str) -> list[tuple]:
    """Recursively read the given columns from a directory's Parquet part files as sorted rows."""
    parts = [
        pq.read_table(part, columns=list(columns))
        for part in directory.rglob("part-*.parquet")
    ]
    return (
        collect_sorted_rows(pa.concat_tables(parts, promote_options="default"))
        if parts
        else []
    )


def read_text_lines(directory: Path) -> list[str]:
    """Read the lines of all part files in a directory."""
    return [
        line
        for part in directory.glob("part-*")
        for line in part.read_text().splitlines()
    ]


def read_written_walks(output_dir: Path) -> list[list[int]]:
    return [
        [int(node) for node in line.split("\t")]
        for line in read_text_lines(output_dir / "walks")
    ]


def parse_vector_line(line: str) -> tuple[int, list[float]]:
    node, components = line.split("\t")
    return int(node), np.array(components.split(","), np.float32).tolist()


def read_written_vectors(output_dir: Path) -> dict[int, list[float]]:
    return dict(map(parse_vector_line, read_text_lines(output_dir / "vectors")))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(table: pa.Table, data_dir: str, query: str) -> None:
    """Assert that the table has the same column names, types and rows as the query result."""
    expected = run_sql(data_dir, query)
    assert _schema_string(table) == _schema_string(expected)
    assert_same_rows(_to_tuples(table), _to_tuples(expected))


def assert_counts_near(observed: Mapping, expected: Mapping) -> None:
    """Assert that counts are within about five standard deviations of their expected values.

    Assumes independent samples. Every observed key must have a positive expected count.
    """
    assert all(expected.get(key, 0) > 0 for key in observed)
    for key, mean in expected.items():
        assert abs(observed.get(key, 0) - mean) <= 5 * math.sqrt(mean) + 5, key


def assert_walk_distribution(
    paths: list[list[int]], graph: Neighbors, params: WalkParams
) -> None:
    """Check move counts at each position: in total and by source node, edge and move kind."""
    expected_moves, expected_kinds = expected_counts(graph, params)
    move_counts = Counter(
        (position, *pair)
        for path in paths
        for position, pair in enumerate(pairwise(path))
    )
    for prefix_len in (1, 2, 3):
        assert_counts_near(
            _sum_by_key_prefix(move_counts, prefix_len),
            _sum_by_key_prefix(expected_moves, prefix_len),
        )
    kind_counts = Counter(
        (position, move_kind(graph, path[position - 1], path[position + 1]))
        for path in paths
        for position in range(1, len(path) - 1)
    )
    assert_counts_near(kind_counts, expected_kinds)


def assert_embedding_quality(
    vectors: Mapping[int, Sequence[float]],
    pairs: Iterable[tuple[int, int]],
    dimensions: int = 128,
) -> None:
    """Assert that embeddings have the expected size, are finite and reach the minimum link AUC."""
    assert all(len(vector) == dimensions for vector in vectors.values())
    assert np.isfinite(list(vectors.values())).all()
    if vectors:
        assert link_auc(vectors, pairs) >= 0.75


def _sum_by_key_prefix(counts: Mapping[tuple, float], prefix_len: int) -> Counter:
    """Sum counts grouped by the first ``prefix_len`` elements of their keys."""
    sums = Counter()
    for key, count in counts.items():
        sums[key[:prefix_len]] += count
    return sums


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema).simpleString()


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float) and math.isnan(value):
        return (1,)
    return (0,) if value is None else (2, value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-300)
    return got == wanted
