"""Tests for the edge, walk and vector text formats. The malformed lines are synthetic."""

import numpy as np

from meander.plans import vector_tables
from meander.sources import text_files
from tests.support.compare import (
    collect_sorted_rows,
    read_text_lines,
    read_parquet_rows,
)
from tests.support.frames import frame, make_lines_df

VECTOR_SCHEMA = "batch_no bigint, node_id bigint, embedding array<float>"

VALID_EDGE_LINES = {
    "1\t2\t3": (1, 2, 3.0),
    "1\t2\t\\N": (1, 2, None),
    "1\t2": (1, 2, None),
    "1\t2\t": (1, 2, None),
    " +1\t-002\t-.5E1\r": (1, -2, -5.0),
    "9223372036854775807\t-9223372036854775808\t0": (2**63 - 1, -(2**63), 0.0),
}
INVALID_EDGE_LINES = {
    "blank": ["", " \t\r"],
    "field_count": ["1", "1 2 3", "1\t2\t3\t4"],
    "bad_node": [
        "src\tdst",
        "1\t\t3",
        "1.0\t2",
        "1 \t2",
        "9223372036854775808\t2",
        "١\t2",
    ],
    "bad_time": [
        f"1\t2\t{time}" for time in ("NaN", "1e999", "3d", "0x10", "2021-01-01", " 3")
    ],
}


def test_parse_edge_lines_assigns_first_matching_status(spark):
    expected = {line: ("ok", *edge) for line, edge in VALID_EDGE_LINES.items()}
    for status, lines in INVALID_EDGE_LINES.items():
        expected.update(dict.fromkeys(lines, (status, None, None, None)))
    parsed_df = text_files.parse_edge_lines(make_lines_df(spark, expected))
    assert {row[1]: row[2:] for row in collect_sorted_rows(parsed_df)} == expected


def test_parse_walk_lines_handles_variable_length_walks(spark):
    long_walk = list(range(5000))
    expected = {
        " 1  -2\t\t3\r": ("ok", [1, -2, 3]),
        "7": ("ok", [7]),
        "\t".join(map(str, long_walk)): ("ok", long_walk),
        " ": ("blank", None),
        "1\t2.0": ("bad_node", None),
        "1\t-\t2": ("bad_node", None),
    }
    parsed_df = text_files.parse_walk_lines(make_lines_df(spark, expected))
    assert {row[1]: row[2:] for row in collect_sorted_rows(parsed_df)} == expected


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {index}\r" for index in range(300)]
    (tmp_path / "a.txt").write_bytes("\n".join(lines[:100]).encode())
    (tmp_path / "b.txt").write_bytes("\n".join([*lines[100:], ""]).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    assert collect_sorted_rows(text_files.read_lines(session, str(tmp_path))) == list(
        enumerate(lines, 1)
    )


def test_vector_file_round_trip_preserves_finite_floats(spark, tmp_path):
    values = np.frombuffer(np.random.default_rng(1).bytes(4000), np.float32)
    limits = np.finfo(np.float32)
    vector = [*values[np.isfinite(values)], limits.max, limits.smallest_subnormal]
    vectors_df = frame(spark, VECTOR_SCHEMA, [(1, -(2**63), vector)]).drop("batch_no")
    text_files.write_vector_lines(vectors_df, str(tmp_path))
    loaded_df = text_files.read_vector_lines(spark, str(tmp_path), len(vector))
    assert collect_sorted_rows(
        loaded_df.select(vectors_df.columns)
    ) == collect_sorted_rows(vectors_df)


def test_rewriting_batch_overwrites_only_its_partition(spark, tmp_path):
    for rows in ([(1, 10, [1.0]), (2, 20, [2.0])], [(2, 21, [3.0])]):
        text_files.write_vector_lines(
            frame(spark, VECTOR_SCHEMA, rows), str(tmp_path), by="batch_no"
        )
    assert read_text_lines(tmp_path / "vectors" / "batch_no=1") == ["10\t1.0"]
    assert read_text_lines(tmp_path / "vectors" / "batch_no=2") == ["21\t3.0"]


def test_import_vectors_is_idempotent(spark, tmp_path):
    rows = [
        (1, 4, "7\t1,2"),
        (2, 4, "7\t3,4"),
        (3, 4, "7\t5,NaN"),
        (4, 4, ""),
        (5, 5, "7\t6,7"),
    ]
    lines_df = frame(spark, "line_no bigint, batch_no bigint, raw_line string", rows)
    for _ in range(2):
        imported_df = vector_tables.import_vectors(
            lines_df, str(tmp_path), dimensions=2
        )
        assert collect_sorted_rows(imported_df) == [
            (4, 7, 2, [3.0, 4.0]),
            (5, 7, 5, [6.0, 7.0]),
        ]
        assert read_parquet_rows(tmp_path / "rejected_lines", "line_no", "status") == [
            (3, "bad_vector")
        ]
