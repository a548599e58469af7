"""Helpers for writing Python rows as Parquet tables and querying them with DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meander.plans.edge_files import EDGE_LINES_SQL, FILE_ENDPOINTS_SQL
from meander.plans.inputs import GRAPH_SQL, VECTORS_SQL, WALKS_SQL
from meander.plans.messages import MESSAGES_SQL

LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")

COLUMNS = {
    "edge_log": {"src": LONG, "dst": LONG, "link_time": DOUBLE, "batch_no": LONG},
    "edge_messages": {
        "offset_no": LONG,
        "partition_no": LONG,
        "sent_at": TIME,
        "payload": pa.binary(),
    },
    "edge_lines": {"line_no": LONG, "raw_line": TEXT},
    "saved_adjacency": {
        "node_id": LONG,
        "neighbors": pa.list_(pa.struct({"id": LONG, "w": DOUBLE})),
    },
    "walk_lines": {"line_no": LONG, "batch_no": LONG, "raw_line": TEXT},
    "node_vectors": {
        "node_id": LONG,
        "batch_no": LONG,
        "embedding": pa.list_(pa.float32()),
    },
    "vector_lines": {"line_no": LONG, "batch_no": LONG, "raw_line": TEXT},
    "node_labels": {"node_id": LONG, "interest": TEXT},
    "node_requests": {"request_id": LONG, "node_id": LONG},
    "progress_events": {
        "run_id": TEXT,
        "event_kind": TEXT,
        "logged_at": TIME,
        "batch_no": LONG,
        "input_rows": LONG,
        "trigger_ms": LONG,
        "rows_per_second": DOUBLE,
    },
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def read_logged_edges(data_dir: str) -> list[tuple]:
    """Return (src, dst, weight, batch_no) for each valid edge log row."""
    return sql_rows(data_dir, f"WITH {GRAPH_SQL} FROM edges")


def count_rows_by_batch(data_dir: str) -> dict[int, int]:
    """Return the edge log row count for each batch, in ascending batch order."""
    query = "SELECT batch_no, count(*) FROM edge_log GROUP BY ALL ORDER BY ALL"
    return dict(sql_rows(data_dir, query))


def read_message_edges(data_dir: str) -> list[tuple]:
    """Return (src, dst, weight) for each valid message."""
    return sql_rows(
        data_dir, f"WITH {MESSAGES_SQL} SELECT src, dst, weight FROM messages"
    )


def read_file_edges(data_dir: str) -> list[tuple]:
    """Return (src, dst, weight) for each valid edge line with a positive or null timestamp."""
    query = "SELECT src, dst, coalesce(link_time, 1) AS weight FROM valid_lines WHERE weight > 0"
    return sql_rows(data_dir, f"WITH {EDGE_LINES_SQL} {query}")


def read_unweighted_file_edges(data_dir: str) -> list[tuple]:
    """Return (src, dst, 1) for each edge line that starts with two node IDs."""
    return sql_rows(
        data_dir, f"WITH {FILE_ENDPOINTS_SQL} SELECT src, dst, 1 AS weight FROM ends"
    )


def read_stored_walks(data_dir: str) -> list[tuple]:
    """Return (line_no, batch_no, path) for each valid walk line."""
    return sql_rows(data_dir, f"WITH {WALKS_SQL} FROM walks")


def read_saved_models(data_dir: str) -> dict[int, dict[int, list[float]]]:
    """Return valid vectors keyed by batch and then by node, both in ascending order."""
    batches = sql_rows(
        data_dir, "SELECT DISTINCT batch_no FROM node_vectors ORDER BY ALL"
    )
    models = {batch_no: {} for (batch_no,) in batches}
    for node, batch_no, vector in sorted(
        sql_rows(data_dir, f"WITH {VECTORS_SQL} FROM usable")
    ):
        models[batch_no][node] = vector
    return models
