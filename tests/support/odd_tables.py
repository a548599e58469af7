"""A small graph dataset covering edge cases in the input tables.

All data is synthetic, including the malformed lines and messages.
"""

import json
import math
import random
from datetime import datetime
from itertools import pairwise

import numpy as np

LOWEST, HIGHEST = -(2**63), 2**63 - 1
HUB, POPULAR = 7, 8
COMMUNITIES = [list(range(first, first + 14)) for first in (100, 200, 300, -400, 2**53)]
MEMBERS = [node for community in COMMUNITIES for node in community]
# Batch numbers are not consecutive. Batch 4 contains only invalid rows.
BATCHES = [2, 3, 9]
BASE_TIMESTAMP = datetime(2024, 1, 1)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    edge_log = _edge_log(rng)
    serializable_edges = [
        row[:3]
        for row in edge_log
        if None not in row[:2] and math.isfinite(row[2] or 0)
    ]
    return {
        "edge_log": edge_log,
        "edge_messages": _edge_messages(serializable_edges, rng),
        "edge_lines": _edge_lines(serializable_edges, rng),
        "saved_adjacency": _saved_adjacency(),
        "walk_lines": _walk_lines(rng),
        "node_vectors": _node_vectors(),
        "vector_lines": _vector_lines(),
        "node_labels": _node_labels(),
        "node_requests": list(
            enumerate([100, 100, 201, HUB, 500, 529, 1, 2, 5, None, 987654])
        ),
        "progress_events": _progress_events(),
    }


def _edge_log(rng: random.Random) -> list[tuple]:
    pairs = [
        (node, neighbor)
        for community in COMMUNITIES
        for node in community
        for neighbor in rng.choices(community, k=6)
    ]
    pairs += [(HUB, node) for node in [*MEMBERS, *range(1000, 1030)] * 3]
    pairs += [(node, POPULAR) for node in MEMBERS[::3]] + [
        (POPULAR, HUB),
        (POPULAR, 100),
    ]
    pairs += [*pairwise(range(500, 530)), (500, 510), (505, 540), (100, 500)]
    pairs += [*pairwise([*range(600, 612), 603]), (610, 650), (700, 700)]
    # The first two pairs collide if their IDs are concatenated without a separator.
    pairs += [(1, 23), (12, 3), (23, 1), (3, 12), (LOWEST, HIGHEST), (HIGHEST, 0)]
    timestamps = [None, math.nan, 0.25, 1.0, 2.0, 3.0, 5.0]
    rows = [(*pair, rng.choice(timestamps), rng.choice(BATCHES)) for pair in pairs]
    rows += [(*row[:3], rng.choice(BATCHES)) for row in rng.sample(rows, 60)]
    skewed_edges = [
        (800, 801, 1.0),
        (800, 802, 1.0),
        (801, 800, 1.7e12),
        (801, 802, 1.6e9),
    ]
    rows += [(*edge, 3) for edge in [*skewed_edges, (801, 803, 1e-3)]]
    rows += [
        (900, 901, timestamp, 4) for timestamp in (math.inf, -math.inf, 0.0, -0.0, -1.0)
    ]
    rows += [(None, 100, 1.0, 4), (100, None, -1.0, 2), (None, None, None, 9)]
    rng.shuffle(rows)
    return rows


def _edge_messages(edges: list[tuple], rng: random.Random) -> list[tuple]:
    payloads = [
        json.dumps({"src": s, "dst": d, "timestamp": t}).encode() for s, d, t in edges
    ]
    payloads += [
        None,
        b"",
        b"plain text",
        b'{"src": 1, "dst": 2',
        b'{"src": 1, "dst": 2} tail',
        b'{"src": 1, "dst": 2, "note": "\xff"}',
        b'[{"src": 1, "dst": 2}]',
        b'{"src": "1", "dst": 2}',
        b'{"src": 1.0, "dst": 2}',
        b'{"src": 9223372036854775808, "dst": 2}',
        b'{"SRC": 1, "DST": 2}',
        b'{"edge": {"src": 1, "dst": 2}}',
        b'{"src": 1, "dst": 2, "timestamp": "5"}',
        b' { "timestamp" : 4e2 , "extra" : [{"src": 9}] , "dst" : 2 , "src" : 1 }\n',
    ] * 2
    rng.shuffle(payloads)
    return [
        (index // 3, index % 3, BASE_TIMESTAMP, payload)
        for index, payload in enumerate(payloads)
    ]


def _edge_lines(edges: list[tuple], rng: random.Random) -> list[tuple]:
    lines = [
        "\t".join("\\N" if field is None else str(field) for field in edge)
        for edge in edges
    ]
    lines += [
        "",
        " \t ",
        "src\tdst\ttimestamp",
        '# "naïve',
        "1 2 3",
        "1",
        "1\t2",
        "1\t2\t3\t4",
    ]
    lines += [
        " +1\t002\t.5e1\r",
        "1\t\t2",
        "1.0\t2\t3",
        f"{HIGHEST + 1}\t2\t3",
        "1\t2\t2021-01-01",
    ]
    lines += ["1\t2\tNaN", "1\t2\t1e999", "1\t2\t3d", "1 \t2\t3", "١\t2\t3", " 1\t2\t3"]
    rng.shuffle(lines)
    return [(3 * index + 1, line) for index, line in enumerate(lines)]


def _saved_adjacency() -> list[tuple]:
    invalid_neighbors = [
        None,
        (None, 1.0),
        (4, None),
        (4, 0.0),
        (4, -1.0),
        (4, math.nan),
        (4, math.inf),
    ]
    return [
        (HUB, [(node, weight) for node in MEMBERS for weight in (9.0, 1.0, 1.0)]),
        (800, [(802, 1.0), (801, 1.0)]),
        (55, [(55, 2.0), (56, 2.0), *invalid_neighbors]),
        (100, invalid_neighbors),
        (101, []),
        (57, []),
    ]


def _walk_lines(rng: random.Random) -> list[tuple]:
    paths = [rng.choices([*community, HUB], k=12) for community in COMMUNITIES * 30]
    paths += [
        range(500, 512),
        range(500, 512),
        range(525, 530),
        [4242],
        [LOWEST, HIGHEST],
    ]
    paths += [[*rng.choices(COMMUNITIES[0], k=1100), 4343], [700, 700]]
    lines = ["\t".join(map(str, path)) for path in paths]
    lines += [
        "",
        " \r",
        " 1  23\t\t1\t\r",
        "1\tx\t3",
        "1.5\t2",
        f"1\t{HIGHEST + 1}",
        "1\t-\t2",
    ]
    rows = [(line_no, 1 + line_no % 2 * 2, line) for line_no, line in enumerate(lines)]
    return [*rows, (len(lines), 8, "no walk in this batch")]


def _node_vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = []
    for batch_no, nodes_per_community in ((1, 8), (3, 14), (6, 11)):
        for community in COMMUNITIES:
            centroid = rng.normal(size=128)
            for node in community[:nodes_per_community]:
                rows.append((node, batch_no, list(centroid + rng.normal(0, 0.4, 128))))
    valid_vector = [float(value) for value in rng.integers(1, 9, 128)]
    invalid_vectors = [
        [0.0] * 128,
        valid_vector[1:],
        [],
        *([x, *valid_vector[1:]] for x in (math.nan, math.inf, None)),
    ]
    rows += [(node, 6, vector) for node, vector in enumerate(invalid_vectors)]
    rows += [
        (HUB, 6, valid_vector),
        (POPULAR, 6, valid_vector),
        (1, 3, valid_vector),
        (500, 1, valid_vector),
    ]
    return rows + rows[::9]


def _vector_lines() -> list[tuple]:
    def make_line(node: object, first_value: str, dimensions: int = 128) -> str:
        return f"{node}\t" + ",".join([first_value] + ["0.5"] * (dimensions - 1))

    lines = [
        make_line(1, "1"),
        make_line(1, "4.3E-05"),
        make_line(1, "NaN"),
        make_line(2, "-.5e1") + "\r",
        "",
    ]
    lines += [
        make_line(3, "1e39"),
        make_line(4, "1", 127),
        make_line(5, "1", 256),
        make_line("x", "1"),
        make_line(6, ""),
    ]
    lines += [
        make_line(7, "1").replace("\t", " "),
        make_line(8, "1f"),
        make_line(9, " 1"),
        make_line(LOWEST, "+2."),
    ]
    return [
        (line_no, 4 + line_no // len(lines), line)
        for line_no, line in enumerate(lines * 2)
    ]


def _node_labels() -> list[tuple]:
    interests = ["music", "sport", "Sport", "food", "music"]
    rows = [
        (node, interest)
        for interest, nodes in zip(interests, COMMUNITIES)
        for node in nodes[:12]
    ]
    return [
        *rows,
        *rows[::5],
        (101, "food"),
        (102, None),
        (113, None),
        (987654, "travel"),
    ]


def _progress_events() -> list[tuple]:
    reports = [(0, 10, 30_000, 1.5), (1, 0, 99_000, 0.0), (1, 20, 30_001, math.nan)]
    reports += [(2, 5, None, math.inf), (3, None, 7, 2.0)]
    return [
        *(("a", "progress", BASE_TIMESTAMP, *report) for report in reports * 2),
        ("a", "terminated", BASE_TIMESTAMP, None, None, None, None),
        ("A", "Progress", BASE_TIMESTAMP, 0, 10, 5, 1.0),
        ("b", "started", BASE_TIMESTAMP, None, None, None, None),
        ("c", "progress", BASE_TIMESTAMP, 0, 3, None, math.nan),
    ]
