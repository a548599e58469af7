"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are collapsed into a single text before the join.
2. Texts that share a MinHash band with any other are partitioned into *tiles* of bounded size, so
   that most texts in a bucket are co-located. Only tiles that share a bucket are paired.
3. A task prunes the candidate pairs of each tile pair using only their signatures.
4. Texts are fetched only for the remaining candidates, which are verified exactly.

Any two texts are compared in only one tile pair, so every link is counted once. No step produces
a row per text pair: tasks exchange bitmaps, and return link counts and a spanning forest.

A large group of near duplicates would still produce many tile pairs, so each of its texts is first
compared with the group's centroid. Texts that are close enough provably form a *clique*, and their
links are counted without pairwise comparison.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meander.llm.minhash import (
    JoinParams,
    find_clique_around,
    find_connected_groups,
    find_majority_shingles,
    find_candidate_pairs,
    shingles,
    compute_signatures,
    pairwise_jaccard,
)
from meander.llm.words import map_texts, make_struct_array, text_or_empty
from meander.operators.contraction import connected_components
from meander.operators.skew import attach, with_group_totals
from meander.session import get_full_parallelism, pickle_modules_by_value
from meander.sources.scratch import Stored, scratch_scope, store

_TILE_PAIR_KEYS = ["low", "high"]
# For a group with at least this many tiles, finding its large clusters first reduces total work.
_LARGE_GROUP_TILES = 8
# Minimum size of a hot bucket. Texts within _MERGE_ITERATIONS hops of one share a home bucket.
_HOT_BUCKET_TEXTS = 16
_MERGE_ITERATIONS = 3


@dataclass(frozen=True)
class TileSize:
    """Approximate limits on the texts and shingles per tile. These do not affect the results."""

    texts: int = 512
    shingles: int = 500_000


def cluster_near_duplicates(
    docs: DataFrame,
    params: JoinParams = JoinParams(),
    tile_size: TileSize = TileSize(),
    with_best: bool = False,
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, class_id, class_size, n_links) per document.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    duplicates. A cluster is a connected component of these links, and ``class_id`` is its smallest
    id. ``with_best`` adds ``best_similarity``, the highest similarity among a document's links,
    which requires comparing texts even within a clique.

    A text shorter than a shingle counts as one shingle. Null texts and texts without words have no
    links. Rows with the same id are treated as one document, using the text with the smallest MD5.
    Rows with a null id are excluded. Other columns are ignored.
    """
    with scratch_scope(docs.sparkSession):
        join = _SimilarityJoin(docs, params, tile_size)
        if with_best or (cliques := join.cliques()) is None:
            links = join.links()
        else:
            clique_links = cliques.selectExpr(
                "text_id", "component AS root", "links", "NULL AS best"
            )
            links = join.links(known=cliques).unionByName(clique_links)
        aggregates = [F.sum("links").alias("links"), F.max("best").alias("best")]
        link_stats = (
            links.groupBy("text_id")
            .agg(*aggregates)
            .join(_find_text_components(links), "text_id")
        )
        clustered = join.texts.join(link_stats, "text_id", "left").selectExpr(
            "digest",
            "copies",
            "coalesce(component, text_id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "if(copies > 1, 1D, best) AS best_similarity",
        )
        clustered = store(clustered.where("n_links > 0"))
        with_sizes = with_group_totals(
            clustered, ["class_id"], class_size=F.sum("copies")
        )
        result = attach(join.members, with_sizes, ["digest"], "left").selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(class_size, 1) AS class_size",
            "coalesce(n_links, 0) AS n_links",
            *(["best_similarity"] if with_best else []),
        )
        return store(result).outliving_scope().frame


def drop_near_duplicates(
    docs: DataFrame, params: JoinParams = JoinParams(), tile_size: TileSize = TileSize()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    If several rows have that id and text, one is kept. Rows with a null id belong to no cluster and
    are always kept.

    Clusters are the same as in ``cluster_near_duplicates``. Link counts are not needed, so texts
    already known to share a cluster are not compared, and a very large group of near duplicates
    takes roughly linear time. If ids are unique, rows are removed by an anti join on id, which
    avoids a shuffle when few enough rows are dropped.
    """
    with scratch_scope(docs.sparkSession):
        join = _SimilarityJoin(docs, params, tile_size)
        if (initial_links := join.links_in_crowds()) is None:
            links = join.links()
        else:
            links = join.links(known=_find_text_components(initial_links)).union(
                initial_links
            )
        duplicates = _find_text_components(links).where("text_id > component")
        representatives = join.texts.join(duplicates, "text_id", "anti").select(
            "text_id", "digest"
        )
        empty_docs = join.members.frame.where("n_shingles = 0").select(
            "doc_id", "digest"
        )
        keys_to_keep = empty_docs.union(representatives)
        if join.has_repeated_ids:
            deduplicated = _select_matching_docs(
                docs, store(keys_to_keep).outliving_scope()
            )
            return deduplicated.unionByName(docs.where(F.col("doc_id").isNull()))
        ids_to_drop = join.members.frame.join(keys_to_keep, "doc_id", "anti").select(
            "doc_id"
        )
        ids_to_drop = store(ids_to_drop).outliving_scope().for_join()
        return docs.join(ids_to_drop, docs["doc_id"] == ids_to_drop["doc_id"], "anti")


class _SimilarityJoin:
    """The materialized intermediate tables of one similarity join.

    ``members`` holds each document's digest. ``texts`` holds each distinct text that has words,
    keyed by its smallest document id. A text's home bucket (``home``) is the minimum id hash among
    the texts it shares a bucket with, so the texts of a large bucket map to few home buckets.
    """

    def __init__(
        self, docs: DataFrame, params: JoinParams, tile_size: TileSize
    ) -> None:
        self._docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
        self._params = params
        self._tile = tile_size
        self.members, self.texts = _deduplicate_texts(self._docs, params)
        self.has_repeated_ids = self.members.metrics["repeated"] > 0
        collisions = store(_collisions(self.texts, params), busy=F.count_if("is_busy"))
        self._collisions = collisions.frame
        home_buckets = _assign_home_buckets(collisions)
        self._tiled = self._dealt(
            home_buckets.join(self.texts, "text_id"), F.lit(None).cast("bigint")
        )

    def links(self, known: DataFrame | None = None) -> DataFrame:
        """Find all links, except those within a ``known`` component large enough to fill a tile."""
        tiled = self._tiled.frame
        if known is not None:
            large_component = F.when(
                F.col("component_size") >= self._tile.texts, F.col("component")
            )
            tiled = self._dealt(
                tiled.join(known, "text_id", "left"), large_component
            ).frame
        bucket_tiles = self._collisions.join(tiled, "text_id").select(
            "bucket", "tile", "label"
        )
        low, high = (
            bucket_tiles.distinct().toDF("bucket", side, f"{side}_label")
            for side in _TILE_PAIR_KEYS
        )
        tile_pairs = low.join(high, "bucket").where(
            "low <= high AND (low_label = high_label) IS NOT TRUE"
        )
        return self._compared(tiled, tile_pairs)

    def links_in_crowds(self) -> DataFrame | None:
        """Return the links to each large group's first tile, or ``None`` if no group is large."""
        if not self._tiled.metrics["crowded"]:
            return None
        tiled = self._tiled.frame.where(F.col("tiles") >= _LARGE_GROUP_TILES)
        first_tile = _tile(F.lit(0))
        tile_pairs = tiled.select(
            F.least("tile", first_tile), F.greatest("tile", first_tile)
        ).toDF(*_TILE_PAIR_KEYS)
        return self._compared(tiled, tile_pairs)

    def cliques(self) -> DataFrame | None:
        """Return (text_id, component, component_size, links) for cliques that fill a tile.

        Each large group has at most one. Returns ``None`` if there are no large groups.
        """
        if not self._tiled.metrics["crowded"]:
            return None
        large_groups = self._tiled.where(F.col("tiles") >= _LARGE_GROUP_TILES)
        large_groups = large_groups.select(
            "group", "tile", "text_id", "digest", "copies"
        )
        clique_members = store(
            _find_central_cliques(
                store(self._with_texts(large_groups)).frame, self._params
            )
        )
        aggregates = {"component": F.min("text_id"), "component_size": F.count("*")}
        with_totals = with_group_totals(
            clique_members, ["group"], documents=F.sum("copies"), **aggregates
        )
        large_cliques = with_totals.where(F.col("component_size") >= self._tile.texts)
        return store(
            large_cliques.selectExpr(
                "text_id", *aggregates, "documents - copies AS links"
            )
        ).frame

    def _dealt(self, texts: DataFrame, label: Column) -> Stored:
        """Partition each (home, label) group evenly across as many ``tiles`` as it needs."""
        labelled = store(
            texts.select(*self.texts.columns, "home", label.alias("label"))
        )
        weight = F.greatest(
            "n_shingles", F.lit(self._tile.shingles // self._tile.texts)
        )
        n_tiles = F.ceil(F.sum(weight) / self._tile.shingles)
        grouped = labelled.select("*", F.xxhash64("home", "label").alias("group"))
        with_tile_counts = with_group_totals(grouped, ["group"], tiles=n_tiles)
        tiled = with_tile_counts.withColumn(
            "tile", _tile(F.pmod(F.xxhash64("digest"), "tiles"))
        )
        return store(tiled, crowded=F.count_if(F.col("tiles") >= _LARGE_GROUP_TILES))

    def _compared(self, tiled: DataFrame, tile_pairs: DataFrame) -> DataFrame:
        tile_col = F.explode(F.array_distinct(F.array(*_TILE_PAIR_KEYS)))
        pairs_by_tile = (
            tile_pairs.select(_TILE_PAIR_KEYS).distinct().withColumn("tile", tile_col)
        )
        signatures = tiled.select("tile", "text_id", "digest", "copies", "signature")
        candidates = _prune_candidates(
            signatures.join(pairs_by_tile, "tile"), self._params
        )
        return store(
            _verify_candidates(self._with_texts(candidates), self._params)
        ).frame

    def _with_texts(self, rows: Stored) -> DataFrame:
        """Join in each row's text by ``text_id`` and drop its ``digest``."""
        docs = self._docs
        if self.has_repeated_ids:
            docs = _select_matching_docs(
                docs, rows.renamed(doc_id="text_id", digest="digest")
            )
        texts = docs.withColumnRenamed("doc_id", "text_id")
        return rows.for_join().drop("digest").join(texts, "text_id")


def _tile(tile_index: Column) -> Column:
    return F.xxhash64("group", tile_index.cast("bigint"))


def _find_text_components(links: DataFrame) -> DataFrame:
    """Return (text_id, component, component_size) for each text that has links."""
    edges = links.selectExpr("text_id AS src", "root AS dst")
    return connected_components(edges).withColumnRenamed("node_id", "text_id")


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty()))


def _select_matching_docs(docs: DataFrame, doc_keys: Stored) -> DataFrame:
    """Return one full document row for each (doc_id, digest) in ``doc_keys``."""
    keyed = docs.select(
        "doc_id", _text_digest().alias("digest"), F.struct("*").alias("row")
    )
    join_keys = ["doc_id", "digest"]
    matched = keyed.join(doc_keys.select(*join_keys).for_join(), join_keys, "semi")
    window = Window.partitionBy(join_keys).orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    return (
        matched.withColumn("copy", F.row_number().over(window))
        .where("copy = 1")
        .select("row.*")
    )


def _deduplicate_texts(docs: DataFrame, params: JoinParams) -> tuple[Stored, DataFrame]:
    """Collapse exact duplicates, returning the members and their distinct texts that have words.

    Members are (doc_id, digest, n_shingles, is_repeated). Distinct texts are
    (digest, text_id, copies, n_shingles, signature).
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, counts = shingles(texts, params.shingle_words)
        signatures = compute_signatures(hashes, counts, params)
        return make_struct_array(
            n_shingles=counts, signature=_matrix_to_binary(signatures)
        )

    sketch_col = map_texts(
        compute_sketches, "n_shingles bigint, signature binary", 1 << 18
    ).alias("sketch")
    rows = docs.select(
        F.col("doc_id").cast("bigint"), _text_digest().alias("digest"), sketch_col
    )
    sketches = store(rows.select("doc_id", "digest", "sketch.*")).frame
    canonical_text = F.min(F.struct("digest", "n_shingles")).alias("text")
    by_id = sketches.groupBy("doc_id").agg(
        canonical_text, (F.count("*") > 1).alias("is_repeated")
    )
    members = store(
        by_id.select("doc_id", "text.*", "is_repeated"),
        repeated=F.count_if("is_repeated"),
    )
    copy_counts = members.frame.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("copies")
    )
    signatures = (
        sketches.where("n_shingles > 0").drop("doc_id").dropDuplicates(["digest"])
    )
    return members, store(copy_counts.join(signatures, "digest")).frame


def _collisions(texts: DataFrame, params: JoinParams) -> DataFrame:
    """Return (bucket, text_id, first, is_busy) for texts that share an LSH bucket.

    ``first`` is the minimum text id hash in the bucket, and ``is_busy`` marks hot buckets.
    """
    band_bytes = 2 * params.band_width
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    bands = texts.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(params.bands - 1)))
    )
    bands = bands.select("text_id", F.xxhash64("band", band_values).alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.min(F.xxhash64("text_id")).alias("first"), F.count("*").alias("texts")
    )
    is_hot = (F.col("texts") >= _HOT_BUCKET_TEXTS).alias("is_busy")
    return attach(
        bands, buckets.where("texts > 1").select("bucket", "first", is_hot), ["bucket"]
    )


def _assign_home_buckets(collisions: Stored) -> DataFrame:
    """Return (text_id, home), propagating the minimum ``home`` to texts in or near hot buckets.

    Loosely similar near duplicates each share only a few buckets with their original. Without
    merging, they would be spread over many small home buckets and as many nearly empty tiles, and
    every text would be loaded once for each of those tiles.
    """
    min_home = F.min("home").alias("home")
    members = collisions.frame.withColumnRenamed("first", "home")
    home_buckets = members.groupBy("text_id").agg(min_home)
    if not collisions.metrics["busy"]:
        return home_buckets
    merged = members.where("is_busy").groupBy("text_id").agg(min_home)
    bucket_texts = collisions.select("bucket", "text_id")
    for _ in range(_MERGE_ITERATIONS):
        bucket_minimums = (
            bucket_texts.frame.join(merged, "text_id").groupBy("bucket").agg(min_home)
        )
        merged = (
            attach(bucket_texts, bucket_minimums, ["bucket"])
            .groupBy("text_id")
            .agg(min_home)
        )
    joined = home_buckets.join(merged.toDF("text_id", "shared_home"), "text_id", "left")
    return joined.selectExpr("text_id", "coalesce(shared_home, home) AS home")


def _find_central_cliques(large_groups: DataFrame, params: JoinParams) -> DataFrame:
    """Return (group, text_id, copies) for each group's clique around its first tile's centroid."""
    output_cols = ["group", "text_id", "copies"]

    def compute_centroid(rows: pa.Table) -> pa.Table:
        centroid = find_majority_shingles(
            rows["text"].combine_chunks(), params.shingle_words
        )
        return pa.table(
            {"group": rows["group"][:1], "centre": _matrix_to_binary(centroid[None])}
        )

    def select_clique_members(rows: pa.Table, centroids: pa.Table) -> pa.Table:
        centroid = np.frombuffer(b"".join(centroids["centre"].to_pylist()), np.uint64)
        in_clique = find_clique_around(centroid, rows["text"].combine_chunks(), params)
        return rows.select(output_cols).filter(in_clique)

    first_tiles = large_groups.where(F.col("tile") == _tile(F.lit(0))).groupBy("group")
    centroids = first_tiles.applyInArrow(
        compute_centroid, "group bigint, centre binary"
    )
    tile_centroids = store(
        attach(large_groups.select("group", "tile").distinct(), centroids, ["group"])
    ).frame
    cogrouped = large_groups.groupBy("tile").cogroup(tile_centroids.groupBy("tile"))
    return cogrouped.applyInArrow(
        select_clique_members, large_groups.select(output_cols).schema
    )


def _prune_candidates(signatures: DataFrame, params: JoinParams) -> Stored:
    """Keep the texts in a candidate pair, each with a bitmap of partners indexed by ``place``."""
    passthrough_cols = [*_TILE_PAIR_KEYS, "text_id", "digest", "copies"]

    def prune(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("tile")
        split = np.count_nonzero(rows["tile"].to_numpy() == rows["low"].to_numpy())
        is_candidate = find_candidate_pairs(
            _binary_to_matrix(rows["signature"], np.uint16), split, params
        )
        indices = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
        partners = _matrix_to_binary(
            np.packbits(is_candidate[indices][:, indices], axis=1)
        )
        candidates = rows.select(passthrough_cols).take(indices)
        positions = pa.array(np.arange(len(indices)))
        return candidates.append_column("place", positions).append_column(
            "partners", partners
        )

    schema = f"{signatures.select(passthrough_cols).schema.toDDL()}, place bigint, partners binary"
    return store(_group_by_tile_pair(signatures).applyInArrow(prune, schema))


def _verify_candidates(candidates: DataFrame, params: JoinParams) -> DataFrame:
    """Verify candidate pairs by their exact Jaccard similarity.

    Returns (text_id, root, links, best) for each text and tile pair in which it has a link.
    """

    def verify(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        ids = rows["text_id"].to_numpy()
        texts = rows["text"].combine_chunks()
        is_candidate = np.unpackbits(
            _binary_to_matrix(rows["partners"], np.uint8), axis=1, count=len(ids)
        )
        similarity = np.zeros(is_candidate.shape)
        for group in find_connected_groups(is_candidate > 0):
            similarity[np.ix_(group, group)] = pairwise_jaccard(
                texts.take(group), params.shingle_words
            )
        similarity *= is_candidate | is_candidate.T
        adjacency = similarity >= params.threshold

        roots = ids.copy()
        for group in find_connected_groups(adjacency):
            roots[group] = ids[group].min()
        link_counts = adjacency @ rows["copies"].to_numpy()
        columns = {
            "text_id": ids,
            "root": roots,
            "links": link_counts,
            "best": similarity.max(axis=1),
        }
        return pa.table(columns).filter(link_counts > 0)

    schema = "text_id bigint, root bigint, links bigint, best double"
    return _group_by_tile_pair(candidates).applyInArrow(verify, schema)


def _group_by_tile_pair(df: DataFrame) -> GroupedData:
    """Group by tile pair, repartitioning explicitly to use all cores.

    Spark would otherwise coalesce partitions by byte size, which greatly underestimates this work.
    """
    return df.repartition(
        get_full_parallelism(df.sparkSession), *_TILE_PAIR_KEYS
    ).groupBy(_TILE_PAIR_KEYS)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _binary_to_matrix(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


pickle_modules_by_value(__name__)
