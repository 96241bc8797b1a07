"""Near-duplicate embedding detection using an inverted file index with product quantisation (IVF-PQ) and exact reranking.

``radius`` is the Euclidean distance between two unit vectors at the cosine threshold. It bounds both index stages:

- If two such vectors are assigned to different inverted lists, one lies within half their distance of the boundary
  between those lists. Each vector therefore probes its own list and every list with a boundary that close.
- A quantised vector differs from the original by at most its quantisation error. A pair is therefore reranked unless
  its approximate (lookup table) distance exceeds the radius by more than that error.

Identical vectors are deduplicated first. Inverted lists and their queries are split into blocks, and a task processes
one tile (a block of each) at a time. It emits a link count and one edge per vector rather than all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from peakcast.functions.values import is_finite
from peakcast.llm.batches import (
    flatten_bytes,
    to_id_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_batches_by_rows,
)
from peakcast.llm.components import merge_roots, with_components
from peakcast.llm.frames import Save, hash_fraction, join_summary, scratch_tables
from peakcast.llm.quantizer import Quantizer
from peakcast.operators.joins import join_per_key
from peakcast.scratch import checkpoint_to_storage
from peakcast.session import create_literal_df

_ROUNDING_TOLERANCE = 1e-6
_SAMPLES_PER_LIST = 8
_CODE_SCHEMA = "home bigint, probes array<int>, code binary, error double"
_SEARCH_RESULT_SCHEMA = "digest string, id bigint, links bigint, root bigint"


@dataclass(frozen=True)
class IndexSettings:
    """Similarity threshold and IVF-PQ index parameters.

    In ``d`` dimensions, a pair at the threshold is typically ``radius / sqrt(d)`` apart across a given list boundary.
    Probing finds all pairs within ``probe_deviations`` times that distance. The default, infinity, guarantees full
    recall. A finite value probes fewer lists, but misses pairs that differ in only a few directions.

    The quantiser is fitted on a hash-based sample of at most ``sample_size`` vectors; all vectors are indexed. The
    number of inverted lists is the square root of the largest label's vector count, capped according to the sample size.
    """

    min_cosine: float = 0.98
    probe_deviations: float = inf
    subspaces: int = 8
    sample_size: int = 32_768
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_cosine < 1
            or min(self.subspaces, self.sample_size, self.block_rows) < 1
        ):
            raise ValueError(
                f"sizes must be positive, and min_cosine between 0 and 1: {self}"
            )

    @property
    def radius(self) -> float:
        return sqrt(2 - 2 * self.min_cosine) + _ROUNDING_TOLERANCE


def find_embedding_duplicates(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``, ``label``) row.

    Two rows are linked if they have the same label and dimension and their double-precision cosine similarity meets
    the threshold. ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is
    the smallest id in the connected component, and that vector is marked ``kept``. A row has no links if its id, label
    or vector is null, or if the vector is zero or contains a null or non-finite value.
    """
    keyed_df = _with_scope_and_digest(vectors)
    dedup_aggs = (
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    with scratch_tables(vectors.sparkSession, "embeddings") as save:
        distinct_df = save(
            keyed_df.filter(col("digest").isNotNull())
            .groupBy("digest", "scope")
            .agg(*dedup_aggs)
        )
        matches = _search_all(distinct_df, settings, save)
        # Subtract 1 to exclude each vector's self-match.
        link_counts = matches.groupBy("digest").agg(
            (F.sum("links") - 1).alias("n_links"), F.min("id").alias("first_copy")
        )
        with_counts = save(
            join_per_key(
                keyed_df.select("digest", "id"), link_counts, ["digest"], "left"
            )
        )
        edges = matches.select("id", "root").union(
            with_counts.select("id", "first_copy")
        )
        output_columns = (
            "id AS vec_id",
            "zeroifnull(n_links) AS n_links",
            "component_id",
            "kept",
        )
        return checkpoint_to_storage(
            with_components(with_counts, edges, save).selectExpr(*output_columns)
        )


def _with_scope_and_digest(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``scope`` and the deduplication hash ``digest``, which is null for invalid rows."""
    embedding = col("embedding")
    vec_id = col("vec_id").cast("bigint")
    all_finite = forall(embedding, lambda x: coalesce(is_finite(x), lit(False)))
    is_valid = (
        vec_id.isNotNull()
        & col("label").isNotNull()
        & all_finite
        & exists(embedding, lambda x: x != 0)
    )
    scope = concat_ws("/", size(embedding), col("label").cast("string"))
    digest = concat_ws(
        "/", *(F.hex(xxhash64(lit(seed), scope, embedding)) for seed in range(2))
    )
    return vectors.select(
        when(is_valid, digest).alias("digest"),
        scope.alias("scope"),
        vec_id.alias("id"),
        embedding,
    )


def _search_all(
    distinct_df: DataFrame, settings: IndexSettings, save: Save
) -> DataFrame:
    scope_sizes = distinct_df.groupBy("scope").count()
    num_scopes, num_vectors, max_scope_size = scope_sizes.agg(
        count("*"), F.sum("count"), F.max("count")
    ).first()
    if not num_scopes:
        return create_literal_df(distinct_df.sparkSession, [], _SEARCH_RESULT_SCHEMA)
    num_lists = max(
        min(isqrt(max_scope_size), settings.sample_size // _SAMPLES_PER_LIST), 1
    )
    quantizer = _fit_quantizer(distinct_df, num_vectors, num_lists, settings)
    encoded_df = save(
        distinct_df.mapInArrow(
            partial(_encode, quantizer, settings),
            f"{distinct_df.schema.toDDL()}, {_CODE_SCHEMA}",
        )
    )
    tiles = _assign_tiles(
        encoded_df, settings.block_rows, num_scopes * num_lists
    ).groupBy("scope", "list", "row", "column")
    return save(
        tiles.applyInArrow(
            lambda tile: _search_tile(quantizer, settings, tile), _SEARCH_RESULT_SCHEMA
        )
    )


def _normalize_vectors(embeddings: pa.ListArray, dimension: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or zero-pad to ``dimension``. Resizing never increases pairwise distances."""
    values = embeddings.flatten().to_numpy().astype(float)
    lengths = pc.list_value_length(embeddings).to_numpy()
    row_indices = lengths_to_parent_indices(lengths)
    offsets = lengths_to_offsets(lengths)[:-1]
    values = values / np.maximum.reduceat(np.abs(values), offsets)[row_indices]
    values /= np.sqrt(np.add.reduceat(np.square(values), offsets))[row_indices]
    column_indices = np.arange(len(values)) - offsets[row_indices]
    in_bounds = column_indices < dimension
    normalized = np.zeros((len(lengths), dimension))
    normalized[row_indices[in_bounds], column_indices[in_bounds]] = values[in_bounds]
    return normalized


def _fit_quantizer(
    distinct_df: DataFrame, num_vectors: int, num_lists: int, settings: IndexSettings
) -> Quantizer:
    sampled_df = distinct_df.filter(
        hash_fraction("digest") < (1.25 * settings.sample_size + 64) / num_vectors
    )
    sample = (
        sampled_df.orderBy("digest")
        .limit(settings.sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    dimension = int(np.median(pc.list_value_length(sample)))
    return Quantizer.fit(
        _normalize_vectors(sample, dimension), num_lists, settings.subspaces
    )


def _encode(
    quantizer: Quantizer, settings: IndexSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_rows(batches):
        vectors = _normalize_vectors(batch["embedding"], quantizer.dimension)
        radius_fraction = min(settings.probe_deviations / sqrt(quantizer.dimension), 1)
        assigned_lists, probe_mask = quantizer.probe(
            vectors, settings.radius, radius_fraction
        )
        codes, errors = quantizer.encode(vectors, assigned_lists)
        probes = to_id_lists(
            np.nonzero(probe_mask)[1], lengths_to_offsets(probe_mask.sum(axis=1))
        )
        index_columns = {
            "home": assigned_lists,
            "probes": probes,
            "code": [code.tobytes() for code in codes],
            "error": errors,
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | index_columns
        )


def _assign_tiles(encoded_df: DataFrame, block_rows: int, max_lists: int) -> DataFrame:
    """Hash-partition each inverted list into a tile grid: ``probing`` vectors by row, ``stored`` vectors by column."""
    probes_df = encoded_df.withColumn("list", explode("probes"))
    is_assigned_list = col("list") == col("home")
    size_aggs = (
        ceil(count("*") / block_rows).alias("rows"),
        ceil(count_if(is_assigned_list) / block_rows).alias("columns"),
    )
    grid_sizes = (
        probes_df.groupBy("scope", "list").agg(*size_aggs).filter(col("columns") > 0)
    )
    assigned_row, assigned_column = (
        pmod(xxhash64("digest"), col(size_column))
        for size_column in ("rows", "columns")
    )
    tile_rows = when(is_assigned_list, sequence(lit(0), col("rows") - 1)).otherwise(
        array(assigned_row)
    )
    tile_columns = when(col("probing"), sequence(lit(0), col("columns") - 1)).otherwise(
        array(assigned_column)
    )
    return (
        join_summary(probes_df, grid_sizes, ["scope", "list"], max_lists)
        .withColumn("row", explode(tile_rows))
        .withColumn("probing", col("row") == assigned_row)
        .withColumn("column", explode(tile_columns))
        .withColumn("stored", is_assigned_list & (col("column") == assigned_column))
    )


def _search_tile(
    quantizer: Quantizer, settings: IndexSettings, tile: pa.Table
) -> pa.Table:
    """Return the partial link count and smallest connected id for each vector with links in the tile."""
    probing = tile.filter(tile["probing"])
    stored = tile.filter(tile["stored"])
    left, right = _find_similar_pairs(quantizer, settings, probing, stored)
    # To avoid double counting, a match counts for the stored vector only if its own probes won't find the same pair.
    probes = stored["probes"].combine_chunks()
    probe_mask = np.zeros((len(stored), len(quantizer.centres)), bool)
    probe_mask[
        lengths_to_parent_indices(pc.list_value_length(probes).to_numpy()),
        probes.flatten().to_numpy(),
    ] = True
    is_one_way = ~probe_mask[right, probing["home"].to_numpy()[left]]
    combined = pa.concat_tables([probing, stored])
    right = right + len(probing)
    copies = combined["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(combined)) + np.bincount(
        right[is_one_way], copies[left[is_one_way]], len(combined)
    )
    ids, nodes = np.unique(combined["id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    merge_roots(roots, nodes[left], nodes[right])
    result = {
        "digest": combined["digest"],
        "id": combined["id"],
        "links": link_counts.astype(int),
        "root": ids[roots[nodes]],
    }
    return pa.table(result).filter((link_counts > 0) | (roots[nodes] != nodes))


def _find_similar_pairs(
    quantizer: Quantizer, settings: IndexSettings, probing: pa.Table, stored: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs that pass both the approximate distance filter and the exact cosine check."""
    if not (len(probing) and len(stored)):
        return np.empty(0, int), np.empty(0, int)
    queries = probing["embedding"].combine_chunks()
    targets = stored["embedding"].combine_chunks()
    codes = flatten_bytes(stored["code"].combine_chunks())[0].reshape(len(stored), -1)
    distances = quantizer.coded_distances(
        _normalize_vectors(queries, quantizer.dimension),
        stored["home"][0].as_py(),
        codes,
    )
    is_candidate = distances <= settings.radius + stored["error"].to_numpy()
    query_indices = np.flatnonzero(is_candidate.any(axis=1))
    target_indices = np.flatnonzero(is_candidate.any(axis=0))
    dimension = len(queries[0])
    cosines = (
        _normalize_vectors(queries.take(query_indices), dimension)
        @ _normalize_vectors(targets.take(target_indices), dimension).T
    )
    left, right = np.nonzero(
        is_candidate[np.ix_(query_indices, target_indices)]
        & (cosines >= settings.min_cosine)
    )
    return query_indices[left], target_indices[right]
