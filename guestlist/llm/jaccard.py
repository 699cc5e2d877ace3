"""Near-duplicate detection with an exact Jaccard join of word shingles.

Implements the grouped prefix join (Bouros, Ge and Mamoulis, 2012).

Text is split on ASCII whitespace and A-Z is lowercased. Each text is represented by its set of distinct shingles of
``shingle_words`` words, as 64-bit hashes. A shorter text is a single shingle; a null or blank text has none and matches
nothing. Two rows are linked when their Jaccard similarity is at least ``min_percent`` percent.

1. Exact duplicates are collapsed, and each text's shingles are sorted by corpus frequency.
2. Sets are bucketed into *families* of likely near duplicates, and families are partitioned into *tiles* of bounded
   size. This only affects how the work is distributed, never the result.
3. Sets with the same size and prefix are grouped. A self-join on the group prefixes yields the candidate tile pairs.
4. For each tile pair, pairs of groups are filtered, expanded and verified, then aggregated within the task.

The full list of pairs is never materialized, so a very large cluster is spread over many normal-sized tasks. Pairwise
comparison is skipped within its *core*: the sets close enough to its centre that the triangle inequality guarantees
they are all linked.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize, repartition_across_cores
from guestlist.llm.arrays import RaggedArray
from guestlist.llm.frames import (
    nest_columns,
    broadcast_if_small,
    column,
    prepare_udf_text,
    unnest_columns,
)
from guestlist.llm.shingles import join_tiles, build_shingle_sets, compute_signatures
from guestlist.llm.tally import store_blocks, count_hashes, map_with_hash_counts
from guestlist.operators.combine import join_skewed
from guestlist.operators.graphs import connected_components
from guestlist.session import rows_per_task

_DIGEST_ROW_BYTES = 96
# Minimum weight of a set, in shingles. This bounds the number of sets per tile.
_MIN_SET_WEIGHT = 256


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return the id, ``n_shingles``, ``component_id`` and ``n_links`` of every row.

    ``component_id`` is the smallest non-null id in the row's connected component, including its own. ``n_links`` is
    the number of other rows it is directly linked to. Duplicate rows are linked like any identical texts; sharing only
    an id does not link rows. Other columns are ignored.
    """
    row_digests, text_clusters = _cluster_texts(
        docs, shingle_words, min_percent, id_col, text_col
    )
    clustered = join_skewed(
        row_digests,
        text_clusters.select("digest", "size", "component_id", "n_links"),
        "digest",
    )
    component_id = (
        F.when(F.col("n_links") > 0, F.col("component_id"))
        .otherwise(F.col("id"))
        .alias("component_id")
    )
    return clustered.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component_id,
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster: the one with the smallest id, with all its columns.

    Rows without words match nothing and are always kept.
    """
    _, text_clusters = _cluster_texts(
        docs, shingle_words, min_percent, id_col, text_col
    )
    linked = materialize(
        text_clusters.where("n_links > 0").select("digest", "component_id", "is_first")
    )
    linked = broadcast_if_small(linked, _DIGEST_ROW_BYTES)
    rows = nest_columns(docs, id=column(id_col), digest=_text_digest(text_col))
    canonical = rows.join(linked, "digest").where(
        F.col("is_first") & F.col("id").eqNullSafe(F.col("component_id"))
    )
    return unnest_columns(rows.join(linked, "digest", "left_anti")).union(
        unnest_columns(canonical.dropDuplicates(["digest"]))
    )


def _text_digest(text_col: str) -> Column:
    return F.md5(F.coalesce(column(text_col).cast("string"), F.lit("")))


def _cluster_texts(
    docs: DataFrame, shingle_words: int, min_percent: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``id`` and ``digest`` of every row, and the clustering results for each distinct text."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    text = prepare_udf_text(docs.sparkSession, text_col)
    keyed_docs = docs.select(
        column(id_col).alias("id"),
        _text_digest(text_col).alias("digest"),
        text.alias("text"),
    )
    row_digests = materialize(keyed_docs.drop("text"))
    signatures = materialize(
        _build_signature_sets(
            _deduplicate_texts(keyed_docs, row_digests), shingle_words, min_percent
        )
    )
    sets = _assign_tiles(signatures.where("prefix_length > 0"), min_percent)
    links = materialize(
        _find_tile_links(sets, min_percent).unionByName(_find_core_links(sets))
    )

    edges = links.where("digest != root").selectExpr("digest AS a", "root AS b")
    texts = (
        signatures.select("digest", "id", "copies", "size")
        .join(
            links.groupBy("digest").agg(F.sum("links").alias("links")), "digest", "left"
        )
        .join(
            connected_components(edges).withColumnRenamed("node", "digest"),
            "digest",
            "left",
        )
        .withColumn("component", F.coalesce("component", "digest"))
    )
    texts = materialize(texts)
    canonical_digest = F.min_by(
        "digest", F.struct(F.col("id").isNull(), "id", "digest")
    )
    components = texts.groupBy("component").agg(
        F.min("id").alias("component_id"), canonical_digest.alias("first")
    )
    n_links = F.when(
        F.col("size") > 0, F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    ).otherwise(0)
    result_cols = {"n_links": n_links, "is_first": F.col("digest") == F.col("first")}
    return row_digests, join_skewed(texts, components, "component").withColumns(
        result_cols
    )


def _deduplicate_texts(keyed_docs: DataFrame, row_digests: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its smallest ``id`` and ``copies`` count. Only duplicates are shuffled."""
    duplicate_digests = materialize(
        row_digests.groupBy("digest").count().where("count > 1").select("digest")
    )
    duplicate_digests = broadcast_if_small(duplicate_digests, _DIGEST_ROW_BYTES)
    aggregations = (
        F.min("id").alias("id"),
        F.first("text").alias("text"),
        F.count("*").alias("copies"),
    )
    deduplicated = (
        keyed_docs.join(duplicate_digests, "digest", "left_semi")
        .groupBy("digest")
        .agg(*aggregations)
    )
    return deduplicated.unionByName(
        keyed_docs.join(duplicate_digests, "digest", "left_anti").withColumn(
            "copies", F.lit(1)
        )
    )


def _build_signature_sets(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Shingle the distinct texts and apply `compute_signatures` to each set."""

    def hash_shingles(batch: pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
        return build_shingle_sets(batch["text"], shingle_words), np.ones(
            len(batch), bool
        )

    def build_signatures(
        batch: pa.RecordBatch, sets: RaggedArray, frequencies: np.ndarray
    ) -> pa.Table:
        passthrough_cols = {name: batch[name] for name in ("digest", "id", "copies")}
        return pa.table(
            passthrough_cols | compute_signatures(sets, frequencies, min_percent)
        )

    blocks = store_blocks(texts)
    schema = (
        f"digest string, id {texts.schema['id'].dataType.simpleString()}, copies bigint, size bigint,"
        " prefix_length int, prefix_key bigint, anchor bigint, typicality double, shared array<bigint>"
    )
    # Prefix filtering is correct under any consistent ordering, so occasionally overestimating a frequency is safe.
    return map_with_hash_counts(
        blocks,
        count_hashes(blocks, hash_shingles, np.uint32),
        hash_shingles,
        build_signatures,
        schema,
    )


def _assign_tiles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Add ``weight``, ``family`` and ``tile`` to each set. The ``core`` of a skewed anchor gets its own family."""
    sets = sets.withColumn(
        "weight", F.greatest(F.size("shared"), F.lit(_MIN_SET_WEIGHT))
    )
    n_tiles = F.least(
        F.ceil(F.sum("weight") / rows_per_task(sets.sparkSession)), F.count("*")
    )
    centre_digest = F.max(F.struct("typicality", "digest"))["digest"]
    skewed_anchors = (
        sets.groupBy("anchor")
        .agg(n_tiles.alias("tiles"), centre_digest.alias("digest"))
        .where("tiles > 1")
    )
    skewed_anchors = broadcast_if_small(
        materialize(skewed_anchors.drop("anchor")), _DIGEST_ROW_BYTES
    )
    centres = materialize(
        sets.join(skewed_anchors, "digest").select(
            "anchor", "tiles", F.col("shared").alias("centre")
        )
    )
    sets = sets.join(
        broadcast_if_small(centres, 64 + 8 * F.size("centre")), "anchor", "left"
    )

    # Jaccard distance is a metric, so any two sets within half the distance threshold of the centre are linked.
    overlap = F.size(F.array_intersect("centre", "shared")).cast("long")
    is_core = (300 + min_percent) * overlap >= (100 + min_percent) * (
        F.col("size") + F.size("centre")
    )
    salt = F.pmod(F.xxhash64("digest"), F.coalesce("tiles", F.lit(1)))
    return (
        sets.withColumn("core", F.coalesce(is_core, F.lit(False)))
        .withColumn("family", F.xxhash64("anchor", "core"))
        .withColumn("tile", F.xxhash64("family", salt))
        .drop("centre", "tiles")
    )


def _find_candidate_tile_pairs(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the distinct tile pairs (``a``, ``b``) containing groups that pass the prefix and positional filters."""
    prefix = F.slice("shared", 1, F.col("prefix_length")).alias("prefix")
    groups = sets.select(
        "family", "core", "tile", "size", F.size("shared").alias("n_shared"), prefix
    ).distinct()
    # Positional filter: only shingles from the first common one onwards can contribute to the intersection of two
    # sets. This gives an upper bound on the size of a matching set (the "reach" column).
    max_match_size = (F.col("n_shared") - F.col("pos")).cast("long") * (
        100 + min_percent
    ) / min_percent - F.col("size")
    postings = (
        groups.select("*", F.posexplode("prefix").alias("pos", "shingle"))
        .groupBy("shingle", "family", "core")
        .agg(
            F.collect_set("tile").alias("tiles"),
            F.min("size").alias("size"),
            F.max(max_match_size).alias("reach"),
        )
    )
    join_condition = F.expr(
        "a.shingle = b.shingle AND (a.family < b.family OR a.family = b.family AND NOT (a.core AND b.core))"
        " AND a.size <= b.reach AND b.size <= a.reach"
    )
    candidates = postings.alias("a").join(postings.alias("b"), join_condition)
    candidates = candidates.select(
        F.sort_array("a.tiles").alias("a"), F.sort_array("b.tiles").alias("b")
    ).distinct()
    pairs = repartition_across_cores(
        candidates.withColumn("a", F.explode("a")), "a"
    ).withColumn("b", F.explode("b"))
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_tile_links(sets: DataFrame, min_percent: int) -> DataFrame:
    """Run `join_tiles` on all candidate tile pairs.

    The smaller tile of each pair (``guest``) is shuffled to the larger one (``host``). A host with many guests is
    replicated across enough salt buckets (``lane``) to bound the total guest weight per task.
    """
    weights = materialize(sets.groupBy("tile").agg(F.sum("weight").alias("weight")))
    pairs = _find_candidate_tile_pairs(sets, min_percent)
    for side in "ab":
        pairs = pairs.join(
            weights.select(
                F.col("tile").alias(side),
                F.struct("weight", "tile").alias(f"at_{side}"),
            ),
            side,
        )
    assignments = pairs.select(
        F.greatest("at_a", "at_b")["tile"].alias("host"),
        F.least("at_a", "at_b").alias("guest"),
    )
    assignments = materialize(assignments)
    n_buckets = F.least(
        F.ceil(F.sum("guest.weight") / (2 * rows_per_task(sets.sparkSession))),
        F.count("*"),
    )
    routes = (
        join_skewed(
            assignments,
            assignments.groupBy("host").agg(n_buckets.alias("lanes")),
            "host",
        )
        .withColumn("tile", F.explode(F.array("host", "guest.tile")))
        .groupBy("tile", "host", F.pmod("guest.tile", "lanes").alias("lane"))
        .agg(F.bool_or(F.col("tile") == F.col("guest.tile")).alias("is_guest"))
    )
    members = sets.select(
        "tile", "digest", "copies", "size", "prefix_length", "prefix_key", "shared"
    )
    task_groups = repartition_across_cores(
        members.join(routes, "tile"), "host", "lane"
    ).groupBy("host", "lane")
    return task_groups.applyInArrow(
        lambda table: join_tiles(table, min_percent),
        "digest string, root string, links bigint",
    )


def _find_core_links(sets: DataFrame) -> DataFrame:
    """Return the links within each core, using the output schema of `join_tiles`."""
    members = sets.where("core").select("family", "digest", "copies")
    cores = members.groupBy("family").agg(
        F.min("digest").alias("root"), F.sum("copies").alias("rows")
    )
    return join_skewed(members, cores, "family").select(
        "digest", "root", (F.col("rows") - F.col("copies")).alias("links")
    )
