"""Group near-duplicate documents without enumerating all pairs in each LSH bucket.

1. Collapse documents with identical shingle sets into one node, and assign it a bucket per signature band.
2. Compare each node with its bucket's most central node, the pivot. This connects most groups in linear time.
3. If a bucket still spans multiple components, compare them with each other in tiles of bounded size.
   Every pair that shares a bucket is thus either connected or proven dissimilar, regardless of bucket size.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.components import compute_connected_components
from tripflow.llm.frames import LookupTable, row_key, unique_column_name
from tripflow.llm.minmax import SKETCH_SCHEMA, MinMaxHash
from tripflow.llm.texts import apply_text_kernel
from tripflow.workspace import materialize, materialize_measured, passing_tables

TILE_SHINGLES = 1 << 19
TILE_DOCUMENTS = 512


def find_near_duplicate_groups(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return only the integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of similar texts, and ``kept``
    is true if it equals ``doc_id``. Text is split on whitespace and ASCII letters are lowercased. A text
    shorter than a shingle counts as one shingle. Edges are verified on the full sets of 64-bit shingle hashes.

    Null texts and texts without words never match. Neither do rows with a null id, which are kept with
    a null component. Duplicate rows get identical results. Groups are keyed by id, so different texts
    that share an id may have their groups merged.
    """
    return _compute_duplicate_groups(docs, hasher).drop("key")


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the unmodified rows that ``find_near_duplicate_groups`` keeps, deduplicated on id and text."""
    keep_col = unique_column_name(docs, "stays")
    with passing_tables() as keep_only:
        decisions_df = (
            _compute_duplicate_groups(docs, hasher)
            .groupBy("key")
            .agg(F.every("kept").alias(keep_col), F.count("*").alias("rows"))
        )
        duplicates = LookupTable(
            decisions_df.filter(~F.col(keep_col) | (F.col("rows") > 1)).drop("rows"),
            "duplicates",
        )
        keep_only(duplicates.table)
    unique_df = duplicates.attach(docs, row_key(), "anti")
    if duplicates.table.filter(F.col(keep_col)).isEmpty():
        return unique_df
    exact_duplicates_df = (
        duplicates.attach(docs, row_key(), "inner")
        .filter(F.col(keep_col))
        .drop(keep_col)
    )
    return unique_df.union(exact_duplicates_df.dropDuplicates(["doc_id", "text"]))


def _compute_duplicate_groups(docs: DataFrame, hasher: MinMaxHash) -> DataFrame:
    with passing_tables() as keep_only:
        sketched_docs = docs.select(
            "doc_id",
            row_key().alias("key"),
            apply_text_kernel(hasher.sketch, SKETCH_SCHEMA).alias("sketch"),
        )
        sketches_df = materialize(
            sketched_docs.select("doc_id", "key", "sketch.*"), "sketches"
        )
        grouped_by_sketch = sketches_df.filter(
            "n_shingles > 0 and doc_id is not null"
        ).groupBy("digest", "n_shingles", "buckets")
        nodes_df = grouped_by_sketch.agg(
            F.min("doc_id").cast("long").alias("node"), F.count("*").alias("copies")
        )
        nodes_df = materialize(nodes_df, "nodes")
        components = _compute_components(_find_shared_buckets(nodes_df), docs, hasher)

        canonical_nodes = LookupTable(
            nodes_df.filter("copies > 1").select("digest", "node"), "originals"
        )
        df = canonical_nodes.attach(
            sketches_df.drop("buckets"), F.col("digest"), spread_by=F.col("key")
        )
        df = df.withColumn(
            "node", F.expr("if(doc_id is null, null, coalesce(node, doc_id))")
        )
        df = components.attach(df, F.col("node"), spread_by=F.col("key"))
        df = df.select(
            "key",
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
        )
        groups_df = materialize(
            df.withColumn("kept", F.expr("doc_id <=> component_id")), "groups"
        )
        keep_only(groups_df)
    return groups_df


def _find_shared_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return one row per node and multi-node bucket. ``company`` is the total size of the node's shared buckets."""
    members_df = nodes_df.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = LookupTable(
        members_df.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    shared_df = bucket_sizes.attach(members_df, F.col("bucket"), "inner", F.col("node"))
    return materialize(shared_df.select(*members_df.columns, centrality), "members")


def _pair_with_pivots(members_df: DataFrame) -> DataFrame:
    """Pair each bucket's ``pivot``, the node with the highest centrality (``company``), with its other members.

    Edited copies share more buckets with their original than with each other, so this selects the original.
    The original is similar to all of its copies even when no two copies are similar to each other.
    """
    pivots = LookupTable(
        members_df.groupBy("bucket").agg(
            F.expr("min_by(node, (-company, node)) as pivot")
        ),
        "pivots",
    )
    paired_df = pivots.attach(
        members_df.drop("company"), F.col("bucket"), "inner", F.col("node")
    )
    return materialize(paired_df.filter("node != pivot"), "members")


def _compute_components(
    members_df: DataFrame, docs: DataFrame, hasher: MinMaxHash
) -> LookupTable:
    """Compute the connected components of the similarity graph.

    Shingle sets are materialized and shuffled only for nodes that share a bucket.
    """
    candidates = LookupTable(members_df.select("node").distinct(), "candidates")
    texts_df = candidates.attach(
        docs.select(F.col("doc_id").cast("long"), "text"), F.col("doc_id"), "semi"
    ).distinct()
    shingle_sets = LookupTable(
        texts_df.select(
            "doc_id", apply_text_kernel(hasher.sets, "array<long>").alias("shingles")
        ),
        "shingle-sets",
    )

    pivot_pairs_df = _pair_with_pivots(members_df)
    edges_df = materialize(
        _build_pivot_edges(pivot_pairs_df, shingle_sets, hasher), "links"
    )
    components = LookupTable(compute_connected_components(edges_df), "components")
    unresolved_df = _unsettled(pivot_pairs_df, components)
    if unresolved_df.isEmpty():
        return components
    cross_edges_df = materialize(
        _links_between_components(unresolved_df, shingle_sets, hasher), "links"
    )
    return (
        components
        if cross_edges_df.isEmpty()
        else LookupTable(
            compute_connected_components(edges_df.union(cross_edges_df)), "components"
        )
    )


def _build_pivot_edges(
    members_df: DataFrame, shingle_sets: LookupTable, hasher: MinMaxHash
) -> DataFrame:
    pairs_df = members_df.selectExpr("node as src", "pivot as dst").distinct()
    pairs_df = shingle_sets.attach(
        pairs_df, F.col("dst"), "inner", F.col("src")
    ).withColumnRenamed("shingles", "theirs")
    pairs_df = shingle_sets.attach(pairs_df, F.col("src"), "inner")
    intersection_size = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    union_size = F.size("shingles").cast("long") + F.size("theirs") - intersection_size
    return pairs_df.filter(
        hasher.reaches_threshold(intersection_size, union_size)
    ).select("src", "dst")


def _unsettled(members_df: DataFrame, components: LookupTable) -> DataFrame:
    """Return the nodes of buckets that span multiple components, keyed by the bucket's largest component (``home``).

    Grouping by ``home`` instead of by bucket shuffles a large duplicate group to its unmatched
    candidates once rather than once per band.
    """
    members_df = components.attach(members_df, F.col("node")).withColumn(
        "component", F.coalesce("component", "node")
    )
    component_sizes_df = members_df.groupBy("bucket", "component").count()
    largest_component = F.expr("min_by(component, (-count, component)) as home")
    mixed_buckets_df = (
        component_sizes_df.groupBy("bucket")
        .agg(largest_component, F.count("*").alias("parts"))
        .filter("parts > 1")
        .drop("parts")
    )
    unresolved_df = LookupTable(mixed_buckets_df, "homes").attach(
        members_df, F.col("bucket"), "inner", F.col("node")
    )
    return materialize(
        unresolved_df.select("home", "node", "component", "n_shingles").distinct(),
        "unsettled",
    )


def _links_between_components(
    nodes_df: DataFrame, shingle_sets: LookupTable, hasher: MinMaxHash
) -> DataFrame:
    """Find edges between components by comparing pairs of tiles within each ``home`` group.

    Each tile of nodes outside the ``home`` component is compared with every other tile in the group.
    Tiles of the ``home`` component are already connected, so they are not compared with each other.
    """
    tile_counts_df, metrics = materialize_measured(
        _count_tiles(nodes_df), "tiles", crowded=F.count_if(F.col("guest_tiles") > 1)
    )
    if metrics["crowded"]:
        oversized_groups = LookupTable(
            tile_counts_df.filter("guest_tiles > 1").select("home"), "crowded"
        )
        isolated_df = _find_isolated_nodes(
            oversized_groups.attach(nodes_df, F.col("home"), "semi", F.col("node")),
            shingle_sets,
            hasher,
        )
        nodes_df = materialize(
            LookupTable(isolated_df, "loners").attach(
                nodes_df, F.struct("home", "node"), "anti"
            ),
            "unsettled",
        )
        tile_counts_df = _count_tiles(nodes_df)

    tiled_df = LookupTable(tile_counts_df.filter("guest_tiles > 0"), "tiles").attach(
        nodes_df, F.col("home"), "inner", F.col("node")
    )
    tile_id = F.expr(
        "if(component = home, guest_tiles + pmod(hash(node), own_tiles), pmod(hash(node), guest_tiles))"
    )
    partner_tile_ids = F.expr(
        "sequence(0, guest_tiles - 1 + if(component = home, 0, own_tiles))"
    )
    tile_pairs_df = (
        shingle_sets.attach(
            tiled_df.withColumn("tile", tile_id), F.col("node"), "inner"
        )
        .withColumn(
            "partner", F.explode(F.array_remove(partner_tile_ids, F.col("tile")))
        )
        .selectExpr(
            "home",
            "least(tile, partner) as low",
            "greatest(tile, partner) as high",
            "component",
            "shingles",
        )
    )

    def compare_tiles(members: pa.Table) -> pa.Table:
        return hasher.joining_links(members)

    return tile_pairs_df.groupBy("home", "low", "high").applyInArrow(
        compare_tiles, "src long, dst long"
    )


def _count_tiles(nodes_df: DataFrame) -> DataFrame:
    tile_fraction = F.greatest(
        F.col("n_shingles") / TILE_SHINGLES, F.lit(1 / TILE_DOCUMENTS)
    )
    in_largest_component = F.expr("component = home")
    return nodes_df.groupBy("home").agg(
        F.greatest(
            F.ceil(F.sum(F.when(in_largest_component, tile_fraction))), F.lit(1)
        ).alias("own_tiles"),
        F.ceil(F.sum(F.when(~in_largest_component, tile_fraction))).alias(
            "guest_tiles"
        ),
    )


def _find_isolated_nodes(
    nodes_df: DataFrame, shingle_sets: LookupTable, hasher: MinMaxHash
) -> DataFrame:
    """Find nodes with too many unshared shingles to match any other node in their ``home`` group.

    A widely quoted passage puts many dissimilar documents in the same buckets. Counting unshared
    shingles prunes those documents in linear time, before the pairwise tile comparison.
    """
    shingles_df = shingle_sets.attach(nodes_df, F.col("node"), "inner").withColumn(
        "shingles", F.explode("shingles")
    )
    frequencies_df = shingles_df.groupBy("home", "shingles").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("n_shingles").alias("size"),
    )
    unshared_counts_df = (
        frequencies_df.filter("holders = 1").groupBy("home", "node", "size").count()
    )
    isolated_df = unshared_counts_df.filter(
        ~hasher.reaches_threshold(F.col("size") - F.col("count"), F.col("size"))
    )
    return isolated_df.select(F.struct("home", "node").alias("loner"))
