"""Group near-duplicate documents using an inverted index join on MinHash signatures.

1. Each distinct text is a node, indexed under every (coordinate, value) of its signature.
2. Prefix filtering: a pair that meets the collision threshold must share one of the rarest values
   of both nodes. Only the short posting lists of these prefixes are merged. Long lists are skipped
   and only probed for the resulting candidate pairs (Li, Lu and Lu, "Efficient Merging and
   Filtering Algorithms for Approximate String Searches", 2008).
3. Pairs with enough collisions are verified against their full shingle sets, and the resulting
   edges are grouped into connected components.

Near-duplicates still produce long posting lists. Members of a long list are therefore first
compared only with its leader (the member with the most collisions overall), which connects a
cluster of duplicates in linear time. A second pass counts collisions only for pairs that are not
yet connected. Lists are split into tiles of bounded size without dropping any list or pair.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from creditloom.llm.bloom import BlockedBloom
from creditloom.llm.columns import (
    content_hash,
    make_struct_udf,
    text_bytes,
    unique_column_name,
)
from creditloom.llm.components import connected_components
from creditloom.llm.minhash import (
    MinHash,
    find_tile_candidates,
    verify_candidate_pairs,
    compute_signature,
)
from creditloom.sources.scratch import stored

_POSTING_LIST_KEYS = ["coordinate", "value"]


@dataclass(frozen=True)
class TilingConfig:
    """Settings for splitting posting lists into tiles. They never affect the result.

    Lists with more than ``crowd`` members are first compared against their leader. A block has
    about ``block_nodes`` members, or fewer if their texts would exceed ``block_bytes``.
    """

    crowd: int = 8
    block_nodes: int = 256
    block_bytes: int = 2**22


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals the row's own id. Words are split on ASCII whitespace, with A-Z lowercased. A text
    that is null or has no words matches nothing. Matching uses only the text, so ids may repeat; a
    component's id is null only if all of its ids are null. Other columns are ignored.
    """
    component_id = col("leader.doc_id")
    return _with_leaders(docs, minhash, tiling).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, with its columns unchanged.

    The row with the smallest id is kept, with ties broken by the smallest content hash. A Bloom
    filter on the id lets rows in singleton components bypass the join.
    """
    is_leader = col("leader.doc_id").eqNullSafe(col("doc_id")) & expr(
        "leader.blob = blob"
    )
    duplicates = _with_leaders(docs, minhash, tiling).filter("members > 1")
    keep_flags = stored(
        duplicates.select("doc_id", "blob", is_leader.alias("leads")).distinct(),
        "duplicates",
    )
    candidate_docs, unique_docs = BlockedBloom.of(keep_flags, "doc_id").split(
        docs, "doc_id"
    )

    key_col, keep_col, row_num_col = (
        unique_column_name(docs, label) for label in ("identity", "fate", "copy")
    )
    keep_flags = keep_flags.select(
        struct("doc_id", "blob").alias(key_col), col("leads").alias(keep_col)
    )
    return (
        candidate_docs.withColumn(
            key_col, struct("doc_id", content_hash().alias("blob"))
        )
        .join(keep_flags, key_col, "left")
        .filter(coalesce(keep_col, lit(True)))
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(key_col).orderBy(keep_col)),
        )
        .filter(isnull(keep_col) | (col(row_num_col) == 1))
        .drop(key_col, keep_col, row_num_col)
        .union(unique_docs)
    )


def _with_leaders(docs: DataFrame, minhash: MinHash, tiling: TilingConfig) -> DataFrame:
    """Return each row's id, hash and shingle count, with its component's leader and size."""
    docs = docs.select("doc_id", "text")
    sketches = stored(_compute_sketches(docs, minhash), "signatures")
    sort_key = struct(isnull("doc_id").alias("is_nameless"), "doc_id", "blob")
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("blob")
        .agg(
            F.min("node").alias("node"),
            F.min(sort_key).alias("first"),
            count("*").alias("n"),
        )
    )
    nodes = stored(nodes, "distinct-texts")

    signatures = sketches.select("node", "bytes", "signature").join(
        nodes, "node", "left_semi"
    )
    prefixes = _find_shared_prefixes(stored(signatures, "distinct-signatures"), minhash)
    roots = _InvertedIndexJoin(docs, nodes, prefixes, minhash, tiling).components()

    nodes_with_root = _with_root(nodes, roots, "node", "root")
    components = nodes_with_root.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n").alias("members")
    )
    duplicate_groups = stored(components.filter("members > 1"), "groups")
    groups_by_blob = nodes_with_root.select("blob", "root").join(
        duplicate_groups, "root"
    )
    return sketches.join(groups_by_blob, "blob", "left").select(
        "doc_id",
        "blob",
        "n_shingles",
        coalesce("leader", sort_key).alias("leader"),
        coalesce("members", lit(1)).alias("members"),
    )


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def make_sketch_fn() -> Callable[[bytes], tuple]:
        multipliers = minhash.multipliers()
        return lambda text: (
            len(shingles := minhash.shingles(text)),
            compute_signature(shingles, multipliers),
        )

    sketch = make_struct_udf(
        make_sketch_fn, "n_shingles bigint, signature array<bigint>"
    )(text_bytes())
    return docs.select(
        "doc_id",
        content_hash().alias("blob"),
        length(text_bytes()).alias("bytes"),
        sketch.alias("sketch"),
    ).select(
        "doc_id",
        "blob",
        "bytes",
        "sketch.*",
        monotonically_increasing_id().alias("node"),
    )


def _find_shared_prefixes(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the nodes whose prefix has shared values, with those coordinates as ``prefix``.

    Values unique to a node are the rarest, so they count toward the prefix length but are not
    listed. ``typicality`` counts a node's collisions with all nodes.
    """
    postings = signatures.select(
        "node", posexplode("signature").alias(*_POSTING_LIST_KEYS)
    )
    list_lengths = stored(
        postings.groupBy(_POSTING_LIST_KEYS).count().filter("count > 1"), "list-lengths"
    )
    frequency_key = col("count") * minhash.coordinates + col("coordinate")
    remaining_slots = minhash.prefix_length - (minhash.coordinates - size("shared"))
    rarest = F.slice(sort_array("shared"), 1, remaining_slots)
    prefix = transform(
        rarest, lambda packed: (packed % minhash.coordinates).cast("int")
    )
    prefixes = (
        postings.join(list_lengths, _POSTING_LIST_KEYS)
        .groupBy("node")
        .agg(
            collect_list(frequency_key).alias("shared"),
            F.sum("count").alias("typicality"),
        )
        .filter(remaining_slots > 0)
        .select("node", "typicality", prefix.alias("prefix"))
    )
    return stored(prefixes.join(signatures, "node"), "prefixes")


def _with_root(rows: DataFrame, roots: DataFrame, node: str, name: str) -> DataFrame:
    """Add a column ``name`` holding the component root of the column ``node``."""
    joined = rows.join(roots.toDF(node, name), node, "left")
    return joined.withColumn(name, coalesce(name, node))


@dataclass(frozen=True)
class _InvertedIndexJoin:
    docs: DataFrame
    nodes: DataFrame
    prefixes: DataFrame
    minhash: MinHash
    tiling: TilingConfig

    def components(self) -> DataFrame:
        """Return ``node`` and ``root`` for every connected node that is not itself a root."""
        postings = self._postings()
        long_lists = postings.filter(col("size") > self.tiling.crowd).withColumns(
            {
                "group": col("node"),
                "outside": expr("node = leader"),
                "outsiders": lit(1),
            }
        )
        roots = connected_components(self._links(long_lists))

        grouped = _with_root(
            _with_root(postings, roots, "node", "group"), roots, "leader", "main"
        )
        grouped = stored(
            grouped.withColumn("outside", expr("group != main")), "grouped-postings"
        )
        unresolved = (
            grouped.filter("outside")
            .groupBy(_POSTING_LIST_KEYS)
            .agg(count("*").alias("outsiders"))
        )
        new_edges = self._links(
            grouped.join(stored(unresolved, "unsettled-lists"), _POSTING_LIST_KEYS)
        )
        return connected_components(new_edges.union(roots))

    def _postings(self) -> DataFrame:
        """Return prefix postings of multi-member lists, with ``size``, ``leader`` and ``room``."""
        postings = self.prefixes.withColumn("coordinate", explode("prefix"))
        postings = postings.withColumn("value", get("signature", "coordinate"))
        capacity_by_bytes = ceil(self.tiling.block_bytes / F.max("bytes"))
        list_stats = postings.groupBy(_POSTING_LIST_KEYS).agg(
            count("*").alias("size"),
            max_by("node", struct("typicality", "node")).alias("leader"),
            least(capacity_by_bytes, lit(self.tiling.block_nodes)).alias("room"),
        )
        list_stats = stored(list_stats.filter("size > 1"), "prefix-lists")
        return stored(
            postings.select(*_POSTING_LIST_KEYS, "node").join(
                list_stats, _POSTING_LIST_KEYS
            ),
            "prefix-postings",
        )

    def _links(self, postings: DataFrame) -> DataFrame:
        """Return verified edges connecting each list's similar pairs with an ``outside`` member."""
        minhash = self.minhash
        min_collisions = self.minhash.min_collisions

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                find_tile_candidates(batch, min_collisions)
                for batch in batches
                if len(batch)
            )

        tiles = self._tiles(postings)
        fields = f"tile {tiles.schema['tile'].dataType.simpleString()}, node bigint"
        candidates = tiles.mapInArrow(
            find_candidates, f"{fields}, partners array<bigint>"
        )
        node_lookup = self.nodes.select("node", "blob", "first.doc_id")
        candidates = stored(candidates.join(node_lookup, "node"), "candidates")

        candidate_docs, _ = BlockedBloom.of(candidates, "doc_id").split(
            self.docs, "doc_id"
        )
        texts = candidate_docs.select(
            content_hash().alias("blob"), text_bytes().alias("text")
        )
        edges = (
            candidates.join(texts.dropDuplicates(["blob"]), "blob")
            .select("tile", "node", "partners", "text")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: verify_candidate_pairs(tile, minhash),
                "one bigint, other bigint",
            )
        )
        return stored(edges, "confirmed-links")

    def _tiles(self, postings: DataFrame) -> DataFrame:
        """Return one row per pair of blocks in a list where at least one block is ``outside``."""

        def count_blocks(member_count: Column) -> Column:
            return ceil(member_count / col("room"))

        is_outside = col("outside")
        outer_blocks = count_blocks(col("outsiders"))
        inner_blocks = count_blocks(col("size") - col("outsiders"))
        node_hash = xxhash64("node")
        block = when(is_outside, pmod(node_hash, outer_blocks)).otherwise(
            outer_blocks + pmod(node_hash, inner_blocks)
        )
        paired_blocks = sequence(
            lit(0),
            when(is_outside, outer_blocks + inner_blocks).otherwise(outer_blocks) - 1,
        )
        low = least("block", "facing")
        high = greatest("block", "facing")
        tile_assignments = postings.select(
            *_POSTING_LIST_KEYS,
            "node",
            "group",
            block.alias("block"),
            explode(paired_blocks).alias("facing"),
        )

        sketch = transform(
            "signature", lambda x: shiftright(F.hash(x), 24).cast("byte")
        )
        prefix_values = transform(
            "prefix", lambda coordinate: get("signature", coordinate)
        )
        members = self.prefixes.withColumns({"values": prefix_values, "sketch": sketch})
        earlier_values = F.filter(
            "values", lambda _, i: get("prefix", i) < col("coordinate")
        )
        member = struct(
            "node", "group", "block", "sketch", earlier_values.alias("earlier")
        )
        return (
            tile_assignments.join(members, "node")
            .groupBy(
                struct(*_POSTING_LIST_KEYS, low.alias("low"), high.alias("high")).alias(
                    "tile"
                )
            )
            .agg(collect_list(member).alias("members"))
            .withColumn("across", expr("tile.low < tile.high"))
        )
