"""Group near copies by the weighted Jaccard similarity of their bags of word shingles.

Documents with the same bag are represented by one of them. The representatives are put in buckets
by bands of their BagMinHash signatures, and two that share a bucket are linked if their multiset
overlap bears it out. A class is a connected component of these links.

A bucket may hold a third of the corpus, so its pairs are never listed. Its most typical member is
its *hub*, and all who share a bucket with one hub form that hub's *circle*. No link is lost:

1. Every member is compared with its hub. That settles nearly all circles, in linear work.
2. Where several classes remain, a bound rules out the members that can reach no other class.
3. Circles that mostly hold the same documents, as those of a template do, merge into a *family*.
4. What lies outside a family's largest class meets its members in tiles of bounded size, where
   `starcast.llm.prefix_filter` picks the pairs to verify. A large family is met a growing share at
   a time, and whoever has joined that class by then looks no further.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    log,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from starcast.llm.arrays import Batches, limit_batch_bytes, list_array, flatten_lists
from starcast.llm.bagminhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from starcast.llm.corpus import (
    JoinHint,
    broadcast_hint,
    distinct_documents,
    anti_join,
    materialize_compact,
    select_texts,
)
from starcast.llm.prefix_filter import close_pairs
from starcast.operators.components import connected_components
from starcast.operators.joins import lookup, repartition_by_keys
from starcast.operators.tiling import TILE_COLUMNS, assign_tiles
from starcast.sources.workspace import Scratch

BATCH_BYTES = 2**19

# A signature takes about as many points as a text of this many bytes has shingles.
SIGNATURE_BYTES = 2**12

# The shingles on one side of a tile. A document counts as `DOCUMENT_BULK` more than it has.
TILE_SHINGLES = 2**20
DOCUMENT_BULK = 2**10

# The members of a family that are met in the first turn, and by how much each turn widens that.
FIRST_PARTNERS = 2**13
TURN_GROWTH = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """What a near copy is, and how it is looked for.

    With the defaults, two documents right at the threshold share no bucket with a probability of
    6 in 100,000, and two of similarity 0.9 with one of 3 in 100 billion.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 6

    def reached[T: (Column, np.ndarray)](self, overlap: T, both_totals: T) -> T:
        """Whether two bags are at the threshold or above, whichever way the product rounds."""
        return overlap >= both_totals * (self.threshold / (1 + self.threshold) - 1e-13)


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """`(doc_id, class_id, class_size, kept)` for every document.

    A class is named after its lowest `doc_id`, and that document is kept. Words are parted by ASCII
    white space and compared in lower case, as 64-bit hashes of shingles over the whole text. A text
    with too few words is one shingle, and all null, empty and blank texts form one class. Rows
    without a `doc_id` are skipped, a repeated one counts once, other columns are ignored, and no
    documents give no rows.
    """
    corpus = select_texts(docs)
    with Scratch() as scratch:
        schema = "doc_id long, fingerprint binary, buckets array<long>"
        sketches = materialize_compact(
            corpus.mapInArrow(partial(_sketch_batches, similarity), schema)
        )
        representatives = sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            min_by("buckets", "doc_id").alias("buckets"),
        )
        labelled = _label_components(representatives, corpus, similarity).select(
            "fingerprint", "label"
        )
        members = materialize_compact(
            lookup(sketches, labelled, ["fingerprint"]).select("doc_id", "label")
        )
        scratch.keep(members)

    classes = members.groupBy("label").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    kept = (col("doc_id") == col("class_id")).alias("kept")
    return lookup(members, classes, ["label"]).select(
        "doc_id", "class_id", "class_size", kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """The documents that `near_duplicates` keeps, with all their columns as they were."""
    with Scratch() as scratch:
        dropped = materialize_compact(
            find_near_duplicates(docs, similarity).where(~col("kept")).select("doc_id")
        )
        scratch.keep(dropped)
    return anti_join(distinct_documents(docs), dropped)


def _label_components(
    representatives: DataFrame, corpus: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add a `label` that linked representatives share."""
    entries = materialize_compact(_find_shared_buckets(representatives))
    # No table of documents, buckets, circles or labels below has more rows than this one.
    small = broadcast_hint(entries.count())
    circles = materialize_compact(_build_hub_groups(entries, small))
    suspects = lookup(corpus, small(entries.select("doc_id")), ["doc_id"], "left_semi")
    bags = materialize_compact(
        suspects.mapInArrow(
            partial(_shingle_batches, similarity), "doc_id long, bag array<long>"
        )
    )

    def follow(rows: DataFrame, merge: DataFrame, column: str = "label") -> DataFrame:
        rows = lookup(rows, small(merge.toDF(column, "merged")), [column], "left")
        return rows.withColumn(column, coalesce("merged", column)).drop("merged")

    merge = materialize_compact(
        connected_components(
            materialize_compact(_links_to_hubs(circles, bags, similarity))
        )
    )
    labelled, members = (
        follow(rows.withColumn("label", col("doc_id")), merge)
        for rows in (representatives, circles)
    )
    unsettled = lookup(
        members, small(_keys_with_multiple_labels(members, "hub")), ["hub"], "left_semi"
    )
    rest = materialize_compact(
        _prune_unlinkable_members(
            materialize_compact(unsettled), bags, similarity, small
        )
    )

    members = materialize_compact(_merge_hub_groups(rest, small))
    turns = (members.agg(F.max("turn")).first()[0] or 0) + 1
    sizes = members.groupBy("hub", "label").count().groupBy("hub")
    cores = sizes.agg(F.max(struct("count", "label"))["label"].alias("core"))
    members = lookup(members, small(cores), ["hub"])
    for turn in range(turns):
        members = materialize_compact(members)
        merge = connected_components(
            materialize_compact(_links_in_tiles(members, turn, bags, similarity))
        )
        labelled = follow(labelled, merge)
        members = follow(follow(members, merge), merge, "core")
    return labelled


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """`(bucket, doc_id, pull)` for buckets of two or more.

    `pull` adds up the sizes of a document's buckets. In a family of copies it is greatest for the
    text that the others were copied from, which makes the best hub.
    """
    entries = representatives.select(explode("buckets").alias("bucket"), "doc_id")
    sizes = entries.groupBy("bucket").count().where(col("count") > 1)
    pull = F.sum("count").over(Window.partitionBy("doc_id")).alias("pull")
    return lookup(entries, sizes, ["bucket"]).select("bucket", "doc_id", pull)


def _build_hub_groups(entries: DataFrame, small: JoinHint) -> DataFrame:
    """`(hub, doc_id)`: every other member of a bucket with the hub of that bucket."""
    hubs = entries.groupBy("bucket").agg(
        F.max(struct("pull", "doc_id"))["doc_id"].alias("hub")
    )
    pairs = lookup(entries, small(hubs), ["bucket"]).select("hub", "doc_id")
    return pairs.where(col("hub") != col("doc_id")).distinct()


def _links_to_hubs(
    circles: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """`(a, b)` for the members whose multiset overlap with their hub reaches the threshold."""
    both = lookup(
        lookup(circles, bags, ["doc_id"]), bags.toDF("hub", "hub_bag"), ["hub"]
    )
    overlap = size(array_intersect("bag", "hub_bag"))
    linked = both.where(similarity.reached(overlap, size("bag") + size("hub_bag")))
    return linked.select("doc_id", "hub").toDF("a", "b")


def _keys_with_multiple_labels(rows: DataFrame, key: str) -> DataFrame:
    """The values of `key` that occur with more than one `label`."""
    mixed = rows.groupBy(key).agg((F.min("label") < F.max("label")).alias("mixed"))
    return mixed.where("mixed").select(key)


def _prune_unlinkable_members(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig, small: JoinHint
) -> DataFrame:
    """The members that might still be linked to another class, each with its `total` weight.

    A shingle is private if, among all members, only one class has it. Two documents of different
    classes overlap in no private shingle, and their union has the private shingles of both. This
    empties the circles that a common passage fills with otherwise unrelated documents.
    """
    documents = bags.join(small(members.select("doc_id", "label").distinct()), "doc_id")
    shingles = documents.select(
        "doc_id", "label", size("bag").alias("total"), explode("bag").alias("shingle")
    )
    public = lookup(
        shingles,
        _keys_with_multiple_labels(shingles, "shingle"),
        ["shingle"],
        "left_semi",
    )
    counts = materialize_compact(
        public.groupBy("doc_id", "total").agg(count("*").alias("shared"))
    )
    weighed = members.join(small(counts), "doc_id")

    total, shared = col("total"), col("shared")
    least_private = small(
        weighed.groupBy("hub").agg(F.min(total - shared).alias("private"))
    )
    hopeful = similarity.reached(shared, total + shared + col("private"))
    return (
        lookup(weighed, least_private, ["hub"])
        .where(hopeful)
        .select(*members.columns, "total")
    )


def _merge_hub_groups(members: DataFrame, small: JoinHint) -> DataFrame:
    """The members, under one `hub` where circles have fewer pairs together than apart.

    A circle looks to the largest one that any of its members is in, and then to where that one
    looks. Each member also gets the `turn` in which others meet it.
    """
    sized = lookup(members, small(members.groupBy("hub").count()), ["hub"])
    widest = F.max(struct("count", "hub")).over(Window.partitionBy("doc_id"))
    circles = sized.withColumn("widest", widest).groupBy("hub", "count")
    circles = materialize_compact(circles.agg(F.max("widest")["hub"].alias("parent")))
    roots = small(circles.select("hub", "parent").toDF("parent", "family"))
    related = lookup(lookup(members, small(circles), ["hub"]), roots, ["parent"])

    costs = count_distinct("doc_id").alias("size"), F.sum("count").alias("pairs_apart")
    related = lookup(related, small(related.groupBy("family").agg(*costs)), ["family"])
    merges = col("size") ** 2 <= col("pairs_apart")
    place = pmod(xxhash64("doc_id"), when(merges, col("size")).otherwise(col("count")))
    turn = greatest(floor(log(float(TURN_GROWTH), place / FIRST_PARTNERS)) + 1, lit(0))
    merged = related.withColumn(
        "hub", when(merges, col("family")).otherwise(col("hub"))
    )
    return merged.groupBy(*members.columns).agg(F.min(turn).alias("turn"))


def _links_in_tiles(
    members: DataFrame, turn: int, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Links `(a, b)` between the labels of those outside the `core` and those whose turn it is."""
    is_outside = col("label") != col("core")
    members = members.select(
        "hub", "doc_id", "label", "total", "turn", is_outside.alias("outside")
    )
    outsiders = members.where("outside")
    partners = members.where(col("turn") == turn)
    bulk = col("total") + DOCUMENT_BULK
    tile = ["hub", *TILE_COLUMNS]
    sides = assign_tiles(
        outsiders, partners, ["hub"], ("doc_id", "doc_id"), TILE_SHINGLES, bulk
    )
    # Named anew, the columns of the two sides are no longer taken for the same ones.
    loaded = [lookup(side, bags, ["doc_id"]) for side in sides]
    left, right = (
        repartition_by_keys(side.toDF(*side.columns), *tile).groupBy(*tile)
        for side in loaded
    )
    return left.cogroup(right).applyInArrow(
        lambda first, second: _link_tile(first, second, similarity), "a long, b long"
    )


def _link_tile(
    outsiders: pa.Table, partners: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    names = "doc_id", "label", "turn", "outside"
    own = {name: outsiders[name].to_numpy()[:, None] for name in names}
    other = {name: partners[name].to_numpy() for name in names}

    # Two outsiders come together twice, and are compared where the partner is the earlier one.
    by_id = other["doc_id"] < own["doc_id"]
    is_earlier = np.where(
        other["turn"] == own["turn"], by_id, other["turn"] < own["turn"]
    )
    wanted = (own["label"] != other["label"]) & (is_earlier | ~other["outside"])
    bags = [
        flatten_lists(side["bag"].combine_chunks()) for side in (outsiders, partners)
    ]
    rows, columns = close_pairs(*bags, wanted, similarity.threshold, similarity.reached)
    return pa.table(
        list(_spanning_forest(own["label"][rows, 0], other["label"][columns])),
        ["a", "b"],
    )


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the given ones, with at most one for each node."""
    nodes, ends = np.unique([a, b], return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[ends[0]] != roots[ends[1]]).any():
        np.minimum.at(roots, roots[ends].max(axis=0), roots[ends].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    moved = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[moved], nodes[roots[moved]]


def _sketch_batches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in limit_batch_bytes(
        batches, "text", BATCH_BYTES, per_row=SIGNATURE_BYTES
    ):
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        each_bag = np.split(bags.occurrences(), np.cumsum(bags.totals)[:-1])
        signature = compute_signatures(
            bags, similarity.bands * similarity.slots_per_band
        )
        keys = compute_band_keys(signature, similarity.bands).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": [sha256(bag).digest() for bag in each_bag],
                "buckets": list_array(keys, np.full(len(batch), similarity.bands)),
            }
        )


def _shingle_batches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in limit_batch_bytes(batches, "text", BATCH_BYTES):
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        listed = list_array(bags.occurrences(), bags.totals)
        yield pa.record_batch({"doc_id": batch["doc_id"], "bag": listed})
