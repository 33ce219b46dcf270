"""An exact Jaccard self-join on word shingles, using T-occurrence search over inverted lists.

1. Deduplicate identical shingle sets, so exact duplicates add no extra work.
2. Prune sets with too many exclusive shingles to match any other set. This eliminates most of a corpus.
3. Apply the prefix filter (Chaudhuri, Ganti and Kaushik, 2006): similar sets share some of their rarest shingles. When
   many sets share a prefix shingle, compare each with only the most representative ones first. Sets connected this way
   form a *cluster* (the ``clan`` column) and need no further comparison with each other, so a large group of
   near-duplicates takes linear work.
4. Index each set in one *cell*: a bounded partition of a cluster, or a bounded group of unclustered sets that are
   likely to be similar. A set's prefix determines which other cells it must probe, usually none.
5. In each task, build the inverted lists of one cell and run DivideSkip for its members and a bounded batch of probes.
   Tasks return link counts and a spanning forest, never the matching pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgate.llm.blocks import make_block_udf, to_struct_array
from textgate.llm.divide_skip import InvertedIndex
from textgate.llm.frames import document_key, stage
from textgate.llm.shingles import count_exclusive_shingles, shingle_sets
from textgate.operators.components import connected_components
from textgate.operators.deletion_vectors import (
    DeletionVectors,
    ensure_addressable,
    row_address,
    union_portions,
)

# Approximate upper bound on (number of sets * number of shingles) for each partition of cell members or probes.
CELL_WORK = 1 << 24

# Prefixes are long enough for similar sets to share this many prefix shingles, which rarely happens by chance.
_SHARED_IN_PREFIX = 3

# The fraction of a set checked for exclusive shingles, as a multiple of the fraction that a similar set may lack.
_PRIVATE_SEARCH = 2

# Maximum number of representative sets that each set is compared with during cluster assignment.
_TRIES = 3

_FOUND = "set_id bigint, parent bigint, links bigint"


def similarity_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    cell_work: int = CELL_WORK,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, linked, document, leader)`` for each row of ``docs``.

    A document's shingle set holds its distinct ``width``-word n-grams, with A-Z lowercased; a shorter text yields one
    shingle. Two rows are linked if their Jaccard similarity is at least ``similarity``, using integer arithmetic.
    ``linked`` indicates whether a row has any link. ``document`` is its ``document_key``, ``leader`` is the smallest
    key in its connected component, and ``component_id`` is the leader's ``doc_id``. Shingles and sets are compared by
    64-bit hashes.

    ``count_links`` adds ``n_links``, the number of links per row. This disables clustering, so ``n`` distinct
    near-duplicates take ``n ** 2`` comparisons, and their sets are shuffled once for each cell they fill.

    Texts are read in full. A null or wordless text has an empty set and is never linked. Duplicate rows are linked
    like any other copies. Different texts with the same id are separate documents, and null ids sort first. Other
    columns are not read. Empty input returns no rows.
    """
    if not 0 < similarity <= 1 or width < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and width at least 1"
        )
    ratio = Fraction(similarity).limit_denominator(10_000)
    texts = ensure_addressable(docs.select("doc_id", "text"))

    def summarize(block: pa.Array) -> pa.Array:
        sets = shingle_sets(block, width)
        return to_struct_array({"set_id": sets.ids(), "n_shingles": sets.sizes()})

    summaries = _places(
        texts,
        make_block_udf(summarize, "set_id bigint, n_shingles bigint")("text").alias(
            "set"
        ),
    )
    catalog = stage(summaries.select("document", "address", "set.*"), "shingle-catalog")
    first_doc_aggs = F.min("document").alias("first"), F.min_by(
        "address", "document"
    ).alias("address")
    sets = catalog.filter("n_shingles > 0").groupBy("set_id", "n_shingles")
    sets = stage(
        sets.agg(F.count("*").alias("copies"), *first_doc_aggs), "shingle-sets"
    )

    candidates = _get_candidate_sets(texts, sets, width, ratio)
    prefixes = _build_prefixes(candidates, ratio)
    homes = _assign_home_shingles(prefixes)
    homes = (
        homes
        if count_links
        else _with_clusters(homes, candidates, prefixes, ratio, cell_work)
    )
    matches = _searched(
        candidates,
        *_assign_cells_and_probes(prefixes, homes, ratio, cell_work),
        ratio,
        cell_work,
    )
    groups = stage(
        _build_groups(sets, matches, homes.select("set_id", "clan").dropna()),
        "similarity-groups",
    )

    leader = F.coalesce("leader", "document")
    n_links = F.coalesce("n_links", F.lit(0))
    return catalog.join(groups, "set_id", "left").select(
        "document.doc_id",
        "n_shingles",
        leader["doc_id"].alias("component_id"),
        (n_links > 0).alias("linked"),
        "document",
        leader.alias("leader"),
        *([n_links.alias("n_links")] if count_links else []),
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the leader row of each ``similarity_groups`` group, unchanged. A duplicated leader is kept only once.

    Dropped rows are marked in deletion vectors, so no text is shuffled regardless of how many are removed.
    """
    table = ensure_addressable(docs)
    leaders = groups.filter("linked").select("document", "leader").distinct()
    linked = stage(
        _places(table).join(stage(leaders, "linked-documents"), "document"),
        "linked-rows",
    )
    rows_to_keep = (
        linked.filter("document = leader")
        .groupBy("document")
        .agg(F.min("address").alias("address"))
    )
    rows_to_drop = linked.join(rows_to_keep, "address", "left_anti").select("address.*")
    return union_portions(DeletionVectors(rows_to_drop).remaining(table))


def _places(table: DataFrame, *extra_cols: Column) -> DataFrame:
    return table.select(
        document_key().alias("document"),
        row_address(table).alias("address"),
        *extra_cols,
    )


def _min_overlap(ratio: Fraction, size: str = "n_shingles") -> Column:
    """Return the minimum overlap between a set of this size and a similar set, which is also the latter's minimum size."""
    return F.expr(
        f"({size} * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def _get_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Return ``(set_id, n_shingles, copies, shingles)`` for the sets not pruned by their exclusive shingle count."""
    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    exclusive = count_exclusive_shingles(
        texts, width, min(float(_PRIVATE_SEARCH * (1 - ratio)), 1.0), total_shingles
    )
    max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    candidates = sets.join(exclusive, "set_id", "left").filter(
        max_overlap >= _min_overlap(ratio)
    )
    candidates = stage(candidates.drop("private"), "suspect-sets")

    def compute_shingles(block: pa.Array) -> pa.Array:
        block_sets = shingle_sets(block, width)
        return pa.ListArray.from_arrays(
            block_sets.bounds.astype(np.int32), block_sets.shingles
        )

    candidate_rows = union_portions(
        DeletionVectors(candidates.select("address.*")).marked(texts)
    )
    candidate_texts = candidate_rows.select(document_key().alias("first"), "text").join(
        candidates, "first"
    )
    shingles = make_block_udf(compute_shingles, "array<bigint>")("text").alias(
        "shingles"
    )
    return stage(
        candidate_texts.select("set_id", "n_shingles", "copies", shingles),
        "suspect-shingles",
    )


def _build_prefixes(suspects: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``(shingle, set_id, n_shingles, count)`` for each set's rarest shingles found in ``count`` > 1 prefixes."""
    postings = suspects.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_counts = stage(
        postings.groupBy("shingle").count().filter("count > 1"), "shingle-frequencies"
    )
    shared = postings.join(shingle_counts, "shingle")
    # Rank from the most frequent shingle so that the omitted exclusive shingles do not shift the start of the prefix.
    rank = F.row_number().over(
        Window.partitionBy("set_id").orderBy(F.desc("count"), F.desc("shingle"))
    )
    ranked = shared.withColumn("place", rank).join(
        suspects.select("set_id", "n_shingles"), "set_id"
    )
    prefixes = ranked.filter(F.col("place") > _min_overlap(ratio) - _SHARED_IN_PREFIX)
    prefixes = stage(
        prefixes.select("shingle", "set_id", "n_shingles"), "shingle-prefixes"
    )
    prefix_counts = stage(
        prefixes.groupBy("shingle").count().filter("count > 1"), "prefix-frequencies"
    )
    return stage(prefixes.join(prefix_counts, "shingle"), "shared-prefixes")


def _assign_home_shingles(prefixes: DataFrame) -> DataFrame:
    """Return ``(set_id, n_shingles, home, standing, clan)``, with no clusters assigned yet.

    ``home`` is the set's prefix shingle that occurs in the most prefixes. ``standing`` is the sum of its prefix
    shingle frequencies; a higher value means a more representative set.
    """
    home = F.max(F.struct("count", "shingle"))["shingle"]
    null_cluster = F.lit(None).cast("bigint")
    by_set = prefixes.groupBy("set_id", "n_shingles")
    return stage(
        by_set.agg(
            home.alias("home"),
            F.sum("count").alias("standing"),
            null_cluster.alias("clan"),
        ),
        "set-homes",
    )


def _with_clusters(
    homes: DataFrame,
    suspects: DataFrame,
    prefixes: DataFrame,
    ratio: Fraction,
    cell_work: int,
) -> DataFrame:
    """Return ``homes`` with a cluster id (``clan``) for each set that is linked to a representative set.

    The cluster id is the highest-ranked set linked to that representative.
    """
    hot_prefixes = prefixes.filter(F.pow("count", 2) * F.col("n_shingles") > cell_work)
    if hot_prefixes.isEmpty():
        return homes
    ranks = homes.select("set_id", F.struct("standing", "set_id").alias("rank"))
    representatives = (
        hot_prefixes.join(ranks, "set_id")
        .groupBy("shingle")
        .agg(F.max("rank").alias("rank"))
    )
    pairs = hot_prefixes.join(stage(representatives, "typical-sets"), "shingle").filter(
        "rank.set_id != set_id"
    )
    top_ids = F.slice(F.sort_array(F.collect_set("rank"), asc=False), 1, _TRIES)[
        "set_id"
    ]
    probes = stage(
        pairs.groupBy("set_id", "n_shingles").agg(F.explode(top_ids).alias("cell")),
        "clan-visits",
    )
    members = probes.select(
        F.col("cell").alias("set_id"), "cell", F.lit(True).alias("in_clan")
    ).distinct()

    links = _searched(suspects, members, probes, ratio, cell_work).join(
        ranks.toDF("parent", "rank"), "parent"
    )
    best_parents = stage(
        links.groupBy("set_id").agg(F.max("rank")["set_id"].alias("patron")), "patrons"
    )
    clusters = best_parents.join(best_parents.toDF("patron", "clan"), "patron").drop(
        "patron"
    )
    return stage(homes.drop("clan").join(clusters, "set_id", "left"), "clans")


def _assign_cells_and_probes(
    prefixes: DataFrame, homes: DataFrame, ratio: Fraction, cell_work: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cell members ``(set_id, cell, in_clan)`` and the cell probes ``(set_id, n_shingles, cell)``.

    Each cluster gets its own ``home`` key, and oversized homes are split into cells. Probes are planned between groups
    (the ``party`` column), each either a whole cluster or a single cell of unclustered sets. An unclustered group
    probes a cluster; between two groups of the same kind, the one with the larger id probes the other.
    """
    homes = homes.withColumn(
        "home", F.xxhash64(F.isnull("clan"), F.coalesce("clan", "home"))
    )
    cell = F.xxhash64("home", F.pmod("set_id", "parts"))
    group_key = F.struct(
        F.isnull("clan").alias("loose"), F.coalesce("clan", cell).alias("number")
    )
    members = homes.join(_parts(homes, "home", cell_work), "home")
    members = stage(
        members.select("set_id", cell.alias("cell"), group_key.alias("party")),
        "cell-members",
    )

    postings = stage(
        prefixes.drop("count").join(members.drop("cell"), "set_id"), "placed-prefixes"
    )
    size_aggs = F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias(
        "largest"
    )
    size_ranges = postings.groupBy("shingle", "party").agg(*size_aggs)
    size_filter = (F.col("largest") >= _min_overlap(ratio)) & (
        F.col("n_shingles") >= _min_overlap(ratio, "smallest")
    )
    pairs = (
        postings.withColumnRenamed("party", "own")
        .join(size_ranges, "shingle")
        .filter(size_filter & (F.col("party") < F.col("own")))
    )
    overlap_filter = F.col("count") >= F.least(
        F.lit(_SHARED_IN_PREFIX), _min_overlap(ratio)
    )
    targets = (
        pairs.groupBy("set_id", "n_shingles", "party").count().filter(overlap_filter)
    )
    probes = targets.join(members.select("party", "cell").distinct(), "party").select(
        "set_id", "n_shingles", "cell"
    )
    return members.select(
        "set_id", "cell", (~F.col("party.loose")).alias("in_clan")
    ), stage(probes, "cell-visits")


def _searched(
    suspects: DataFrame,
    members: DataFrame,
    visits: DataFrame,
    ratio: Fraction,
    cell_work: int,
) -> DataFrame:
    """Run ``_search_similar_sets`` on each cell, once per batch (``shift``) of probes. Skip unprobed cluster cells."""
    batch_counts = _parts(visits, "cell", cell_work)
    all_batches = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1)
    )
    probe_batch = F.pmod(F.xxhash64("set_id"), "parts")
    build_side = members.join(batch_counts, "cell", "left").filter(
        "parts IS NOT NULL OR NOT in_clan"
    )
    build_side = build_side.select(
        "set_id", "cell", all_batches.alias("shift"), F.lit(True).alias("member")
    )
    probe_side = visits.join(batch_counts, "cell").select(
        "set_id", "cell", probe_batch, F.lit(False)
    )
    route = F.struct("cell", "shift", "member")
    routes = (
        build_side.union(probe_side)
        .groupBy("set_id")
        .agg(F.collect_list(route).alias("routes"))
    )
    tasks = suspects.join(routes, "set_id").select(
        "set_id", "copies", "shingles", F.inline("routes")
    )
    matches = tasks.groupBy("cell", "shift").applyInArrow(
        lambda task: _search_similar_sets(task, ratio), _FOUND
    )
    return stage(matches, "similar-sets")


def _parts(sets: DataFrame, key: str, cell_work: int) -> DataFrame:
    """Return ``(key, parts)``: the number of partitions each ``key`` needs to stay within ``cell_work``."""
    cost = F.count("*") * F.sum("n_shingles").cast("double")
    return stage(
        sets.groupBy(key).agg(F.ceil(F.sqrt(cost / cell_work)).alias("parts")),
        f"{key}-parts",
    )


def _search_similar_sets(task: pa.Table, ratio: Fraction) -> pa.Table:
    """For each linked set in this task, return its number of linked rows and the smallest member id in its component."""
    task = task.sort_by([("member", "descending"), ("set_id", "ascending")])
    set_ids = task["set_id"].to_numpy()
    copies = task["copies"].to_numpy()
    shingles = task["shingles"].combine_chunks()
    sets = np.split(shingles.flatten().to_numpy(), shingles.offsets.to_numpy()[1:-1])
    sizes = np.diff(shingles.offsets)
    n_members = int(task["member"].to_numpy().sum())
    index = InvertedIndex(sets[:n_members])
    member_sizes = sizes[:n_members].astype(np.int64)
    link_counts = np.zeros(len(sets), np.int64)
    roots = np.arange(len(sets))

    # Compare each pair of members once: only in the first batch, and only against earlier members.
    for query in range(1 if task["shift"][0].as_py() == 0 else n_members, len(sets)):
        min_overlaps = -(
            -ratio.numerator
            * (member_sizes + sizes[query])
            // (ratio.numerator + ratio.denominator)
        )
        min_overlaps[query:] = min_overlaps[min_overlaps > member_sizes] = (
            sizes[query] + 1
        )
        if len(matches := index.reaching(sets[query], min_overlaps)):
            link_counts[matches] += copies[query]
            link_counts[query] += copies[matches].sum()
            merge_mask = np.zeros(len(sets), bool)
            merge_mask[roots[matches]] = True
            roots[merge_mask[roots]] = query

    min_ids = np.full(len(sets), set_ids.max())
    np.minimum.at(min_ids, roots[:n_members], set_ids[:n_members])
    return pa.table(
        {"set_id": set_ids, "parent": min_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _build_groups(sets: DataFrame, found: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``(set_id, leader, n_links)`` for the sets that have duplicates or links.

    Each cluster is collapsed into a single graph node, and cluster membership counts as one link.
    """
    edges = found.join(clusters, "set_id", "left").join(
        clusters.toDF("parent", "parents_clan"), "parent", "left"
    )
    node = F.coalesce("clan", "set_id")
    parent = F.coalesce("parents_clan", "parent")
    roots = connected_components(
        edges.select(node.alias("node"), parent.alias("parent"))
    )
    link_counts = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    joined = (
        sets.join(link_counts, "set_id", "left")
        .join(clusters, "set_id", "left")
        .withColumn("node", node)
    )
    n_links = (
        F.col("copies") - 1 + F.zeroifnull("links") + F.isnotnull("clan").cast("int")
    )
    labeled = joined.join(stage(roots, "roots"), "node", "left")
    labeled = labeled.select(
        "set_id",
        "first",
        F.coalesce("root", "node").alias("root"),
        n_links.alias("n_links"),
    )
    labeled = stage(labeled.filter("n_links > 0"), "linked-sets")
    leaders = stage(
        labeled.groupBy("root").agg(F.min("first").alias("leader")), "group-leaders"
    )
    return labeled.join(leaders, "root").select("set_id", "leader", "n_links")
