"""Cluster similar texts within candidate groups into exact connected components, without enumerating all pairs.

Each group is partitioned into *cells* of two adjacent size bands, which are resolved iteratively. Each
iteration samples *probes* from the members outside a cell's largest component (counted in ``strays``),
compares them with all members tile by tile, and removes them from the cell. A cell is resolved once its
members share one component, because pairs within a component can't change the result. A million near-duplicates
therefore need a few probes rather than quadratic work. The probe count grows until every cell is resolved.

For the same reason, one edge into a component is enough, so only a probe's best-scoring candidate there is
verified. If it fails and other candidates were skipped, the probe is retried against all of them next iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.steps import store
from ridelake.llm.tiles import Jaccard
from ridelake.llm.union_find import connected_components
from ridelake.operators.joins import skew_aware_join
from ridelake.sources.location import Location

FINGERPRINT_COLUMNS = ["handle", "check"]

_FIRST_PROBES, _PROBE_GROWTH = 3, 32
_BLOCK_BYTES, _BYTES_BESIDE_BITMAP = 128 << 10, 64
_MAX_BITMAP_WORDS = 1 << 20


def fingerprint(text: str) -> list[Column]:
    """Return a 128-bit text fingerprint as two columns. The first, ``handle``, is enough for candidate generation."""
    return [F.xxhash64(text).alias("handle"), F.xxhash64(F.lit(1), text).alias("check")]


def cluster_similar_texts(
    texts: DataFrame, groups: DataFrame, jaccard: Jaccard, folder: Location
) -> DataFrame:
    """Return the fingerprint and ``component`` of each text that is similar to a different text in one of its groups.

    ``texts`` has the fingerprint columns and ``text``, and may contain duplicates; ``groups`` has ``group`` and ``handle``.
    """
    nodes = active_nodes = store(_build_nodes(texts, groups, jaccard), folder)
    members = store(_assign_cells(groups, nodes), folder)
    components = _empty_components(nodes)
    edges = components.toDF("left", "right")
    for iteration in count():
        n_probes = _FIRST_PROBES * _PROBE_GROWTH**iteration
        unresolved = store(_select_unresolved_cells(members, n_probes), folder)
        candidate_pairs = store(
            _screen(unresolved, active_nodes, n_probes, jaccard), folder
        )
        new_edges = store(
            _verify(candidate_pairs, active_nodes, jaccard).drop("overlap"), folder
        )
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            components = connected_components(edges, folder)
        retry_nodes = (
            candidate_pairs.where("withheld")
            .join(new_edges, ["left", "right"], "left_anti")
            .selectExpr("probe AS node")
        )
        remaining = _remaining(unresolved, retry_nodes, n_probes, folder)
        members = store(
            _relabel_components(remaining, components).select(members.columns), folder
        )
        if members.isEmpty():
            return nodes.join(components, "node").select(
                *FINGERPRINT_COLUMNS, "component"
            )
        if iteration == 0:
            active_nodes = store(nodes.join(members, "node", "left_semi"), folder)


def find_similar_pairs(
    texts: DataFrame, groups: DataFrame, jaccard: Jaccard, folder: Location
) -> DataFrame:
    """Return each similar pair of distinct texts in a group once, as ``left`` and ``right`` fingerprints and ``overlap``.

    Runs one iteration, exhaustively probing all members outside a cell's largest component, so cost grows with output size.
    """
    nodes = store(_build_nodes(texts, groups, jaccard), folder)
    members = store(
        _assign_cells(groups, nodes).withColumn("exhaustive", F.lit(True)), folder
    )
    n_probes = nodes.count()
    cells = store(_select_unresolved_cells(members, n_probes), folder)
    edges = store(
        _verify(
            store(_screen(cells, nodes, n_probes, jaccard), folder), nodes, jaccard
        ),
        folder,
    )
    for side in ("left", "right"):
        fingerprints = nodes.select(
            F.col("node").alias(side),
            F.struct(*FINGERPRINT_COLUMNS).alias("fingerprint"),
        )
        edges = (
            edges.join(fingerprints, side)
            .drop(side)
            .withColumnRenamed("fingerprint", side)
        )
    return edges


def with_cluster_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace the fingerprint columns with a ``class`` id shared by exact duplicates and by all texts in a component."""
    check = F.when(F.col("component").isNull(), F.col("check")).otherwise(0)
    cluster_id = F.struct(
        F.coalesce("component", "handle").alias("name"), check.alias("check")
    )
    return (
        df.join(clusters, FINGERPRINT_COLUMNS, "left")
        .withColumn("class", cluster_id)
        .drop(*FINGERPRINT_COLUMNS, "component")
    )


def prefilter_by_bitmap(df: DataFrame, handles: DataFrame) -> DataFrame:
    """Keep rows whose ``handle`` is in ``handles``, plus false positives, using a size-capped broadcast bitmap.

    This avoids shuffling most non-matching rows. The filter loses selectivity beyond roughly ten million handles.
    """
    n_words = min(handles.count() + 1, _MAX_BITMAP_WORDS)
    word = F.pmod(F.shiftright("handle", 6), n_words).alias("word")
    bit = F.col("handle").bitwiseAND(63).cast("int")
    bitmap = handles.groupBy(word).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")
    )
    joined = df.select("*", word).join(F.broadcast(bitmap), "word")
    return joined.where(F.getbit("bits", bit) == 1).select(df.columns)


def _build_nodes(texts: DataFrame, groups: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return the distinct texts that belong to any group, each with a node id and its signature."""
    texts_by_handle = (
        prefilter_by_bitmap(texts, groups)
        .groupBy("handle")
        .agg(F.collect_set("text").alias("texts"))
    )
    candidates = texts_by_handle.join(
        groups.select("handle").distinct(), "handle", "left_semi"
    )
    distinct_texts = candidates.select(F.explode("texts").alias("text")).select(
        *fingerprint("text"), "text"
    )
    schema = "handle long, check long, text string, size long, band int, bitmap binary"
    return distinct_texts.mapInArrow(jaccard.sign, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _empty_components(nodes: DataFrame) -> DataFrame:
    return (
        nodes.sparkSession.range(0).selectExpr("id AS node", "id AS component").limit(0)
    )


def _assign_cells(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node to two cells per group: that of its own size band (``at_home``) and the next larger one.

    Every node starts in its own ``component``.
    """
    node_sizes = nodes.select(
        "handle",
        "node",
        "band",
        (F.length("bitmap") + _BYTES_BESIDE_BITMAP).alias("row_bytes"),
    )
    assignments = groups.join(node_sizes, "handle").withColumn(
        "step", F.explode(F.lit([0, 1]))
    )
    return assignments.select(
        F.xxhash64("group", F.col("band") + F.col("step")).alias("cell"),
        "node",
        (F.col("step") == 0).alias("at_home"),
        "row_bytes",
        F.lit(False).alias("exhaustive"),
        F.col("node").alias("component"),
    )


def _select_unresolved_cells(members: DataFrame, n_probes: int) -> DataFrame:
    """Return the members of unresolved cells, sampling about ``n_probes`` (at least one) per cell as probes."""
    prioritized = members.withColumn("draw", _probe_priority("node"))
    component_stats = prioritized.groupBy("cell", "component").agg(
        F.count("*").alias("members"),
        F.min("draw").alias("draw"),
        F.bool_or("at_home").alias("at_home"),
        F.max("row_bytes").alias("row_bytes"),
    )
    cell_stats = component_stats.groupBy("cell").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("strays"),
        F.max_by("component", F.col("members") + F.col("draw") / 2).alias("largest"),
        F.min_by("draw", F.col("members") + F.col("draw") / 2).alias("sure_draw"),
        F.ceil(_BLOCK_BYTES / F.max("row_bytes")).alias("block_rows"),
        F.bool_or("at_home").alias("inhabited"),
    )
    is_sampled = (F.col("draw") * F.col("strays") < n_probes) | (
        F.col("draw") == F.col("sure_draw")
    )
    unresolved = skew_aware_join(
        prioritized,
        cell_stats.where((F.col("strays") > 0) & F.col("inhabited")),
        "cell",
    )
    is_probe = ((F.col("component") != F.col("largest")) & is_sampled).alias("is_probe")
    return unresolved.select(
        *members.columns, "members", "strays", "block_rows", is_probe
    )


def _screen(
    unresolved: DataFrame, nodes: DataFrame, n_probes: int, jaccard: Jaccard
) -> DataFrame:
    """Split each cell's probes and members into size-bounded blocks, and screen each block pair (tile) for candidates."""

    def assign_block(n_rows: Column) -> Column:
        return F.pmod(F.xxhash64("node", "cell"), F.ceil(n_rows / F.col("block_rows")))

    def list_blocks(n_rows: Column) -> Column:
        return F.sequence(F.lit(0), F.ceil(n_rows / F.col("block_rows")) - 1)

    def assign_tile(
        probe_block: Column, member_block: Column, is_probe: bool
    ) -> Column:
        return F.struct(
            probe_block.alias("down"),
            member_block.alias("across"),
            F.lit(is_probe).alias("probing"),
        )

    probe_count = F.least("strays", F.lit(n_probes))
    member_count = F.col("members")
    member_tiles = F.transform(
        list_blocks(probe_count),
        lambda block: assign_tile(block, assign_block(member_count), False),
    )
    probe_tiles = F.transform(
        list_blocks(member_count),
        lambda block: assign_tile(assign_block(probe_count), block, True),
    )
    tile_rows = unresolved.join(nodes.select("node", "size", "bitmap"), "node").select(
        "cell",
        F.struct("node", "component", "exhaustive", "size", "bitmap").alias(
            "signature"
        ),
        F.inline(
            F.when(F.col("is_probe"), F.concat(member_tiles, probe_tiles)).otherwise(
                member_tiles
            )
        ),
    )
    tiles = (
        tile_rows.repartition("cell", "down", "across")
        .groupBy("cell", "down", "across")
        .agg(
            F.collect_list(F.when(F.col("probing"), F.col("signature"))).alias(
                "probes"
            ),
            F.collect_list(F.when(~F.col("probing"), F.col("signature"))).alias(
                "members"
            ),
            F.min(F.length("signature.bitmap")).alias("width"),
        )
    )
    non_empty_tiles = tiles.where(
        (F.size("probes") > 0) & (F.size("members") > 0)
    ).select("probes", "members", "width")
    schema = "probe long, target long, partner long, promise double, withheld boolean"
    has_skipped_candidates = F.bool_or("withheld") | (
        F.min("partner") < F.max("partner")
    )
    best_candidates = (
        non_empty_tiles.mapInArrow(jaccard.screen, schema)
        .groupBy("probe", "target")
        .agg(
            F.max_by("partner", "promise").alias("partner"),
            has_skipped_candidates.alias("withheld"),
        )
    )
    endpoints = F.sort_array(
        F.array(
            [
                F.struct(_probe_priority(side), F.col(side).alias("node"))
                for side in ("probe", "partner")
            ]
        )
    )
    return best_candidates.select(
        "probe",
        "withheld",
        endpoints[1]["node"].alias("left"),
        endpoints[0]["node"].alias("right"),
    )


def _verify(pairs: DataFrame, nodes: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Keep the similar pairs. Probe texts are joined last, once their partitions are large enough for Spark to split."""
    pairs = pairs.select("left", "right").distinct()
    for side in ("left", "right"):
        pairs = pairs.join(
            nodes.selectExpr(f"node AS {side}", f"text AS {side}_text"), side
        )
    return pairs.mapInArrow(jaccard.verify, "left long, right long, overlap long")


def _remaining(
    unresolved: DataFrame, retry_nodes: DataFrame, n_probes: int, folder: Location
) -> DataFrame:
    """Return the next iteration's members. Probes are dropped, except ``retry_nodes``, which become exhaustive."""
    retry_probes = skew_aware_join(
        unresolved.where("is_probe"), retry_nodes.distinct(), "node", "left_semi"
    )
    retry_probes = store(retry_probes.withColumn("exhaustive", F.lit(True)), folder)
    partially_probed = unresolved.where(F.col("strays") > n_probes)
    pending_cells = store(
        partially_probed.unionByName(retry_probes).select("cell").distinct(), folder
    )
    return (
        unresolved.where(~F.col("is_probe"))
        .join(pending_cells, "cell", "left_semi")
        .unionByName(retry_probes)
    )


def _relabel_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Update each member's ``component`` to its latest assignment."""
    labelled = members.drop("component").join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _probe_priority(node: str) -> Column:
    """Hash each node to a deterministic value in [0, 1). Nodes with lower values are sampled as probes first."""
    return F.shiftrightunsigned(F.xxhash64(node), 11) / 2.0**53
