"""Benchmark decontamination that also detects questions whose numbers, names or units were changed.

Documents and benchmark items are normalized to templates, and all n-gram windows of a document's template are
hash-joined with those of the items. Windows that match at the same offset form an *alignment*, which binds
the item's slot values to the document's. An alignment counts if it is *consistent*: each item value has one
replacement, and distinct names stay distinct. It must also contain a few non-placeholder words, since placeholders
alone match any list. Otherwise only its unchanged windows count.

To avoid pairing every list with every other, a placeholder-only window is indexed twice: by its literal values,
which match anywhere, and by its template as an *extending* window, which is looked up only at the position implied
by an alignment of windows that contain words. Every token of an item can thus be covered, changed or not.

A boilerplate phrase can occur in thousands of items and in a large part of the corpus. Its windows are therefore
only *supporting*: they are joined to an item only after the document has matched one of that item's other windows.
This doesn't reduce recall, because an item has supporting windows only if they and its extending windows together
cover too few tokens to count as contamination.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.documents import document_key, wrap_with_key, sanitize_text
from ridelake.llm.steps import store
from ridelake.llm.templates import NAME, is_placeholder, with_template
from ridelake.operators.joins import skew_aware_join
from ridelake.sources.location import Location
from ridelake.sources.scratch import create_scratch_folder

_ITEM_VARIANT_COLUMNS = ["item_id", "spelling", "item_tokens", "width"]
_INDEX_ROW_BYTES = 128
# A window that occurs in more item variants than this is boilerplate. The threshold affects only performance.
_MAX_ITEM_VARIANTS = 16


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover ``min_tokens`` of the item, or all of a shorter item.
    Changed values count only in an alignment with at least ``min_words`` non-placeholder tokens. An item with
    fewer matches only with its original values, and one with fewer tokens in total, like "7 km", never matches.
    The item index is broadcast if its estimated size is at most ``max_broadcast_bytes``, and shuffled otherwise.
    """

    window: int = 8
    min_tokens: int = 13
    min_words: int = 3
    max_broadcast_bytes: int = 128 << 20


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids``, ``coverage`` and ``reparameterised`` for every row.

    ``benchmark`` has ``item_id`` and ``text``. ``coverage`` is the highest matched fraction of any item found, or
    0 if there is none. ``reparameterised`` is true if some item matched only with different slot values.

    Null and empty texts on either side never match. Long texts are not truncated. Items with identical texts are
    all listed, sorted by id, and a duplicate item is listed once. Ids may be null, and duplicate rows get the same
    result. Extra columns are ignored. An empty corpus returns no rows; an empty benchmark marks all documents clean.
    """
    results = documents.select(document_key()).join(
        _find_contaminated_documents(documents, benchmark, config), "document", "left"
    )
    return results.select(
        "document.doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that :func:`find_contamination` doesn't flag, preserving all columns."""
    return (
        wrap_with_key(documents)
        .join(
            _find_contaminated_documents(documents, benchmark, config),
            "document",
            "left_anti",
        )
        .select("row.*")
    )


def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return a materialized DataFrame with one row per contaminated ``document``."""
    with create_scratch_folder(documents.sparkSession) as work:
        index = store(
            _mark_supporting_windows(
                store(_build_item_windows(benchmark, config), work), config
            ),
            work,
        )
        return store(
            _find_covered_items(
                _accepted_tokens(
                    _find_matching_windows(documents, index, config, work)
                ),
                config,
            )
        )


def _find_covered_items(tokens: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the items that meet the token coverage threshold, aggregated per ``document``."""
    eligible_tokens = tokens.where(
        F.col("unchanged") | (F.col("words") >= max(config.min_words, 1))
    )
    token_counts = eligible_tokens.groupBy("document", *_ITEM_VARIANT_COLUMNS).agg(
        F.size(F.collect_set("token")).alias("covered"),
        F.size(F.collect_set(F.when(F.col("unchanged"), F.col("token")))).alias(
            "unchanged"
        ),
    )
    required_count = _required_token_count(config)
    items = (
        token_counts.where(F.col("covered") >= required_count)
        .groupBy("document", "item_id")
        .agg(
            F.max(F.col("covered") / F.col("item_tokens")).alias("coverage"),
            F.bool_and(F.col("unchanged") < required_count).alias("reparameterised"),
        )
    )
    return items.groupBy("document").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )


def _required_token_count(config: MatchConfig) -> Column:
    return F.least(F.lit(config.min_tokens), "item_tokens")


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the windows of each item with their ``slots``. An item shorter than a window becomes a single window.

    Names can't be detected in single-case text, so each item also gets a lowercase variant, keyed by ``spelling``.
    """
    variants = benchmark.select(
        "item_id",
        F.explode(F.array(sanitize_text(), F.lower(sanitize_text()))).alias("text"),
    )
    items = with_template(
        variants.distinct().withColumn("spelling", F.xxhash64("text"))
    ).withColumns(
        {
            "item_tokens": F.size("template"),
            "width": F.least(F.size("template"), F.lit(config.window)),
        }
    )
    window_tokens = F.transform(
        F.slice("template", F.col("start") + 1, F.col("width")),
        lambda token, pos: F.struct(
            token.alias("kind"),
            pos.alias("place"),
            F.get("values", F.col("start") + pos).alias("value"),
        ),
    )
    slots = F.filter(window_tokens, lambda token: is_placeholder(token["kind"]))
    windows = _explode_windows(
        items.where(F.col("item_tokens") >= max(config.min_words, 1)), config.window
    )
    is_extending = F.explode(
        F.when(_is_placeholder_only(), F.lit([False, True])).otherwise(F.lit([False]))
    )
    index = windows.select(
        "window",
        *_ITEM_VARIANT_COLUMNS,
        F.col("start").alias("item_start"),
        slots.alias("slots")
    )
    join_key = F.when(
        _is_placeholder_only() & ~F.col("extending"), _literal_key("slots.value")
    ).otherwise(F.col("window"))
    return index.withColumn("extending", is_extending).withColumn("window", join_key)


def _is_placeholder_only() -> Column:
    return F.size("slots") == F.col("width")


def _literal_key(values_column: str) -> Column:
    return F.xxhash64("window", values_column)


def _mark_supporting_windows(index: DataFrame, config: MatchConfig) -> DataFrame:
    """Mark an item's boilerplate windows as ``supporting``, unless they alone could flag a document as contaminated."""
    boilerplate_flags = index.groupBy("window").agg(
        (F.count_distinct("spelling") > _MAX_ITEM_VARIANTS).alias("stock")
    )
    flagged = skew_aware_join(index, boilerplate_flags, "window")
    boilerplate_starts = F.collect_set(
        F.when(F.col("stock") | F.col("extending"), F.col("item_start"))
    )
    boilerplate_coverage = flagged.groupBy("spelling", "width").agg(
        F.size(_covered_token_positions(boilerplate_starts)).alias("stock_tokens")
    )
    is_supporting = F.col("stock") & (
        F.col("stock_tokens") < _required_token_count(config)
    )
    return skew_aware_join(
        flagged, boilerplate_coverage.drop("width"), "spelling"
    ).select(*index.columns, is_supporting.alias("supporting"))


def _explode_windows(templates: DataFrame, max_width: int) -> DataFrame:
    """Return a row per sliding window of ``width`` tokens, with its ``start`` and its template hash as ``window``."""
    last_start = F.size("template") - F.col("width")
    exploded = templates.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    window_tokens = [
        F.when(F.col("width") > pos, F.get("template", F.col("start") + pos))
        for pos in range(max_width)
    ]
    return exploded.withColumn("window", F.xxhash64(*window_tokens))


def _find_matching_windows(
    documents: DataFrame, index: DataFrame, config: MatchConfig, work: Location
) -> DataFrame:
    """Return the document-item window matches that can affect the result, with the document's tokens as ``fillers``."""
    size_estimate = F.sum(F.octet_length(F.to_json("slots")) + _INDEX_ROW_BYTES)
    widths, index_bytes = index.agg(
        F.collect_set("width"), F.coalesce(size_estimate, F.lit(0))
    ).first()
    templates = with_template(
        documents.select(document_key(), sanitize_text().alias("text"))
    )
    windows = _explode_windows(
        templates.withColumn("width", F.explode(F.lit(widths).cast("array<int>"))),
        config.window,
    )
    fillers = F.slice("values", F.col("start") + 1, F.col("width")).alias("fillers")
    item_windows = (
        F.broadcast(index) if index_bytes <= config.max_broadcast_bytes else index
    )
    hits = store(
        windows.select("document", "window", "start", fillers).join(
            item_windows, "window", "left_semi"
        ),
        work,
    )
    probes = hits.withColumn(
        "window", F.explode(F.array("window", _literal_key("fillers")))
    )
    non_extending = item_windows.where(~F.col("extending"))
    seed_matches = probes.join(non_extending.where(~F.col("supporting")), "window")
    supporting_candidates = (
        seed_matches.select("document", "spelling")
        .distinct()
        .join(non_extending.where("supporting"), "spelling")
    )
    matches = seed_matches.unionByName(
        supporting_candidates.join(probes, ["document", "window"])
    )
    return matches.unionByName(
        _extend_matches(matches, hits, item_windows.where("extending"))
    )


def _extend_matches(
    matches: DataFrame, hits: DataFrame, extending_windows: DataFrame
) -> DataFrame:
    """Return the placeholder-only window matches that belong to an alignment of ``matches`` containing words."""
    offset = (F.col("start") - F.col("item_start")).alias("distance")
    alignments = (
        matches.where(~_is_placeholder_only())
        .select("document", "spelling", offset)
        .distinct()
    )
    expected_windows = alignments.join(extending_windows, "spelling").withColumn(
        "start", F.col("item_start") + F.col("distance")
    )
    return expected_windows.drop("distance").join(hits, ["document", "window", "start"])


def _accepted_tokens(matches: DataFrame) -> DataFrame:
    """Return each item ``token`` covered by an alignment, and whether it is in an ``unchanged`` window.

    ``words`` is the number of non-placeholder tokens in that alignment.
    """
    bindings = F.transform(
        "slots",
        lambda slot: slot.withField(
            "filler", F.get("fillers", slot["place"])
        ).dropFields("place"),
    )
    is_unchanged = F.forall(
        bindings, lambda binding: binding["value"] == binding["filler"]
    )
    slot_tokens = F.transform("slots", lambda slot: F.col("item_start") + slot["place"])
    alignments = matches.groupBy(
        "document", *_ITEM_VARIANT_COLUMNS, F.col("start") - F.col("item_start")
    ).agg(
        F.array_distinct(F.flatten(F.collect_set(bindings))).alias("bindings"),
        _covered_token_positions(F.collect_set("item_start")).alias("all_tokens"),
        F.flatten(F.collect_set(slot_tokens)).alias("slot_tokens"),
        _covered_token_positions(
            F.collect_set(F.when(is_unchanged, F.col("item_start")))
        ).alias("unchanged_tokens"),
    )
    name_bindings = F.filter("bindings", lambda binding: binding["kind"] == NAME)
    is_consistent = _all_distinct(F.col("bindings.value")) & _all_distinct(
        name_bindings["filler"]
    )
    changed_tokens = F.when(
        is_consistent, F.array_except("all_tokens", "unchanged_tokens")
    ).otherwise(F.array())
    with_word_counts = alignments.withColumn(
        "words", F.size(F.array_except("all_tokens", "slot_tokens"))
    )
    tokens = with_word_counts.select(
        "*",
        F.posexplode(F.concat("unchanged_tokens", changed_tokens)).alias(
            "nth", "token"
        ),
    )
    return tokens.withColumn("unchanged", F.col("nth") < F.size("unchanged_tokens"))


def _covered_token_positions(starts: Column) -> Column:
    return F.array_distinct(
        F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + F.col("width") - 1)
            )
        )
    )


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)
