"""Audits of roles and grants. These only report on access; the catalog enforces it.

A grant's scope is ROLE (the grantee inherits a role and everything that role holds), OBJECT (a privilege
on one object), ALL or FUTURE (a privilege on the objects of a schema and kind that were created up to, or
after, the time of the grant, respectively).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import or_zero
from ridelake.governance.masking import EXEMPT_ROLES
from ridelake.operators.bags import count_row_occurrences, union_all, drop_null_rows
from ridelake.operators.graph import shortest_paths, shortest_paths_from
from ridelake.operators.joins import skew_aware_join
from ridelake.operators.ordered import with_running_total
from ridelake.sources.scratch import materialize

READ_ONLY_SUFFIX = "_RO"
READ_ONLY_PRIVILEGES = ("SELECT", "USAGE", "MONITOR")
READ_PRIVILEGES = ("SELECT", "ALL")
READABLE_KINDS = ("TABLE", "DYNAMIC TABLE", "VIEW")

_SCHEMA_AND_KIND = ["object_schema", "object_kind"]


def resolve_role_inheritance(grants_df: DataFrame) -> DataFrame:
    """Return each grantee's direct and inherited roles, with the minimum depth and a mutual inheritance flag."""
    pair_window = Window.partitionBy(
        F.least("source", "target"), F.greatest("source", "target")
    )
    return shortest_paths(_get_role_edges(grants_df)).select(
        F.col("source").alias("grantee"),
        F.col("target").alias("held_role"),
        "depth",
        (F.count("*").over(pair_window) == 2).alias("is_mutual"),
    )


def get_direct_privileges(grants_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return the privileges on catalog objects granted directly to each grantee. May contain duplicates."""
    grants_df = grants_df.where(F.isnotnull("privilege_name"))
    privilege_keys = ["grantee", "privilege_name"]
    object_level_df = objects_df.join(
        _get_object_grants(grants_df).select(*privilege_keys, "object_id"), "object_id"
    )
    schema_level_df = skew_aware_join(
        objects_df,
        _aggregate_schema_grants(grants_df, *privilege_keys),
        _SCHEMA_AND_KIND,
    ).where(_is_covered_by_schema_grant())
    return object_level_df.unionByName(
        schema_level_df.select(object_level_df.columns)
    ).select("grantee", "object_id", "privilege_name", *_SCHEMA_AND_KIND)


def effective_privileges(grants_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return each grantee's privileges per object, with the minimum inheritance depth (0 for a direct grant)."""
    direct_df = get_direct_privileges(grants_df, objects_df)
    role_paths_df = _add_self_paths(
        shortest_paths(_get_role_edges(grants_df)), grants_df.select("grantee")
    )
    inherited_df = role_paths_df.join(
        direct_df.withColumnRenamed("grantee", "target"), "target"
    )
    return (
        inherited_df.withColumnRenamed("source", "grantee")
        .groupBy(direct_df.columns)
        .agg(F.min("depth").alias("depth"))
    )


def find_read_only_violations(grants_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return each read-only role's excess privileges, with the role they come from and the object count."""
    inherited_roles_df = shortest_paths_from(
        _get_role_edges(grants_df), _is_read_only("source")
    )
    role_paths_df = _add_self_paths(
        inherited_roles_df, grants_df.where(_is_read_only("grantee")).select("grantee")
    )
    role_paths_df = role_paths_df.selectExpr("source AS role_name", "target AS grantee")
    excess_grants_df = grants_df.where(
        ~F.col("privilege_name").isin(*READ_ONLY_PRIVILEGES)
    )
    excess_grants_df = skew_aware_join(
        excess_grants_df,
        role_paths_df.select("grantee").distinct(),
        "grantee",
        "left_semi",
    )
    object_counts_df = (
        get_direct_privileges(excess_grants_df, objects_df)
        .groupBy("grantee", "privilege_name", "object_schema")
        .agg(F.count_distinct("object_id").alias("objects"))
    )
    return skew_aware_join(role_paths_df, object_counts_df, "grantee").selectExpr(
        "role_name", "grantee AS via_role", "privilege_name", "object_schema", "objects"
    )


def find_objects_without_read_grant(
    grants_df: DataFrame, objects_df: DataFrame
) -> DataFrame:
    """Return tables and views with no direct read grant to a read-only role, and count the grantees that have one."""
    read_grants_df = grants_df.where(F.col("privilege_name").isin(*READ_PRIVILEGES))
    read_only_grants_df = read_grants_df.where(_is_read_only("grantee"))
    readable_df = objects_df.where(F.col("object_kind").isin(*READABLE_KINDS))
    uncovered_df = skew_aware_join(
        readable_df,
        _aggregate_schema_grants(read_only_grants_df),
        _SCHEMA_AND_KIND,
        "left",
    ).where(~_is_covered_by_schema_grant())
    uncovered_df = uncovered_df.join(
        _get_object_grants(read_only_grants_df).select("object_id").distinct(),
        "object_id",
        "left_anti",
    )
    uncovered_df = materialize(uncovered_df.select(objects_df.columns))

    schema_grants_df = _aggregate_schema_grants(read_grants_df, "grantee")
    object_level_df = skew_aware_join(
        uncovered_df,
        _get_object_grants(read_grants_df).select("grantee", "object_id").distinct(),
        "object_id",
    )
    object_level_only_df = object_level_df.join(
        schema_grants_df, ["grantee", *_SCHEMA_AND_KIND], "left"
    ).where(~_is_covered_by_schema_grant())
    return (
        _with_schema_grant_count(uncovered_df, schema_grants_df)
        .join(
            count_row_occurrences(
                object_level_only_df.select("object_id"), "object_readers"
            ),
            "object_id",
            "left",
        )
        .select(
            *objects_df.columns,
            (F.col("schema_readers") + or_zero("object_readers")).alias("other_readers")
        )
    )


def find_users_who_can_unmask(grants_df: DataFrame) -> DataFrame:
    """Return the users who hold a masking-exempt role, and the direct role grants through which they hold it.

    The graph is traversed in reverse from the exempt roles, which skips the rest of the role hierarchy.
    """
    edges_df = _get_role_edges(grants_df)
    reversed_edges_df = edges_df.selectExpr("target AS source", "source AS target")
    is_exempt = F.col("source").isin(*EXEMPT_ROLES)
    exempt_roles_df = reversed_edges_df.where(is_exempt).select("source")
    exempt_paths_df = _add_self_paths(
        shortest_paths_from(reversed_edges_df, is_exempt), exempt_roles_df
    )
    users_df = (
        grants_df.where(F.col("grantee_kind") == "USER")
        .selectExpr("grantee AS source")
        .distinct()
    )
    user_roles_df = skew_aware_join(
        edges_df.distinct(), users_df, "source", "left_semi"
    ).selectExpr("source AS user_name", "target")
    shortest_path = F.min(F.struct("depth", "target"))
    return (
        user_roles_df.join(exempt_paths_df, "target")
        .groupBy("user_name", F.col("source").alias("exempt_role"))
        .agg(
            (shortest_path["depth"] + 1).alias("depth"),
            shortest_path["target"].alias("first_role"),
            F.count("*").alias("entry_roles"),
        )
    )


def find_stale_grants(grants_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return the object-level grants that can be revoked without changing anyone's access.

    ``reason`` is OBJECT_DROPPED, or COVERED_BY_SCHEMA if the grantee has the same privilege through
    a schema-level grant.
    """
    privilege_keys = ["grantee", "privilege_name"]
    object_grants = drop_null_rows(
        _get_object_grants(grants_df), "privilege_name", "object_id"
    ).groupBy(*privilege_keys, "object_id")
    object_grants = object_grants.agg(
        F.count("*").alias("grants"), F.max("granted_at").alias("last_granted_at")
    )
    enriched_df = object_grants.join(objects_df, "object_id", "left")
    reason = F.when(F.isnull("created_at"), "OBJECT_DROPPED").when(
        _is_covered_by_schema_grant(), "COVERED_BY_SCHEMA"
    )
    return (
        skew_aware_join(
            enriched_df,
            _aggregate_schema_grants(grants_df, *privilege_keys),
            [*privilege_keys, *_SCHEMA_AND_KIND],
            "left",
        )
        .select(*object_grants.columns, reason.alias("reason"))
        .where(F.isnotnull("reason"))
    )


def _get_role_edges(grants_df: DataFrame) -> DataFrame:
    memberships_df = grants_df.where(
        (F.col("grant_scope") == "ROLE") & F.isnotnull("granted_role")
    )
    return memberships_df.selectExpr("grantee AS source", "granted_role AS target")


def _add_self_paths(paths_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    return paths_df.unionByName(
        nodes_df.toDF("source")
        .distinct()
        .selectExpr("source", "source AS target", "0 AS depth")
    )


def _is_read_only(name: str) -> Column:
    return F.col(name).endswith(READ_ONLY_SUFFIX)


def _get_object_grants(grants_df: DataFrame) -> DataFrame:
    return grants_df.where(F.col("grant_scope") == "OBJECT")


def _aggregate_schema_grants(grants_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``keys``, schema and kind. Only the latest ALL and earliest FUTURE grant affect coverage."""
    scope = F.col("grant_scope")
    granted_at = F.col("granted_at")
    return (
        grants_df.where(scope.isin("ALL", "FUTURE"))
        .groupBy(*keys, *_SCHEMA_AND_KIND)
        .agg(
            F.max(F.when(scope == "ALL", granted_at)).alias("covers_until"),
            F.min(F.when(scope == "FUTURE", granted_at)).alias("covers_after"),
        )
    )


def _is_covered_by_schema_grant() -> Column:
    created_at = F.col("created_at")
    return F.coalesce(
        (created_at <= F.col("covers_until")) | (created_at > F.col("covers_after")),
        F.lit(False),
    )


def _with_schema_grant_count(
    objects_df: DataFrame, schema_grants_df: DataFrame
) -> DataFrame:
    """Add the number of ``schema_grants_df`` rows that cover each object, using a sweep line to avoid a range join.

    A row covers objects created up to ``covers_until`` or after ``covers_after``. Each interval boundary
    becomes a +1 or -1 event, and an object's count is the running total of those events at its creation time.
    """
    covers_until = F.col("covers_until")
    covers_after = F.col("covers_after")
    has_gap = ~F.coalesce(covers_until >= covers_after, F.lit(False))

    def build_event(timestamp: Column, delta: int, condition: Column) -> Column:
        return F.struct(
            timestamp.alias("created_at"), F.when(condition, delta).alias("change")
        )

    events = F.array(
        build_event(F.lit(None).cast("timestamp_ntz"), 1, covers_until.isNotNull()),
        build_event(covers_until, -1, covers_until.isNotNull() & has_gap),
        build_event(covers_after, 1, covers_after.isNotNull() & has_gap),
    )
    deltas_df = (
        schema_grants_df.select(*_SCHEMA_AND_KIND, F.inline(events))
        .where(F.isnotnull("change"))
        .groupBy(*_SCHEMA_AND_KIND, "created_at")
        .agg(F.sum("change").alias("change"))
    )
    # An event takes effect strictly after its timestamp, so objects with the same timestamp sort first.
    sort_order = [F.asc_nulls_first("created_at"), F.asc_nulls_last("object_id")]
    running_totals_df = with_running_total(
        union_all([objects_df, deltas_df]),
        _SCHEMA_AND_KIND,
        sort_order,
        "change",
        "schema_readers",
    )
    return running_totals_df.where(F.isnotnull("object_id"))
