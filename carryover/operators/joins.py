"""Join operators: cohorts, role-playing dimensions, lookups and orphans.

Spark chooses broadcast-hash or sort-merge joins from size statistics
(``spark.sql.autoBroadcastJoinThreshold``) and adaptive execution re-plans at
runtime; explicit ``broadcast`` hints appear only on code tables, staff
lists and bucket-offset tables, whose size is fixed by the domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carryover.functions.columns import as_int_text, normalize_key


def join_inner(base: DataFrame, steps: Sequence[tuple[DataFrame, Column | str | list]]) -> DataFrame:
    """Chain of inner equi-joins."""
    out = base
    for other, on in steps:
        out = out.join(other, on, "inner")
    return out


def join_optional(base: DataFrame, steps: Sequence[tuple[DataFrame, Column | str | list]]) -> DataFrame:
    """Chain of left joins; rows may multiply when the right side repeats keys."""
    out = base
    for other, on in steps:
        out = out.join(other, on, "left")
    return out


def join_roles(df: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, str], cols: Sequence[str]) -> DataFrame:
    """Join one dimension once per role, with prefixed columns.

    ``roles`` maps a foreign-key column of ``df`` to a prefix, e.g.
    ``{"address_id": "billing_", "postal_address_id": "shipping_"}``.
    """
    out = df
    for fk, prefix in roles.items():
        side = dim.select(F.col(dim_key).alias(f"__{prefix}key"), *[F.col(c).alias(prefix + c) for c in cols])
        out = out.join(side, out[fk] == side[f"__{prefix}key"], "left").drop(f"__{prefix}key")
    return out


def active_cohort(parents: DataFrame, parent_key: str, links: DataFrame, link_parent: str, link_member: str,
                  activity: DataFrame, activity_member: str) -> DataFrame:
    """Parents linked to at least one member that has activity.

    Two semi-joins: members with activity, then parents with such a member.
    Matching is on the member only, so a past parent of an active member is
    active too.
    """
    members = activity.select(F.col(activity_member).alias("__m")).where(F.col("__m").isNotNull())
    active_links = links.join(members, links[link_member] == members["__m"], "left_semi")
    return parents.join(active_links, parents[parent_key] == active_links[link_parent], "left_semi")


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL foreign keys with no parent row (a NULL-safe NOT IN)."""
    keys = child.select(F.col(child_key).alias("key")).where(F.col("key").isNotNull())
    parents = parent.select(F.col(parent_key).alias("__p")).where(F.col("__p").isNotNull())
    return keys.join(parents, keys["key"] == parents["__p"], "left_anti").distinct()


def join_aggregate(df: DataFrame, df_key: str | list, facts: DataFrame, fact_key: str | list, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate facts per key first, then left join; no facts gives NULL."""
    fk = [fact_key] if isinstance(fact_key, str) else list(fact_key)
    dk = [df_key] if isinstance(df_key, str) else list(df_key)
    grouped = facts.where(F.col(fk[0]).isNotNull()).groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(fk)]).agg(*aggs)
    cond = [df[d] == grouped[f"__k{i}"] for i, d in enumerate(dk)]
    out = df.join(grouped, cond, "left")
    return out.drop(*[f"__k{i}" for i in range(len(fk))])


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1, rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows per key under a total order.

    ``row_number`` filtered by a constant becomes a partial group limit before
    the shuffle (WindowGroupLimit), so a key holding a third of the rows is
    reduced on the map side first.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "__rn"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def latest_related(df: DataFrame, df_key: str, events: DataFrame, event_key: str, order: Sequence[Column],
                   value_cols: Sequence[Column | str]) -> DataFrame:
    """Left join to the first event per key (a correlated top-1 subquery)."""
    best = top_per_key(events, [event_key], order).select(F.col(event_key).alias("__ek"), *value_cols)
    return df.join(best, df[df_key] == best["__ek"], "left").drop("__ek")


def resolve_code_set(codes: DataFrame, pattern: str, exact: bool = False) -> DataFrame:
    """The single code set whose name matches, lowest id first.

    Returns one row: ``code_set_id`` and ``matches`` (sets that matched), so
    an ambiguous pattern is visible rather than silently resolved.
    """
    name = F.lower(F.col("code_set_name"))
    cond = (name == pattern.lower()) if exact else name.contains(pattern.lower())
    return (codes.where(cond)
            .agg(F.min("code_set_id").alias("code_set_id"), F.count_distinct("code_set_id").alias("matches")))


def code_values(codes: DataFrame, set_ids: DataFrame | int, as_integer: bool = False) -> DataFrame:
    """Value -> description of one code set; a repeated value keeps the greatest."""
    if isinstance(set_ids, int):
        chosen = codes.where(F.col("code_set_id") == set_ids)
    else:
        chosen = codes.join(F.broadcast(set_ids.select("code_set_id")), "code_set_id", "left_semi")
    key = as_int_text("value") if as_integer else F.col("value")
    return (chosen.select(key.alias("value"), "description")
            .where(F.col("value").isNotNull())
            .groupBy("value").agg(F.max("description").alias("description")))


def decode(df: DataFrame, col: str, lookup: DataFrame, out: str, as_integer: bool = False) -> DataFrame:
    """Code to description by a broadcast left join; unknown or NULL gives NULL.

    ``lookup`` is a value -> description frame from :func:`code_values`; code
    tables are small and fixed, so the broadcast has a known bound.
    """
    key = as_int_text(col) if as_integer else F.col(col)
    side = F.broadcast(lookup.select(F.col("value").alias(f"__v_{out}"), F.col("description").alias(out)))
    return df.join(side, key == side[f"__v_{out}"], "left").drop(f"__v_{out}")


def enrich(df: DataFrame, df_key: Column, registry: DataFrame | None, reg_key: str, cols: dict[str, Column | str]) -> DataFrame:
    """Left join to a second source on a normalised key.

    Without a registry the enriched columns are typed NULLs. Repeated
    registry keys multiply rows; pair with a deduplication step.
    """
    if registry is None:
        return df.withColumns({k: F.lit(None).cast("string") for k in cols})
    side = registry.select(normalize_key(reg_key).alias("__rk"),
                           *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in cols.items()])
    return df.join(side, df_key == side["__rk"], "left").drop("__rk")


def match_by_substring(codes: DataFrame, code_col: str, people: DataFrame, name_cols: Sequence[str], n: int = 6) -> DataFrame:
    """Theta join: people whose upper-cased name contains the code's first ``n`` characters.

    The people side is a fixed staff list and is broadcast, so the nested
    loop runs per code partition without a shuffle of the codes.
    """
    probe = F.upper(F.substring(F.col(code_col), 1, n))
    cond = None
    for c in name_cols:
        hit = F.coalesce(F.upper(F.col(c)).contains(probe), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    return codes.join(F.broadcast(people), cond, "inner")


def changed_links(df: DataFrame, key: str, new_col: str, existing: DataFrame, old_col: str) -> DataFrame:
    """The link to send per row and its outcome.

    send: the new link for new rows, or when the stored link differs
    NULL-safely; otherwise NULL. outcome: set, unchanged, stale (stored link
    non-NULL, new link NULL: never cleared) or missing.
    """
    ex = existing.select(F.col(key).alias("__ek"), F.col(old_col).alias("__old"), F.lit(True).alias("__exists"))
    j = df.join(ex, df[key] == ex["__ek"], "left")
    is_new = F.col("__exists").isNull()
    new = F.col(new_col)
    old = F.col("__old")
    send = F.when(is_new, new).when(~new.eqNullSafe(old), new)
    outcome = (F.when(send.isNotNull(), F.lit("set"))
               .when(~is_new & new.isNotNull() & new.eqNullSafe(old), F.lit("unchanged"))
               .when(~is_new & old.isNotNull() & new.isNull(), F.lit("stale"))
               .otherwise(F.lit("missing")))
    return j.withColumn("send", send).withColumn("outcome", outcome).drop("__ek", "__old", "__exists")


def follow_path(df: DataFrame, path: Sequence[tuple[str, DataFrame, str]], field: str, out: str) -> DataFrame:
    """Add a field of a distant parent, reached over any number of links.

    ``path`` lists (foreign key, table, key of that table), nearest table
    first; the first foreign key is a column of ``df``, each further one of
    the table before it. Keys must be unique. A NULL key or a missing row
    anywhere gives NULL and keeps the row.

    The path is resolved from its far end, so ``df``, usually the largest
    table, is joined once however long the path is.
    """
    keyed = None
    for i in reversed(range(len(path))):
        _, table, key = path[i]
        if keyed is None:
            keyed = table.select(F.col(key).alias("__key"), F.col(field).alias("__field"))
        else:
            near = table.select(F.col(key).alias("__near"), F.col(path[i + 1][0]).alias("__link"))
            keyed = (near.join(keyed, near["__link"] == keyed["__key"], "left")
                     .select(F.col("__near").alias("__key"), "__field"))
    return df.join(keyed, df[path[0][0]] == keyed["__key"], "left").drop("__key").withColumnRenamed("__field", out)


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, how: str = "left", rows_per_part: int = 1_000_000,
                tasks: int | None = None, sizes: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` to ``lookup`` by a key that may belong to a large share of all rows.

    Keys with more than ``rows_per_part`` rows are cut into parts by a hash of
    the row, and their lookup rows are repeated once for each part, so that no
    task gets all rows of a key. All other keys are joined as they are. ``how``
    is 'left' or 'inner'; rows without a key match nothing.

    ``tasks`` fixes the number of shuffle partitions. ``sizes`` may hold the
    same keys at least as often as ``rows``, if it is quicker to count.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup rows are repeated, so only left and inner joins are possible")
    parts = F.ceil(F.count(F.lit(1)) / rows_per_part).cast("bigint")
    heavy = (sizes or rows).groupBy(F.col(key).alias("__heavy")).agg(parts.alias("__parts")).where("__parts > 1 and __heavy is not null")
    heavy = F.broadcast(heavy)  # at most one key for every rows_per_part rows
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns])
    part = F.when(F.col(key).isNull(), row_hash).otherwise(F.pmod(row_hash, F.coalesce("__parts", F.lit(1))))
    dealt = rows.join(heavy, F.col(key) == F.col("__heavy"), "left").withColumn("__part", part).drop("__heavy", "__parts")
    repeated = (lookup.join(heavy, F.col(key) == F.col("__heavy"), "left")
                .withColumn("__part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("__parts", F.lit(1)) - 1)))
                .drop("__heavy", "__parts"))
    if tasks:
        dealt, repeated = (side.repartition(tasks, key, "__part") for side in (dealt, repeated))
    return dealt.join(repeated, [key, "__part"], how).drop("__part")
