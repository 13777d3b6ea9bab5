"""Keyed target tables: upsert, update, insert, clear, delete and merge.

The target is a plain table with a business key column (``external_id``).
Rows whose key is NULL are *unmanaged*: they belong to someone else and
every operation here passes them through untouched.

Each mutation is a pure function from the current state (and a change
set) to the next state plus rejects, so it can be re-run and tested
without side effects. :class:`TableVersions` publishes a state as a new
folder and never overwrites the version being read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carryover.operators.aggregates import attach, repeated_keys
from carryover.operators.delivery import number_rows


@dataclass
class Mutation:
    """Next state of a target plus the rows that could not be applied."""

    state: DataFrame
    rejects: DataFrame | None = None


def split_managed(target: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    return target.where(F.col(key).isNotNull()), target.where(F.col(key).isNull())


def unique_changes(changes: DataFrame, key: str, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Identical repeats collapse; a key with conflicting rows is rejected whole.

    Returns (accepted, rejects) where rejects carry an ``error`` column.
    ``repeated`` may give the keys held by several rows, as found by
    :func:`repeated_keys`. Then only their rows are compared with each other,
    and all other rows are accepted where they are.
    """
    missing, rows = changes.where(F.col(key).isNull()), changes.where(F.col(key).isNotNull())
    single = None
    if repeated is not None:
        keys = repeated.select(F.col(key).alias("__rk"))
        single, rows = (rows.join(keys, F.col(key) == F.col("__rk"), how) for how in ("left_anti", "left_semi"))
    tagged = rows.dropDuplicates().withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    accepted = tagged.where(F.col("__n") == 1).drop("__n")
    rejects = (missing.dropDuplicates().withColumn("error", F.lit("missing key"))
               .unionByName(tagged.where(F.col("__n") > 1).drop("__n").withColumn("error", F.lit("repeated key in changes"))))
    if single is not None:
        accepted = single.unionByName(accepted)
    return accepted, rejects


def upsert(target: DataFrame, changes: DataFrame, key: str = "external_id", repeated: DataFrame | None = None) -> Mutation:
    """Insert new keys and update matched ones; a NULL never overwrites.

    Columns present only in the target keep their values; columns present
    only in the changes are added. Running the same upsert on its own
    result changes nothing.

    The target is split by the change keys: rows whose key is not changed
    pass through an anti-join untouched, and only the touched rows are
    merged with the changes. When the change set is small the planner
    broadcasts its keys, so the target itself is never shuffled. ``repeated``
    is handed to :func:`unique_changes`.
    """
    accepted, rejects = unique_changes(changes, key, repeated)
    managed, unmanaged = split_managed(target, key)
    t_cols = [c for c in target.columns if c != key]
    c_cols = [c for c in accepted.columns if c != key]
    extra = [x for x in c_cols if x not in t_cols]
    order = [key] + t_cols + extra
    types = dict(accepted.dtypes)
    keys = accepted.select(F.col(key).alias("__ck"))
    untouched = (managed.join(keys, managed[key] == keys["__ck"], "left_anti")
                 .withColumns({x: F.lit(None).cast(types[x]) for x in extra}).select(*order))
    touched = managed.join(keys, managed[key] == keys["__ck"], "left_semi")
    old = touched.select(F.col(key).alias("__tk"), *[F.col(c).alias(f"__t_{c}") for c in t_cols])
    # a stored table with few values is small on disk but not in memory, so its size must not lead to a broadcast
    j = accepted.join(old.hint("merge"), accepted[key] == old["__tk"], "left")
    merged = j.select(
        F.col(key),
        *[(F.coalesce(F.col(c), F.col(f"__t_{c}")) if c in c_cols else F.col(f"__t_{c}")).alias(c) for c in t_cols],
        *[F.col(x) for x in extra])
    state = untouched.unionByName(merged).unionByName(unmanaged, allowMissingColumns=True)
    return Mutation(state, rejects)


def compare_changes(target: DataFrame, rows: DataFrame, cols: Sequence[str], key: str = "external_id") -> DataFrame:
    """``rows`` with ``change`` (created, updated or unchanged) and ``changed_fields``.

    Only ``cols`` are compared. A NULL never overwrites, so only non-NULL values
    that differ from the stored ones count; a stored NULL differs.
    """
    cols = sorted(c for c in cols if c != key)
    stored = target.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__tk"), *[F.col(c).alias(f"__t_{c}") for c in cols])
    differing = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"__t_{c}")), F.lit(c)) for c in cols]))
    found = F.col("__tk").isNotNull()
    return rows.join(stored, rows[key] == stored["__tk"], "left").select(
        *rows.columns,
        F.when(~found, "created").when(F.size(differing) > 0, "updated").otherwise("unchanged").alias("change"),
        F.when(found, differing).otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def update_by_id(target: DataFrame, changes: DataFrame, cols: Sequence[str], key: str = "external_id",
                 flag: str | None = "updated") -> tuple[Mutation, DataFrame]:
    """Update ``cols`` on matched keys only, sending NULLs too.

    Returns the mutation (with an optional ``flag`` column on the state) and
    the change rows skipped because their key is not in the target.
    """
    accepted, rejects = unique_changes(changes.select(key, *cols), key)
    managed, unmanaged = split_managed(target, key)
    ch = accepted.select(F.col(key).alias("__ck"), *[F.col(c).alias(f"__c_{c}") for c in cols], F.lit(True).alias("__hit"))
    j = managed.join(ch, managed[key] == ch["__ck"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    sel = []
    for c in target.columns:
        if c in cols:
            sel.append(F.when(hit, F.col(f"__c_{c}")).otherwise(F.col(c)).alias(c))
        else:
            sel.append(F.col(c))
    if flag:
        sel.append(hit.alias(flag))
        unmanaged = unmanaged.withColumn(flag, F.lit(False))
    state = j.select(*sel).unionByName(unmanaged)
    skipped = accepted.join(managed.select(F.col(key).alias("__tk")), accepted[key] == F.col("__tk"), "left_anti")
    return Mutation(state, rejects), skipped


def insert_outcomes(target: DataFrame, rows: DataFrame, key: str = "external_id") -> DataFrame:
    """Outcome of a create-only load for every input row.

    'exists' when the key is already in the target, 'created' for the first
    occurrence of a new key and 'duplicate' for its later occurrences.
    The first occurrence is the smallest under every column, so the choice
    does not depend on arrival order.
    """
    existing = target.select(F.col(key).alias("__tk")).where(F.col("__tk").isNotNull()).distinct()
    j = rows.join(existing, rows[key] == existing["__tk"], "left")
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in rows.columns])
    ranked = j.withColumn("__pos", F.row_number().over(w))
    outcome = (F.when(F.col("__tk").isNotNull(), F.lit("exists"))
               .when(F.col("__pos") == 1, F.lit("created"))
               .otherwise(F.lit("duplicate")))
    return ranked.withColumn("outcome", outcome).drop("__tk", "__pos")


def insert_rows(target: DataFrame, rows: DataFrame, key: str = "external_id", id_column: str | None = None) -> Mutation:
    """Append rows with new keys; existing and repeated keys become rejects.

    With ``id_column``, new rows get whole numbers that go on from the largest
    one in the target, in key order. Ranges of rows are numbered side by side.
    """
    outcomes = insert_outcomes(target, rows, key)
    created = outcomes.where(F.col("outcome") == "created").drop("outcome")
    if id_column:
        largest = target.agg(F.coalesce(F.max(id_column), F.lit(0)).cast("bigint").alias("__largest"))
        numbered = attach(number_rows(created, F.col(key), out=id_column), largest)
        created = numbered.withColumn(id_column, F.col(id_column) + F.col("__largest") + 1).drop("__largest")
    state = target.unionByName(created, allowMissingColumns=True)
    rejects = (outcomes.where(F.col("outcome") != "created")
               .withColumn("error", F.concat(F.lit("key "), F.col("outcome"))).drop("outcome"))
    return Mutation(state, rejects)


def clear_fields(target: DataFrame, where: Column, cols: Sequence[str], key: str = "external_id",
                 flag: str | None = "cleared") -> Mutation:
    """Set ``cols`` to NULL on managed rows where ``where`` holds."""
    hit = F.col(key).isNotNull() & F.coalesce(where, F.lit(False))
    types = dict(target.dtypes)
    tagged = target.withColumn("__hit", hit)
    out = tagged.withColumns({c: F.when(F.col("__hit"), F.lit(None).cast(types[c])).otherwise(F.col(c)) for c in cols})
    out = out.withColumnRenamed("__hit", flag) if flag else out.drop("__hit")
    return Mutation(out)


def delete_where(target: DataFrame, where: Column, key: str = "external_id") -> tuple[Mutation, DataFrame]:
    """Delete managed rows where the predicate holds; unmanaged rows stay.

    Returns the mutation and the deleted rows.
    """
    hit = F.col(key).isNotNull() & F.coalesce(where, F.lit(False))
    return Mutation(target.where(~hit)), target.where(hit)


def delete_keys(target: DataFrame, keys: DataFrame, key: str, keys_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows to keep and rows deleted, for a set of keys (anti and semi joins)."""
    k = keys.select(F.col(keys_col).alias("__dk")).where(F.col("__dk").isNotNull())
    kept = target.join(k, target[key] == k["__dk"], "left_anti")
    gone = target.join(k, target[key] == k["__dk"], "left_semi")
    return kept, gone


def delete_cascade(parents: DataFrame, parent_key: str, children: DataFrame, child_fk: str,
                   chosen: DataFrame, chosen_key: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Delete chosen parents and every child pointing to them.

    Returns ``{"children": (kept, deleted), "parents": (kept, deleted)}``;
    publish both kept frames together (children first) as one version.
    """
    kept_children, gone_children = delete_keys(children, chosen, child_fk, chosen_key)
    kept_parents, gone_parents = delete_keys(parents, chosen, parent_key, chosen_key)
    return {"children": (kept_children, gone_children), "parents": (kept_parents, gone_parents)}


def merge_crosswalk(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace whole rows by key (NULLs included) and append new keys."""
    kept = current.join(changes.select(F.col(key).alias("__ck")), current[key] == F.col("__ck"), "left_anti")
    return kept.unionByName(changes, allowMissingColumns=True)


def all_or_none(results: DataFrame, group: str, ok: str, atomic: Column) -> DataFrame:
    """Atomic request semantics: in an atomic group one failure fails every row.

    Adds ``ok_final``. The group-wide test is a windowed ``bool_and``; groups
    are delivery batches, whose size is fixed, so no group is unbounded.
    """
    group_ok = F.bool_and(F.col(ok)).over(Window.partitionBy(group))
    return results.withColumn("ok_final", F.when(atomic, group_ok & F.col(ok)).otherwise(F.col(ok)))


def derive_relations(contacts: DataFrame, account_col: str, contact_col: str) -> DataFrame:
    """One direct, active account-contact relation per linked contact."""
    return (contacts.where(F.col(account_col).isNotNull() & F.col(contact_col).isNotNull())
            .select(F.col(account_col).alias("account_external_id"),
                    F.col(contact_col).alias("contact_external_id"),
                    F.lit(True).alias("is_direct"), F.lit(True).alias("is_active"))
            .dropDuplicates(["account_external_id", "contact_external_id"]))


class TableVersions:
    """A keyed table stored as numbered Parquet versions under one folder.

    ``publish`` writes ``v<n+1>`` and never touches the folder being read,
    so a failed write leaves the current version intact and a re-run
    starts from it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _numbers(self, complete: bool) -> list[int]:
        fs, path = self._fs()
        if not fs.exists(path):
            return []
        found = [st.getPath() for st in fs.listStatus(path)]
        return sorted(int(p.getName()[1:]) for p in found if p.getName()[:1] == "v" and p.getName()[1:].isdigit()
                      and (not complete or fs.exists(p.suffix("/_SUCCESS"))))

    def versions(self) -> list[int]:
        """Numbers of the versions that were written to the end."""
        return self._numbers(complete=True)

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None, part: str | None = None) -> DataFrame | None:
        """One version, by default the current one; ``part`` names a table of a version that holds several."""
        v = self.current() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v{v}" + (f"/{part}" if part else ""))

    def read_or_empty(self, schema, part: str | None = None) -> DataFrame:
        """The current version (or ``part`` of it), or no rows of ``schema`` before the first one."""
        current = self.read(part=part)
        # limit(0) tells the planner that there are no rows, so that nothing is shuffled to meet them
        return self.spark.createDataFrame([], schema).limit(0) if current is None else current

    def upsert(self, changes: DataFrame, key: str = "external_id") -> int:
        """Publish a version with ``changes`` merged in; :meth:`rejects` has those that could not be applied."""
        result = upsert(self.read_or_empty(changes.schema), changes, key, repeated_keys(changes, key))
        version = self.publish(result.state)
        result.rejects.write.mode("errorifexists").parquet(f"{self.root}/rejects/v{version}")
        return version

    def rejects(self, version: int | None = None) -> DataFrame:
        """Changes that an upsert, by default the latest, set aside, with their ``error``."""
        return self.spark.read.parquet(f"{self.root}/rejects/v{self.current() if version is None else version}")

    def _next(self) -> int:
        """The number after every folder present: a version left unfinished is never written over."""
        return max(self._numbers(complete=False), default=0) + 1

    def publish(self, df: DataFrame) -> int:
        version = self._next()
        df.write.mode("errorifexists").parquet(f"{self.root}/v{version}")
        return version

    def publish_parts(self, tables: dict[str, DataFrame]) -> int:
        """Publish several tables as one version, which counts only once all of them are written."""
        version = self._next()
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/v{version}/{name}")
        fs, path = self._fs()
        fs.create(path.suffix(f"/v{version}/_SUCCESS")).close()
        return version
