"""The nightly upkeep run: every rule once, in order, with an audit trail.

Rows are not dropped when a rule deletes them; they are tagged with the
deleting rule (``_removed_by``), and updated rows collect the names of the
rules that changed them (``_changed_by``) next to their original values
(``_orig``, NULL for all other rows). Later rules see only untagged rows. The audit, the removed-row
copies and the before/after statistics are then plain aggregations over
the final tagged tables, instead of one Spark action per rule.

After each phase the tables that changed are written below the run's state
folder (on the cluster's shared checkpoint storage) and read back. That
cuts the lineage, so no table is recomputed from the raw snapshot by every
later rule, lets lost executors recompute only the current phase, and lets
a stopped run resume after its last completed phase.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatkeep.config import Site
from chatkeep.operators import differs, truth
from chatkeep.operators.dangling import clear_facts
from chatkeep.operators.keysets import flag_keys, rows_with, with_changes
from chatkeep.plans.maintenance.rules import (
    RULES,
    D,
    R,
    U,
    Rule,
    applicable,
    changed_condition,
    row_json,
)
from chatkeep.session import store
from chatkeep.sources.snapshot import Snapshot

REMOVED_BY = "_removed_by"
CHANGED_BY = "_changed_by"
ORIG = "_orig"
TAGS = (REMOVED_BY, CHANGED_BY, ORIG)

# Phases in run order after the policy, as (name, rule groups); a stopped
# run resumes after the last completed phase. Each phase ends by writing
# the tables it changed.
PHASES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("cleanup", ("history", "tombstone", "orphan")),
    ("repair", ("expiry", "repair")),
)

# Free-text columns that no rule changes, kept aside during a run as
# (key, columns) per table: the run carries the table without them and joins
# them back by key only for a rule that reads them. Every materialization then
# rewrites only the narrow columns; at the end, the changes are applied to the
# input rows.
SET_ASIDE: dict[str, tuple[str, tuple[str, ...]]] = {"posts": ("id", ("message", "hashtags"))}

# Rules whose removed rows are kept as full copies for review.
REVIEWED_RULES = (
    "purge_unverified_users",
    "purge_idle_guests",
    "purge_dormant_users",
    "purge_lonely_channels",
    "purge_unmanaged_channels",
    "orphan_channels",
)


ARCHIVE_COLUMNS = (
    "postid", "rule", "userid", "username", "channelid", "channel", "team", "rootid", "createat", "deleteat", "message",
)


class SentinelLostError(RuntimeError):
    """The account that inherits content would be removed by the policy."""


def updatable(table: str) -> list[str]:
    """Columns of ``table`` that some rule assigns."""
    cols: list[str] = []
    for r in RULES:
        if r.table == table and r.action == U:
            cols += [c for c in r.assigns if c not in cols]
    return cols


# Free-text columns whose original value is kept as a SHA-256 digest rather
# than a copy, so the audit does not double the widest columns.
DIGESTED = frozenset({"props", "message"})


def _original(c: str) -> Column:
    return F.sha2(F.col(c), 256) if c in DIGESTED else F.col(c)


def _originals(cols: list[str]) -> Column:
    return F.struct(*[_original(c).alias(c) for c in cols])


def tag(df: DataFrame, table: str) -> DataFrame:
    """Add empty audit tags; the original values are noted when a rule first changes a row."""
    cols = updatable(table)
    out = df.withColumns(
        {REMOVED_BY: F.lit(None).cast("string"), CHANGED_BY: F.array().cast("array<string>")}
    )
    if cols:
        out = out.withColumn(ORIG, F.when(F.lit(False), _originals(cols)))
    return out


def data_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` without the audit tags."""
    return [c for c in df.columns if c not in TAGS]


class _LiveView(Snapshot):
    """Untagged rows of each table, filtered on first access."""

    def __init__(self, tagged: "Tagged"):
        super().__init__({k: None for k in tagged})
        self._tagged = tagged

    def __getitem__(self, name: str) -> DataFrame:
        df = super().__getitem__(name)
        if df is None:
            df = self._tagged[name].where(F.col(REMOVED_BY).isNull())
            super().__setitem__(name, df)
        return df

    def get(self, name, default=None):
        return self[name] if name in self else default

    def values(self):
        return [self[k] for k in self.keys()]

    def items(self):
        return [(k, self[k]) for k in self.keys()]


class Tagged(Snapshot):
    """A snapshot whose tables carry audit tags."""

    def live(self) -> Snapshot:
        return _LiveView(self)


def set_aside(snap: Snapshot) -> tuple[Snapshot, dict[str, tuple[str, DataFrame]]]:
    """Split off the :data:`SET_ASIDE` columns: (narrow snapshot, key and wide columns)."""
    narrow = Snapshot(snap)
    aside: dict[str, tuple[str, DataFrame]] = {}
    for name, (key, cols) in SET_ASIDE.items():
        if name not in snap or not all(c in snap[name].columns for c in (key, *cols)):
            continue
        if set(cols) & set(updatable(name)):
            continue
        aside[name] = (key, snap[name].select(key, *cols))
        narrow[name] = snap[name].drop(*cols)
    return narrow, aside


def apply_rule(tagged: Tagged, rule: Rule, site: Site, aside: dict | None = None) -> Tagged:
    """Apply one rule to the untagged rows of its table."""
    live = tagged.live()
    if rule.action == R:
        new = rule.mark(None, live, site).drop("_hit")
        new = tag(new, rule.table).withColumn(CHANGED_BY, F.array(F.lit(rule.name)))
        return Tagged(tagged.replace(**{rule.table: new}))
    t = tagged[rule.table]
    cols = t.columns
    missing = [c for c in rule.wide if c not in cols]
    if missing and aside and rule.table in aside:
        key, wide = aside[rule.table]
        t = t.join(wide.select(key, *missing), key, "left")
    marked = rule.mark(t, live, site)
    alive = F.col(REMOVED_BY).isNull()
    if rule.action == D:
        hit = truth(F.col("_hit")) & alive
        out = marked.withColumn(REMOVED_BY, F.when(hit, F.lit(rule.name)).otherwise(F.col(REMOVED_BY)))
    else:
        out = marked.withColumn("_chg", changed_condition(rule) & alive)
        chg = F.col("_chg")
        out = out.withColumns(
            {c: F.when(chg, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in rule.assigns}
            | {
                CHANGED_BY: F.when(chg, F.array_append(F.col(CHANGED_BY), F.lit(rule.name))).otherwise(F.col(CHANGED_BY)),
                ORIG: F.when(chg & F.col(ORIG).isNull(), _originals(updatable(rule.table))).otherwise(F.col(ORIG)),
            }
        )
    return Tagged(tagged.replace(**{rule.table: out.select(*cols)}))


def enabled(rule: Rule, site: Site) -> bool:
    """Whether the site's flags let ``rule`` run (policy rules are always evaluated)."""
    return rule.flag is None or rule.flag == "enforce_policy" or bool(getattr(site, rule.flag))


def planned_rules(snap: Snapshot, site: Site) -> list[Rule]:
    """The rules a run evaluates, in order: applicable and enabled."""
    out = []
    for r in RULES:
        if applicable(r, snap) and enabled(r, site):
            out.append(r)
    return out


@dataclass
class NightlyRun:
    """Outcome of one run: final tagged tables and what the policy would do."""

    site: Site
    rules: list[Rule]
    inputs: Snapshot
    final: Tagged
    policy: Tagged  # tables after the policy phase (applied or not)
    state_dir: str
    aside: dict = field(default_factory=dict)
    extra: dict = field(default_factory=dict)

    # -- outputs ------------------------------------------------------------

    def tables(self) -> Snapshot:
        """The maintained snapshot without audit columns."""
        out = Snapshot()
        for name, v in self.final.items():
            if name in self.aside:
                # Few rows change, so they are applied to the untouched input; its free text isn't shuffled.
                key, values = self.aside[name][0], [c for c in updatable(name) if c in v.columns]
                removed = F.col(REMOVED_BY).isNotNull()
                touched = v.where(removed | (F.size(CHANGED_BY) > 0))
                changes = touched.select(F.col(key).alias("_key"), removed.alias("_removed"), F.struct(*values).alias("_new"))
                out[name] = with_changes(self.inputs[name], key, changes)
            else:
                columns = self.inputs[name].columns if name in self.inputs else data_columns(v)
                out[name] = v.where(F.col(REMOVED_BY).isNull()).select(*[c for c in columns if c in v.columns])
        return out

    def deleted_posts(self) -> DataFrame:
        """Every post that the run removes, as it was in the input, with the names of its author, channel and team."""
        removed = self.final["posts"].where(F.col(REMOVED_BY).isNotNull())
        keys = store(removed.select(F.col("id").alias("postid"), F.col(REMOVED_BY).alias("rule")).dropDuplicates(["postid"]), "deleted-posts")
        posts = self.inputs["posts"].select("id", "userid", "channelid", "rootid", "createat", "deleteat", "message")
        posts = rows_with(posts, "id", keys)
        users = self.inputs["users"].select(F.col("id").alias("userid"), "username")
        teams = self.inputs["teams"].select(F.col("id").alias("teamid"), F.col("name").alias("team"))
        channels = self.inputs["channels"].select(F.col("id").alias("channelid"), F.col("name").alias("channel"), "teamid")
        channels = channels.join(teams, "teamid", "left").drop("teamid")
        return posts.join(users, "userid", "left").join(channels, "channelid", "left").select(*ARCHIVE_COLUMNS)

    def archive_deleted_posts(self, folder: str) -> None:
        """Add :meth:`deleted_posts` to the archive in ``folder``; posts that it holds already aren't added again.

        So a repeated run, or one that goes on after a stop, leaves each post there once.
        """
        new = self.deleted_posts()
        try:
            held = new.sparkSession.read.schema(new.schema).parquet(folder)
            new = new.join(held.select("postid"), "postid", "left_anti").select(*ARCHIVE_COLUMNS)
        except AnalysisException:  # the first posts to be archived
            pass
        new.write.mode("append").parquet(folder)

    def _rule_counts(self) -> DataFrame:
        sources = [self.final] + ([] if self.site.enforce_policy else [self.policy])
        parts = []
        policy_names = {r.name for r in self.rules if r.phase == "policy"}
        for i, tables in enumerate(sources):
            for v in tables.values():
                names = F.concat(
                    F.when(F.col(REMOVED_BY).isNotNull(), F.array(F.col(REMOVED_BY))).otherwise(
                        F.array().cast("array<string>")
                    ),
                    F.col(CHANGED_BY),
                )
                part = v.select(F.explode(names).alias("rule"))
                if i > 0:
                    part = part.where(F.col("rule").isin(*policy_names)) if policy_names else part.limit(0)
                parts.append(part)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))

    def audit(self) -> DataFrame:
        """Rows affected per rule, in run order; policy rules are marked
        unapplied when the policy is off."""
        spark = next(iter(self.inputs.values())).sparkSession
        plan = [
            (
                i + 1,
                r.name,
                r.table,
                "delete" if r.action == D else "update",
                r.phase != "policy" or self.site.enforce_policy,
            )
            for i, r in enumerate(self.rules)
        ]
        frame = spark.createDataFrame(plan, "step int, rule string, table string, action string, applied boolean")
        counts = self._rule_counts()
        return (
            F.broadcast(frame)
            .join(counts, "rule", "left")
            .select(
                "step", "rule", "table", "action", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "applied"
            )
            .orderBy("step")
        )

    def removed_rows(self) -> DataFrame:
        """Full copies of users and channels removed by the reviewed rules."""
        parts = []
        for table in ("users", "channels"):
            for source, names in (
                (self.policy, [n for n in REVIEWED_RULES if n != "orphan_channels"]),
                (self.final, ["orphan_channels"]),
            ):
                if table not in source:
                    continue
                v = source[table]
                cols = [c for c in data_columns(v) if c in self.inputs[table].columns]
                sel = v.where(F.col(REMOVED_BY).isin(*names))
                parts.append(
                    sel.select(
                        F.col(REMOVED_BY).alias("rule"),
                        F.lit(table).alias("table"),
                        row_json(cols).alias("row_json"),
                    )
                )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def statistics(self) -> DataFrame:
        """Per table: rows before, rows after, and final rows that differ from
        their input row."""
        parts = []
        replaced = {r.table for r in self.rules if r.action == R}
        for name, v in self.final.items():
            alive = F.col(REMOVED_BY).isNull()
            cols = updatable(name) if ORIG in v.columns else []
            diff: Column = F.lit(False)
            for c in cols:
                diff = diff | differs(_original(c), F.col(ORIG)[c])
            stats = v.agg(
                F.lit(name).alias("table"),
                F.count(F.lit(1)).cast("long").alias("_all"),
                F.count_if(alive).cast("long").alias("rows_after"),
                F.count_if(alive & (F.size(CHANGED_BY) > 0) & diff).cast("long").alias("_upd"),
            )
            if name in replaced:
                # A rebuilt table has no input rows to compare with.
                before = (
                    self.inputs[name].select(F.count(F.lit(1))).scalar()
                    if name in self.inputs
                    else F.lit(0)
                )
                stats = stats.withColumns({"_upd": F.lit(0).cast("long"), "_all": before.cast("long")})
            parts.append(
                stats.select(
                    "table",
                    F.col("_all").alias("rows_before"),
                    "rows_after",
                    F.col("_upd").alias("rows_updated"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def write(self, output_dir: str) -> None:
        """Write the maintained tables as ``<output_dir>/<table>.parquet``."""
        for name, df in self.tables().items():
            df.write.mode("errorifexists").parquet(f"{output_dir.rstrip('/')}/{name}.parquet")


def _fingerprint(site: Site, tables: list[str], snap: Snapshot) -> str:
    """Identifies a run's parameters and its input files."""
    keys = dict(
        as_of=site.as_of,
        sentinel=site.sentinel,
        bot_user=site.bot_user,
        managed_team=site.managed_team,
        enforce_policy=site.enforce_policy,
        expire_system=site.expire_system,
        expire_marked=site.expire_marked,
        tables=sorted(tables),
        files=sorted(f for df in snap.values() for f in df.inputFiles()),
    )
    return hashlib.sha256(json.dumps(keys, sort_keys=True).encode()).hexdigest()[:16]


class _State:
    """Phase outputs below one state folder, with a manifest per phase."""

    def __init__(self, spark: SparkSession, root: str, fingerprint: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fingerprint = fingerprint
        self.paths: dict[tuple[str, str], str] = {}
        # Every attempt writes to fresh folders, so a resumed run never
        # replaces what an earlier attempt left.
        self.attempt = uuid.uuid4().hex[:12]

    def save(self, k: int, phase: str, role: str, tables: Tagged, names: set[str], step: int = 0) -> Tagged:
        out = Tagged(tables)
        for name in sorted(names):
            if name not in tables:
                continue
            path = f"{self.root}/{k:02d}-{phase}/{role}/{name}-{step:02d}-{self.attempt}"
            tables[name].write.mode("errorifexists").parquet(path)
            out[name] = self.spark.read.parquet(path)
            self.paths[(role, name)] = path
        return out

    _LOG_SCHEMA = "fingerprint string, k int, phase string, role string, table string, path string"

    def commit(self, k: int, phase: str) -> None:
        """Append the completed phase and the current table locations to the
        run's phase log."""
        rows = [(self.fingerprint, k, phase, role, name, path) for (role, name), path in sorted(self.paths.items())]
        rows = rows or [(self.fingerprint, k, phase, "", "", "")]
        self.spark.createDataFrame(rows, self._LOG_SCHEMA).write.mode("append").json(f"{self.root}/_phases")

    def last_completed(self, phases: list[str]) -> int:
        try:
            log = self.spark.read.schema(self._LOG_SCHEMA).json(f"{self.root}/_phases").collect()
        except AnalysisException:
            return -1
        if not log:
            return -1
        if any(r["fingerprint"] != self.fingerprint for r in log):
            raise RuntimeError(f"state folder {self.root} belongs to a run with other parameters or input")
        done = max(r["k"] for r in log)
        self.paths = {(r["role"], r["table"]): r["path"] for r in log if r["k"] == done and r["table"]}
        return done

    def load(self, role: str, base: Tagged) -> Tagged:
        out = Tagged(base)
        for (r, name), path in self.paths.items():
            if r == role:
                out[name] = self.spark.read.parquet(path)
        return out


def run_rules(
    tagged: Tagged, todo: list[Rule], site: Site, state: "_State", k: int, phase: str, role: str, aside: dict | None = None
) -> Tagged:
    """Apply ``todo`` in order and materialize every changed table at the end.

    Before a rule reads or changes a table that two or more rules have rewritten since
    it was last materialized, that table is written and read back. One
    pending level is left in place: recomputing it for a reader costs only
    the reader's key columns (Parquet column pruning), while writing it
    would rewrite every column. Deeper chains would be recomputed once per
    reference at every level, so they are cut.
    """
    pending: dict[str, int] = {}
    for step, rule in enumerate(todo):
        deep = {t for t in (rule.table, *rule.reads) if pending.get(t, 0) >= 2}
        if deep:
            tagged = state.save(k, phase, role, tagged, deep, step)
            for t in deep:
                pending.pop(t)
        tagged = apply_rule(tagged, rule, site, aside)
        pending[rule.table] = pending.get(rule.table, 0) + 1
    if pending:
        tagged = state.save(k, phase, role, tagged, set(pending), len(todo))
    return tagged


def run_nightly(snap: Snapshot, site: Site, state_dir: str, *, preview_policy: bool = True) -> NightlyRun:
    """Apply the upkeep rules once, in order, to ``snap``.

    Policy rules are evaluated in any case; their effect carries on only
    with ``site.enforce_policy``. With the policy on, the run fails when the
    account that inherits content (``site.sentinel``) would not survive it.
    Expiry rules run only behind their flags. Nothing is written outside
    ``state_dir``; see :meth:`NightlyRun.write`. With the policy off and
    ``preview_policy`` false, the policy rules are not evaluated at all (the
    audit and removed-row outputs then lack them).
    """
    if site.enforce_policy and not site.sentinel:
        raise SentinelLostError("the policy needs an archive account (sentinel) that inherits content")
    spark = next(iter(snap.values())).sparkSession
    clear_facts()
    rules = planned_rules(snap, site)
    state = _State(spark, state_dir, _fingerprint(site, list(snap) + (["+policy-preview"] if preview_policy else []), snap))
    narrow, aside = set_aside(snap)
    base = Tagged({k: tag(v, k) for k, v in narrow.items()})

    phase_rules: list[tuple[str, list[Rule]]] = [("policy", [r for r in rules if r.phase == "policy"])]
    phase_rules += [(name, [r for r in rules if r.phase in groups]) for name, groups in PHASES]
    names = [p for p, _ in phase_rules]

    done = state.last_completed(names)
    policy = state.load("policy", base) if done >= 0 else base
    main = state.load("main", base) if done >= 0 else base
    for k, (phase, todo) in enumerate(phase_rules):
        if k <= done:
            continue
        if phase == "policy":
            if not (site.enforce_policy or preview_policy):
                state.commit(k, phase)
                continue
            policy = run_rules(policy, todo, site, state, k, phase, "policy", aside)
            if site.enforce_policy:
                if "users" in policy:
                    alive = policy["users"].where(
                        (F.col("id") == F.lit(site.sentinel)) & F.col(REMOVED_BY).isNull()
                    )
                    if alive.limit(1).count() == 0:
                        raise SentinelLostError(f"account {site.sentinel!r} would not survive the policy")
                main = Tagged(policy)
                state.paths.update({("main", n): p for (r, n), p in list(state.paths.items()) if r == "policy"})
        else:
            main = run_rules(main, todo, site, state, k, phase, "main", aside)
        state.commit(k, phase)
    return NightlyRun(site=site, rules=rules, inputs=snap, final=main, policy=policy, state_dir=state_dir, aside=aside)


def cascade_orphans(snap: Snapshot, site: Site, state_dir: str) -> DataFrame:
    """Repeat the orphan sweep until a pass removes nothing.

    Returns (table, row_json) for every input row absent from the final
    tables. The first pass runs every orphan rule; a later pass runs only
    the rules whose parent tables lost rows in the previous pass, since the
    others cannot find anything new (semi-naive evaluation). Each pass is
    materialized and ends with one small counting action; the number of
    passes is the depth of the removal chain, not a function of table size.
    """
    spark = next(iter(snap.values())).sparkSession
    clear_facts()
    rules = [r for r in RULES if r.phase == "orphan" and applicable(r, snap)]
    state = _State(spark, state_dir, _fingerprint(site, list(snap), snap))
    narrow, aside = set_aside(snap)
    tagged = Tagged({k: v.withColumn(REMOVED_BY, F.lit(None).cast("string")) for k, v in narrow.items()})
    touched = sorted({r.table for r in rules})
    removed = {name: 0 for name in touched}
    changed: set[str] | None = None
    for n in itertools.count():  # each pass but the last removes rows, so it ends
        todo = rules if changed is None else [r for r in rules if set(r.reads) & changed]
        if not todo:
            break
        tagged = run_rules(tagged, todo, site, state, n, "pass", "main", aside)
        counts = None
        for name in {r.table for r in todo}:
            c = tagged[name].agg(F.lit(name).alias("t"), F.count_if(F.col(REMOVED_BY).isNotNull()).alias("n"))
            counts = c if counts is None else counts.unionByName(c)
        now = {r["t"]: r["n"] for r in counts.collect()}
        changed = {t for t, k in now.items() if k != removed[t]}
        removed.update(now)
        if not changed:
            break
    parts = []
    for name in touched:
        cols = snap[name].columns
        gone = tagged[name].where(F.col(REMOVED_BY).isNotNull())
        if name in aside:  # free text is shuffled for the removed rows only
            key, wide = aside[name]
            gone = store(gone, "removed")
            may = flag_keys(wide, key, gone.select(key), "_may").where("_may").drop("_may")
            gone = gone.join(may, key, "left")
        gone = gone.select(*cols)
        parts.append(
            gone.select(F.lit(name).alias("table"), row_json(cols).alias("row_json"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["NightlyRun", "SentinelLostError", "cascade_orphans", "run_nightly"]
