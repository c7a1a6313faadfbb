"""Storage reconciliation: which stored files no table row refers to.

The result is a manifest; nothing is deleted. Paths of the inventory are
normalized (no leading ``./``, no trailing ``/``) and then compared
exactly with the referenced paths, which are taken as stored. Listing and
references meet once, in :func:`path_flags`; all jobs here read its flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatkeep.functions.paths import depth, normalize, proper_ancestors
from chatkeep.session import store


class InventoryGuardError(RuntimeError):
    """The listing or the referenced set is too small to trust."""


def attachment_paths(fileinfo: DataFrame) -> DataFrame:
    """Path, thumbnail and preview of every fileinfo row; '' and NULL dropped."""
    paths = fileinfo.select(F.explode(F.array("path", "thumbnailpath", "previewpath")).alias("path"))
    return paths.where(F.col("path").isNotNull() & (F.col("path") != "")).distinct()


def team_icon_paths(teams: DataFrame) -> DataFrame:
    """``teams/<id>/teamIcon.png`` for teams whose icon time is not 0 (NULL included)."""
    claimed = teams.where(~F.col("lastteamiconupdate").eqNullSafe(0))
    return claimed.select(F.concat(F.lit("teams/"), "id", F.lit("/teamIcon.png")).alias("path")).distinct()


def profile_image_paths(users: DataFrame) -> DataFrame:
    """``users/<id>/profile.png`` for every account."""
    return users.select(F.concat(F.lit("users/"), "id", F.lit("/profile.png")).alias("path")).distinct()


def emoji_paths(emoji: DataFrame) -> DataFrame:
    """``emoji/<id>/image`` and ``emoji/<id>/image_deleted`` for every emoji."""
    base = F.concat(F.lit("emoji/"), F.col("id"))
    both = F.array(F.concat(base, F.lit("/image")), F.concat(base, F.lit("/image_deleted")))
    return emoji.select(F.explode(both).alias("path")).distinct()


def referenced_union(fileinfo: DataFrame, teams: DataFrame, users: DataFrame, emoji: DataFrame) -> DataFrame:
    """Every referenced path, possibly repeated: enough for anti joins and the
    emptiness check, and saves the shuffle of a DISTINCT."""
    fi = fileinfo.select(F.explode(F.array("path", "thumbnailpath", "previewpath")).alias("path"))
    fi = fi.where(F.col("path") != "")
    base = F.concat(F.lit("emoji/"), F.col("id"))
    parts = (
        fi,
        teams.where(~F.col("lastteamiconupdate").eqNullSafe(0)).select(
            F.concat(F.lit("teams/"), "id", F.lit("/teamIcon.png")).alias("path")
        ),
        users.select(F.concat(F.lit("users/"), "id", F.lit("/profile.png")).alias("path")),
        emoji.select(F.explode(F.array(F.concat(base, F.lit("/image")), F.concat(base, F.lit("/image_deleted")))).alias("path")),
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("path").isNotNull())


def referenced_paths(fileinfo: DataFrame, teams: DataFrame, users: DataFrame, emoji: DataFrame) -> DataFrame:
    """Every path some table row refers to (set union)."""
    return referenced_union(fileinfo, teams, users, emoji).distinct()


def path_flags(storagefiles: DataFrame, referenced: DataFrame, attachments: DataFrame | None = None) -> DataFrame:
    """What is known of every path: one row per path of the listing or of a table row.

    Columns: path, ``file`` and ``directory`` (listed as such), ``size`` (the
    largest listed for the file), ``referenced``, and ``attachment`` (one of
    ``attachments``). All sides are combined map-side and meet in one shuffle.
    """
    no = F.lit(False)
    listed = storagefiles.select(
        normalize(F.col("path")).alias("path"), (~F.col("is_dir")).alias("file"), F.col("is_dir").alias("directory"),
        F.when(~F.col("is_dir"), F.col("size")).alias("size"), no.alias("referenced"), no.alias("attachment"),
    )
    rows = listed
    for paths, attachment in ((referenced, False), (attachments, True)):
        if paths is not None:
            size = F.lit(None).cast("long").alias("size")
            rows = rows.unionByName(paths.select("path", no.alias("file"), no.alias("directory"), size, F.lit(True).alias("referenced"), F.lit(attachment).alias("attachment")))
    flags = [F.bool_or(c).alias(c) for c in ("file", "directory", "referenced", "attachment")]
    return rows.groupBy("path").agg(*flags, F.max("size").alias("size"))


def is_orphan(protected: tuple[str, ...]) -> Column:
    """Whether a row of :func:`path_flags` is a file that nothing refers to, outside the protected folders."""
    found = F.col("file") & ~F.col("referenced")
    for prefix in protected:
        found &= ~F.col("path").startswith(prefix)
    return found


# Rows of the listing looked at before counting all distinct paths.
GUARD_SAMPLE_ROWS = 100_000


def check_guard(storagefiles: DataFrame, referenced: DataFrame, min_files: int) -> None:
    """Fail when the listing holds fewer than ``min_files`` distinct file paths
    or when nothing is referenced: a near-empty listing usually means the
    store is not mounted, and an empty reference set means the tables are.

    The first ``GUARD_SAMPLE_ROWS`` rows usually settle the count; only a
    listing whose prefix is nearly all repeats is counted in full.
    """
    paths = storagefiles.where(~F.col("is_dir")).select(normalize(F.col("path")).alias("path"))
    n = paths.limit(max(GUARD_SAMPLE_ROWS, min_files)).distinct().count()
    if n < min_files:
        n = paths.distinct().limit(min_files).count()
    if n < min_files:
        raise InventoryGuardError(f"storage listing holds {n} files, fewer than {min_files}")
    if referenced.limit(1).count() == 0:
        raise InventoryGuardError("no table row refers to any stored path")


def orphan_files(
    storagefiles: DataFrame,
    referenced: DataFrame,
    *,
    min_files: int = 3,
    protected: tuple[str, ...] = ("brand/", "plugins/"),
) -> DataFrame:
    """Distinct inventory files (not directories) that nothing refers to,
    outside the protected folders."""
    check_guard(storagefiles, referenced, min_files)
    return path_flags(storagefiles, referenced).where(is_orphan(protected)).select("path")


def _left_empty(flags: DataFrame, protected: tuple[str, ...]) -> DataFrame:
    """Directories (path, depth) with no surviving file below them.

    Directories are every proper ancestor of a listed path plus rows listed
    as directories; the root is not one. Each path tells its ancestors
    whether it survives as a file, and one aggregation with a map-side
    combine settles them all, so a directory holding most files costs one row
    per partition.
    """
    listed = flags.where(F.col("file") | F.col("directory"))
    survives = F.col("file") & ~is_orphan(protected)
    told = listed.select(F.explode(proper_ancestors(F.col("path"))).alias("path"), survives.alias("occupied"))
    own = listed.where("directory").select("path", F.lit(False).alias("occupied"))
    dirs = told.unionByName(own).where(F.col("path") != "").groupBy("path").agg(F.bool_or("occupied").alias("occupied"))
    return dirs.where(~F.col("occupied")).select("path", depth(F.col("path")).alias("depth"))


def empty_directories(
    storagefiles: DataFrame,
    referenced: DataFrame,
    *,
    min_files: int = 3,
    protected: tuple[str, ...] = ("brand/", "plugins/"),
) -> DataFrame:
    """Directories that removing the orphan files leaves empty, deepest first."""
    check_guard(storagefiles, referenced, min_files)
    return _left_empty(path_flags(storagefiles, referenced), protected).orderBy(F.desc("depth"), "path")


def file_reconciliation(
    storagefiles: DataFrame,
    referenced: DataFrame,
    *,
    min_files: int = 3,
    protected: tuple[str, ...] = ("brand/", "plugins/"),
) -> DataFrame:
    """The cleanup manifest: orphan files (kind 'file') and the directories
    they leave empty (kind 'dir'), after the guard. The flags are stored once
    and read for both."""
    check_guard(storagefiles, referenced, min_files)
    flags = store(path_flags(storagefiles, referenced), "path-flags")
    files = flags.where(is_orphan(protected)).select("path", F.lit("file").alias("kind"), depth(F.col("path")).alias("depth"))
    dirs = _left_empty(flags, protected).select("path", F.lit("dir").alias("kind"), "depth")
    return files.unionByName(dirs).orderBy(F.desc("depth"), "kind", "path")


def storage_usage(
    storagefiles: DataFrame,
    referenced: DataFrame,
    attachments: DataFrame,
    *,
    min_files: int = 3,
    protected: tuple[str, ...] = ("brand/", "plugins/"),
) -> DataFrame:
    """Per top folder: files and bytes stored, what the cleanup can free, and attachments that are lost.

    ``folder`` is the part of a path before its first ``/``, '' for names in
    the root. ``missing_files`` are ``attachments`` that the listing lacks.
    """
    check_guard(storagefiles, referenced, min_files)
    flags = path_flags(storagefiles, referenced, attachments)
    folder = F.when(F.col("path").contains("/"), F.substring_index("path", "/", 1)).otherwise("")
    missing, orphan = F.col("attachment") & ~F.col("file"), is_orphan(protected)
    held = flags.where(F.col("file") | missing).select(folder.alias("folder"), "file", "size", missing.alias("missing"), orphan.alias("orphan"))

    def size(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("size"))), F.lit(0))

    return held.groupBy("folder").agg(
        F.count_if("file").alias("files"),
        size(F.col("file")).alias("bytes"),
        F.count_if("orphan").alias("orphan_files"),
        size(F.col("orphan")).alias("orphan_bytes"),
        F.count_if("missing").alias("missing_files"),
    )
