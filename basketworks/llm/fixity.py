"""Audit replicas of a WARC collection with Merkle trees (Merkle, CRYPTO 1987).

A leaf is the hash of one record's stored bytes. An inner node is the hash of its children's offset
ranges and hashes, in order. Nodes cover fixed offset ranges rather than fixed numbers of records,
so a corrupted record doesn't shift the rest of its tree. Each file of each replica is read once, by
a single task. The comparison then starts at the roots and descends only into nodes that differ.
Trees are ordinary tables, so a saved tree can later be used in place of a replica.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.llm.warc import ARCHIVE_ENDINGS, read_exactly, scan_archive
from basketworks.sources.folders import SharedFolder, distribute_files
from basketworks.sources.scratch import materialize, materialize_observed
from basketworks.tasks import Batches, Columns, map_batches, iter_rows

# Bytes covered by a node at levels 1, 2 and 3. Leaves are level 0.
NODE_BYTES = (1 << 16, 1 << 21, 1 << 26)
ROOT_LEVEL = len(NODE_BYTES) + 1

_MAX_BROADCAST_NODES = 100_000
_NODE_SCHEMA = (
    "level int, slot long, parent long, start long, end long, digest binary, "
    "problem string, record_id string, target_uri string"
)


class MerkleNode(NamedTuple):
    level: int
    slot: int
    """Position within the level: the byte offset for a leaf, or the range index for an inner node."""
    parent: int
    start: int
    end: int
    digest: bytes
    problem: str | None
    """WARC validation error for this leaf or, for an inner node, one of its descendant leaves."""
    record_id: str | None = None
    target_uri: str | None = None


def _parent_slot(level: int, start: int) -> int:
    return start // NODE_BYTES[level] if level < len(NODE_BYTES) else 0


def _iter_leaf_nodes(file: BinaryIO, gzipped: bool) -> Iterator[MerkleNode]:
    if not file.read(1):
        yield MerkleNode(0, 0, 0, 0, 0, hashlib.sha256(b"\0").digest(), "empty")
    for span in scan_archive(file, gzipped):
        # Prefix every hash input with the level so a leaf cannot be mistaken for an inner node.
        digest = hashlib.sha256(b"\0")
        file.seek(span.start)
        for block in read_exactly(file, span.end - span.start):
            digest.update(block)
        position = span.start, _parent_slot(0, span.start), span.start, span.end
        yield MerkleNode(
            0, *position, digest.digest(), span.problem, span.record_id, span.target_uri
        )


def _add_tree_level(nodes: Iterable[MerkleNode], level: int) -> Iterator[MerkleNode]:
    """Yield the lower-level nodes, following each range with the node at ``level`` that covers it."""
    for slot, descendants in groupby(
        nodes, lambda node: _parent_slot(level - 1, node.start)
    ):
        digest = hashlib.sha256(bytes([level]))
        start = None
        problem = None
        for node in descendants:
            yield node
            if node.level == level - 1:
                digest.update(struct.pack("<QQ", node.start, node.end) + node.digest)
                start = node.start if start is None else start
                problem = problem or node.problem
        yield MerkleNode(
            level,
            slot,
            _parent_slot(level, start),
            start,
            node.end,
            digest.digest(),
            problem,
        )


def build_file_tree(file: BinaryIO, gzipped: bool) -> Iterator[MerkleNode]:
    """Stream all nodes of a file's Merkle tree, root last, holding only one node per level in memory."""
    nodes = _iter_leaf_nodes(file, gzipped)
    for level in range(1, ROOT_LEVEL + 1):
        nodes = _add_tree_level(nodes, level)
    return nodes


def _hash_files(
    folders: Sequence[tuple[str, SharedFolder]], batches: Batches
) -> Iterator[Columns]:
    for (path,) in iter_rows(batches):
        index, _, name = path.partition("/")
        replica, folder = folders[int(index)]
        with folder.reading(name) as file:
            for nodes in batched(build_file_tree(file, name.endswith(".gz")), 4096):
                yield [replica] * len(nodes), [name] * len(nodes), *zip(
                    *nodes, strict=True
                )


def build_trees(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Build a Merkle tree for every WARC file in each replica's folder and store the nodes by level."""
    folders = [
        (replica, SharedFolder.at(spark, path)) for replica, path in replicas.items()
    ]
    archives = [
        file._replace(path=f"{index}/{file.path}")
        for index, (_, folder) in enumerate(folders)
        for file in folder.files(recursive=True)
        if file.path.endswith(ARCHIVE_ENDINGS)
    ]
    schema = f"replica string, file string, {_NODE_SCHEMA}"
    return materialize(
        map_batches(
            distribute_files(spark, archives), partial(_hash_files, folders), schema
        ),
        "level",
    )


def _find_suspect_nodes(nodes: DataFrame, num_replicas: int) -> DataFrame:
    """Return (file, slot, versions) for nodes that are missing, different or corrupt in any replica."""
    version = F.struct("replica", "end", "digest", "problem", "record_id", "target_uri")
    versions_by_slot = nodes.groupBy("file", "slot").agg(
        F.collect_list(version).alias("versions")
    )
    match_count_sql = "size(filter(versions, v -> v.digest = versions[0].digest AND v.problem IS NULL))"
    return versions_by_slot.filter(F.expr(match_count_sql) != num_replicas)


def compare_trees(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return (file, start, replica, end, status, record_id, target_uri, digest) for records that fail the audit.

    Each such record has one row per replica, so the report also shows where to find a valid copy:

    - ``intact``: valid and matches the majority of valid copies;
    - ``diverged``: valid, but differs from the majority or there is no majority;
    - ``unreadable``, ``bad_digest`` or ``empty``: corrupt, even if all replicas agree;
    - ``missing``: no record starts at this offset, because the file is absent, truncated, shifted or corrupt.

    The result is empty if all replicas are identical and valid.
    """
    trees = trees.filter(F.col("replica").isin(*replicas))
    nodes = trees.filter(F.col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        parents, metrics = materialize_observed(
            _find_suspect_nodes(nodes, len(replicas)).selectExpr(
                "file", "slot AS parent"
            )
        )
        if not metrics["rows"]:
            nodes = nodes.filter(F.lit(False))
            break
        parents = (
            F.broadcast(parents) if metrics["rows"] <= _MAX_BROADCAST_NODES else parents
        )
        nodes = trees.filter(F.col("level") == level).join(
            parents, ["file", "parent"], "left_semi"
        )

    replica_col = F.explode(F.array(*map(F.lit, replicas))).alias("replica")
    copies = (
        _find_suspect_nodes(nodes, len(replicas))
        .select("*", replica_col)
        .selectExpr(
            "*",
            "get(filter(versions, v -> v.replica = replica), 0) AS own",
            "filter(versions, v -> v.problem IS NULL) AS sound",
        )
    )
    has_majority = F.expr(
        "2 * size(filter(sound, v -> v.digest = own.digest)) > size(sound)"
    )
    vote_status = (
        F.when(F.col("own").isNull(), "missing")
        .when(has_majority, "intact")
        .otherwise("diverged")
    )
    return copies.select(
        "file",
        F.col("slot").alias("start"),
        "replica",
        "own.end",
        F.coalesce("own.problem", vote_status).alias("status"),
        *(
            F.coalesce(f"own.{name}", F.array_min(f"sound.{name}")).alias(name)
            for name in ("record_id", "target_uri")
        ),
        F.lower(F.hex("own.digest")).alias("digest"),
    )


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Run ``compare_trees`` on the WARC files in ``replicas``, a mapping of replica name to folder path."""
    return compare_trees(build_trees(spark, replicas), list(replicas))
