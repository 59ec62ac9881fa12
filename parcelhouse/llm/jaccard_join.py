"""Near-duplicate groups and pairs, using an exact Jaccard self-join with adaptive prefix filtering.

Each set's shingles are sorted by ascending document frequency. If two sets must share ``k`` shingles, their prefixes
of length ``size - k + m`` share at least ``m``. Candidate pairs come from an inverted index of the shortest prefixes,
where ``m`` is 1. Each set then extends its prefix to the ``m`` with the lowest estimated cost, and only pairs with that
many prefix matches are verified (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012).

Identical sets are deduplicated before the join, and groups are found without enumerating their pairs. Each posting is
first compared only with the leader of its posting list, which connects most of a group, and then only with postings
from other components. Any skipped pair is therefore already connected, so the components are exact.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from parcelhouse.llm.arrays import (
    TextBuffer,
    Words,
    lengths_to_offsets,
    group_rows,
    concat_ranges,
    mix64,
)
from parcelhouse.llm.blocks import (
    BLOCK_BYTES,
    KeyValueBatch,
    KeyAggregator,
    apply_by_block,
    store_in_blocks,
    total,
)
from parcelhouse.llm.components import connected_components
from parcelhouse.llm.frames import ColumnAliases
from parcelhouse.llm.workspace import Workspace
from parcelhouse.operators.ranking import latest_per_key

MAX_PREFIX_MATCHES = 8
"""Number of matches required by the longest allowed prefix."""

CELL_POSTINGS = 1_000
"""Target postings per cell. Posting lists are salted into cells, which are joined in separate tasks."""

PAIRS_PER_POSTING = 1_000
"""Remaining candidate pairs per posting above which it is cheaper to retry with different leaders first."""

_BYTES_PER_WORD = 6

_DOCUMENT_FREQUENCY_AGG = KeyAggregator(np.add)
_SET_KEY = ["size", "sum_1", "sum_2"]
_SETS_SCHEMA = "id bigint, size bigint, sum_1 bigint, sum_2 bigint, shingles array<bigint>, counts array<bigint>"


def _extract_distinct_shingles(
    width: int, batch: pa.Table | pa.RecordBatch
) -> tuple[np.ndarray, KeyValueBatch]:
    """Return the row index and hash of each distinct shingle in each row."""
    words = Words.of(TextBuffer.of(pc.ascii_lower(batch["text"])))
    widths = np.minimum(np.diff(words.bounds), width)
    counts = np.where(widths > 0, np.diff(words.bounds) - widths + 1, 0)
    row_indices = np.repeat(np.arange(len(batch)), counts)
    starts = concat_ranges(words.bounds[:-1], counts)
    hashes = words.rabin_karp(starts, starts + widths[row_indices])
    distinct = group_rows([hashes, row_indices]).firsts()
    return row_indices[distinct], KeyValueBatch(
        [hashes[distinct]], np.ones_like(distinct)
    )


def _build_ordered_sets(
    width: int, threshold: Fraction, block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Return each row's set size, two checksums, and the shingles it shares with other rows, rarest first.

    The shingle list is empty if the set shares too few to reach the threshold.
    """
    row_indices, entries = _extract_distinct_shingles(width, block)
    (hashes,), doc_freqs = (
        entries.keys,
        _DOCUMENT_FREQUENCY_AGG.resolve(entries, replies).values,
    )
    sizes = np.bincount(row_indices, minlength=len(block))
    checksums = np.zeros((2, len(block)), np.int64)
    np.add.at(checksums[0], row_indices, mix64(hashes))
    np.add.at(checksums[1], row_indices, mix64(~hashes))

    n_shared = np.bincount(row_indices[doc_freqs > 1], minlength=len(block))
    n_shared[n_shared * threshold.denominator < sizes * threshold.numerator] = 0
    selected = np.flatnonzero((doc_freqs > 1) & (n_shared > 0)[row_indices])
    selected = selected[np.argsort(hashes[selected])]
    selected = selected[np.lexsort([doc_freqs[selected], row_indices[selected]])]
    lists = [
        pa.ListArray.from_arrays(lengths_to_offsets(n_shared), column[selected])
        for column in (hashes, doc_freqs)
    ]
    return pa.table(
        [block["id"].cast(pa.int64()), sizes, *checksums, *lists],
        ["id", *_SET_KEY, "shingles", "counts"],
    )


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (sum, n) -> sum + n)"


def _deduplicate_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Deduplicate identical sets, keeping the smallest ``id``, and choose each set's required prefix ``matches``.

    Shingles found only in copies of one set cannot match another. They sort first and are dropped from ``shingles``.
    ``shared`` counts the remaining shingles, and ``spare`` is the most of those that a matching set may lack.
    """
    grouped = sets.filter("id IS NOT NULL AND size(shingles) > 0").groupBy(*_SET_KEY)
    list_aggs = [first(name).alias(name) for name in ("shingles", "counts")]
    min_overlap_sql = f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    distinct_sets = (
        grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"), *list_aggs)
        .withColumn(
            "partners", expr("filter(transform(counts, n -> n - copies), n -> n > 0)")
        )
        .withColumns(
            {"least_overlap": expr(min_overlap_sql), "shared": size("partners")}
        )
        .withColumn("spare", expr("int(shared - least_overlap)"))
        .withColumn(
            "met", expr(_array_sum_sql("slice(partners, 1, greatest(spare + 1, 0))"))
        )
    )
    # Cost is measured in shingle comparisons: the prefix for every index hit, plus the full set for every candidate.
    # A candidate appears in m of the prefix's posting lists, so their total length divided by m bounds the candidates.
    best_matches_sql = f"""
        array_min(transform(sequence(1, int(least({MAX_PREFIX_MATCHES}, least_overlap))), m -> (
            met * (spare + m) + size * least(met, (met + {_array_sum_sql("slice(partners, spare + 2, m - 1)")}) / m) AS cost,
            m AS matches))).matches"""
    return distinct_sets.withColumn(
        "matches", expr(f"if(spare >= 0, {best_matches_sql}, NULL)")
    ).selectExpr(
        *_SET_KEY,
        "id",
        "shared",
        "matches",
        "spare",
        "if(spare >= 0, slice(shingles, -shared, shared), NULL) AS shingles",
    )


def _build_postings(sets: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each set's shortest prefix into one row per ``shingle``. ``left`` counts the shingles from there on."""
    prefix = expr("posexplode(slice(shingles, 1, spare + 1)) AS (place, shingle)")
    postings = sets.select("id", "size", "shared", *extra_columns, prefix)
    return postings.withColumn("left", expr("shared - place")).drop("place")


class _JaccardSelfJoin:
    """Jaccard similarity self-join over deduplicated shingle ``sets``."""

    def __init__(self, sets: DataFrame, threshold: Fraction, workspace: Workspace):
        self.sets = sets.filter("spare >= 0")
        self.threshold = threshold
        self.space = workspace

    def roots(self, known_links: DataFrame) -> DataFrame:
        """Return the component ``root`` of each ``node`` (id) that is connected to a smaller one."""
        # The set with the lowest fraction of unique shingles tends to be the original the others were copied from.
        links = self._links_to_leaders(
            _build_postings(self.sets), expr("(size - shared) / size")
        ).union(known_links)
        previous_n_pairs = math.inf
        for attempt in count():
            roots = connected_components(links, self.space)
            postings = self._contested_postings(self._placed(roots))
            n_postings, n_pairs = postings.selectExpr(
                "count(*)", "sum(if(is_outsider, listed, 0))"
            ).first()
            if not n_pairs:
                return roots
            if (
                n_pairs <= PAIRS_PER_POSTING * n_postings
                or 2 * n_pairs > previous_n_pairs
            ):
                return connected_components(
                    roots.union(self._links_across(postings).drop("similarity")),
                    self.space,
                )
            links = roots.union(
                self._links_to_leaders(postings, xxhash64("id", lit(attempt)))
            )
            previous_n_pairs = n_pairs

    def all_links(self) -> DataFrame:
        """Return every linked pair of ids with its ``similarity``, where ``one`` is greater than ``other``."""
        return self._links_across(
            self._contested_postings(self.sets.withColumn("component", col("id")))
        )

    def _placed(self, roots: DataFrame) -> DataFrame:
        return self.sets.join(roots, expr("id = node"), "left").withColumn(
            "component", coalesce("root", "id")
        )

    def _overlap(self) -> str:
        """Return SQL for the minimum overlap that sets ``a`` and ``b`` need to reach the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"((a.size + b.size) * {numerator} + {numerator + denominator - 1}) div {numerator + denominator}"

    def _links(self, posting_pairs: DataFrame) -> DataFrame:
        """Apply positional and prefix filters to pairs of postings ``a`` and ``b``, then verify the candidates."""

        def join_sets(pairs: DataFrame, *columns: str) -> DataFrame:
            sets = self.sets.selectExpr("id", "size", *columns).hint("merge")
            return pairs.join(sets.alias("a"), expr("one = a.id")).join(
                sets.alias("b"), expr("other = b.id")
            )

        filtered_pairs = posting_pairs.filter(
            f"least(a.left, b.left) >= {self._overlap()}"
        )
        id_pairs = filtered_pairs.selectExpr(
            "greatest(a.id, b.id) AS one", "least(a.id, b.id) AS other"
        ).distinct()
        prefix_pairs = join_sets(
            id_pairs,
            "shared",
            "matches",
            "slice(shingles, 1, spare + matches) AS prefix",
        )
        min_matches = "least(a.matches, b.matches)"
        lengths = {
            side: f"int(greatest({side}.shared - {self._overlap()} + {min_matches}, 0))"
            for side in "ab"
        }
        prefixes = [
            f"slice({side}.prefix, 1, {length})" for side, length in lengths.items()
        ]
        candidates = prefix_pairs.filter(
            f"size(array_intersect({', '.join(prefixes)})) >= {min_matches}"
        ).select("one", "other")
        overlap = "size(array_intersect(a.shingles, b.shingles))"
        verified = join_sets(candidates, "shingles").filter(
            f"{overlap} >= {self._overlap()}"
        )
        return verified.selectExpr(
            "one", "other", f"{overlap} / (a.size + b.size - {overlap}) AS similarity"
        )

    def _links_to_leaders(self, postings: DataFrame, precedence: Column) -> DataFrame:
        posting = struct(precedence.alias("precedence"), "id", "size", "left")
        list_stats = postings.groupBy("shingle").agg(
            F.min(posting).alias("leader"), F.count("*").alias("listed")
        )
        leaders = self.space.store(
            list_stats.filter("listed > 1").select("shingle", "leader.*")
        )
        posting_pairs = (
            postings.alias("a")
            .join(leaders.alias("b"), "shingle")
            .filter("a.id != b.id")
        )
        return self._links(posting_pairs).drop("similarity")

    def _contested_postings(self, labelled_sets: DataFrame) -> DataFrame:
        """Return postings from lists that span components. ``is_outsider`` flags those outside a list's largest one."""
        postings = _build_postings(labelled_sets, "component")
        component_stats = postings.groupBy("shingle", "component").agg(
            F.count("*").alias("n"), F.min("size").alias("size")
        )
        list_stats = component_stats.groupBy("shingle").agg(
            max_by("component", "n").alias("largest"),
            F.min("size").alias("size"),
            F.sum("n").alias("listed"),
            F.count("*").alias("components"),
        )
        joined = postings.alias("a").join(
            self.space.store(list_stats.filter("components > 1")).alias("b"), "shingle"
        )
        # The smallest set in the posting list gives a lower bound on the required overlap.
        candidates = joined.filter(f"a.left >= {self._overlap()}")
        columns = [f"a.{name}" for name in postings.columns]
        return self.space.store(
            candidates.selectExpr(
                *columns, "listed", "component != largest AS is_outsider"
            )
        )

    def _links_across(self, postings: DataFrame) -> DataFrame:
        """Find all cross-component links. In any list with both endpoints, at least one is flagged ``is_outsider``."""
        n_cells = ceil(col("listed") / CELL_POSTINGS)
        replicated = postings.filter("is_outsider").withColumn(
            "cell", explode(sequence(lit(0), n_cells - 1))
        )
        salted = postings.withColumn("cell", pmod(xxhash64("id"), n_cells))
        posting_pairs = replicated.alias("a").join(
            salted.alias("b").hint("merge"), ["shingle", "cell"]
        )
        return self._links(
            posting_pairs.filter("NOT b.is_outsider OR a.component < b.component")
        )


def _link_sets_with_same_id(members: DataFrame) -> DataFrame:
    """Return links that keep an id in one component when its rows map to different sets."""
    multi_set_ids = (
        members.groupBy("id")
        .agg(expr("min(node) < max(node) AS is_divided"))
        .filter("is_divided")
    )
    return members.join(multi_set_ids, "id", "left_semi").select("id", "node")


def _prepare_join(
    df: DataFrame, threshold: float, width: int, block_bytes: int, workspace: Workspace
) -> tuple[DataFrame, _JaccardSelfJoin]:
    """Return each row's ``id``, ``size`` and representative ``node``, along with the self-join over those nodes."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    fraction = Fraction(threshold).limit_denominator(1_000_000)
    blocks = store_in_blocks(df.select("id", "text"), workspace, block_bytes)
    texts = blocks.select("block", "id", "text")
    n_shingles = total(blocks, "n_bytes") // _BYTES_PER_WORD
    doc_freqs = _DOCUMENT_FREQUENCY_AGG.across_blocks(
        texts,
        lambda batch: _extract_distinct_shingles(width, batch)[1],
        n_shingles,
        workspace,
    )
    sets = workspace.store(
        apply_by_block(
            texts,
            doc_freqs,
            partial(_build_ordered_sets, width, fraction),
            _SETS_SCHEMA,
        )
    )
    workspace.discard(blocks, doc_freqs)

    distinct_sets = workspace.store(_deduplicate_sets(sets, fraction))
    # Both sides of these joins are materialized, so adaptive execution handles skew from heavily duplicated sets.
    joined = sets.join(
        distinct_sets.selectExpr(*_SET_KEY, "id AS first_copy"), _SET_KEY, "left"
    )
    members = workspace.store(
        joined.selectExpr("id", "size", "coalesce(first_copy, id) AS node")
    )
    return members, _JaccardSelfJoin(distinct_sets, fraction, workspace)


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each text becomes a set of ``width``-word shingles after lowercasing A to Z and splitting on ASCII whitespace. A
    shorter text forms a single shingle, and long texts are not truncated. Two sets are linked if their Jaccard
    similarity is greater than or equal to ``threshold``. Shingles are compared by their 64-bit hashes.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which get a null component.
    Rows that share an id, including duplicate rows, are all returned in the same component. Other columns are not
    read. Empty input produces an empty result.
    """
    df = ColumnAliases(documents, id=id_column, text=text_column).rows
    workspace = Workspace(documents.sparkSession, "jaccard-join")
    members, self_join = _prepare_join(df, threshold, width, block_bytes, workspace)
    joined = members.join(
        self_join.roots(_link_sets_with_same_id(members)), "node", "left"
    )
    groups = workspace.store(
        joined.selectExpr(
            "id", "size", "if(id IS NULL, NULL, coalesce(root, node)) AS component"
        )
    )
    workspace.discard_all_but(groups)
    return groups.toDF(id_column, "n_shingles", "component_id")


class SimilarPairs(NamedTuple):
    """The ``links`` between representatives, and ``members``, which maps each row to its representative."""

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Return all similar pairs underlying ``find_near_duplicate_groups``, without expanding identical sets into pairs.

    ``members`` maps each row's id to its ``representative_id``, the smallest id with the same shingle set. ``links``
    has one row per linked pair of representatives: ``left_id``, a larger ``right_id`` and their Jaccard ``similarity``.
    Long posting lists are split across tasks, but the number of links is still quadratic in the number of distinct
    near duplicates of a text. Prefer ``find_near_duplicate_groups`` if only the groups are needed.

    A text that is null or has no words is its own representative and has no links. Long texts are not truncated. Rows
    with a null id have no representative, and duplicate rows each appear in ``members``. An id with several texts gets
    the links of all of them, with the maximum similarity per pair. Other columns are not read. Empty input produces
    two empty DataFrames.
    """
    df = ColumnAliases(documents, id=id_column, text=text_column).rows
    workspace = Workspace(documents.sparkSession, "jaccard-join")
    members, self_join = _prepare_join(df, threshold, width, block_bytes, workspace)
    links = workspace.store(
        self_join.all_links()
        .groupBy("other", "one")
        .agg(F.max("similarity").alias("similarity"))
    )
    workspace.discard_all_but(links, members)
    representatives = members.selectExpr("id", "if(id IS NULL, NULL, node)").toDF(
        id_column, "representative_id"
    )
    return SimilarPairs(
        links.toDF("left_id", "right_id", "similarity"), representatives
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    If several rows share that id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    aliases = ColumnAliases(documents, id=id_column, text=text_column)
    groups = find_near_duplicate_groups(aliases.rows, threshold, width, "id", "text")
    one_per_id = latest_per_key(aliases.rows.filter("id IS NOT NULL"), "id", "text")
    deduplicated = one_per_id.join(
        groups.filter("id != component_id").select("id"), "id", "left_anti"
    )
    return aliases.restore(deduplicated.unionByName(aliases.rows.filter("id IS NULL")))
