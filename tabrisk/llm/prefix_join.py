"""Set similarity join over text profiles using adaptive prefix filtering (Wang, Li and Feng, 2012).

Two sets meet the threshold only if they share ``overlap`` elements. Under a global ordering, the first
``m`` of these fall within the first ``size - overlap + m`` elements of both sets. ``m`` is chosen per text;
a pair is verified only if its prefix match count reaches the smaller of the two values.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.events import log_event
from tabrisk.llm.components import connected_components
from tabrisk.llm.frames import join_large_lookup
from tabrisk.llm.shingles import PARITY_WORDS
from tabrisk.workspace import checkpoint_dataframe

SHARD_ROWS = 128
_MAX_SHARDS = 2**16
# Another pivot iteration pays off only if an exhaustive join would exceed this many rows per posting.
_WAVE_COST = 32


def _join_posting_lists(postings: DataFrame, shingle_rows: DataFrame) -> DataFrame:
    """Run a salted join on shingle, assigning each posting to one shard and replicating ``shingle_rows`` to all."""
    salted = postings.withColumn("piece", F.pmod(F.xxhash64("text.node"), "pieces"))
    replicated = shingle_rows.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    return salted.join(replicated.drop("pieces").hint("merge"), ["shingle", "piece"])


class PrefixJoin:
    """Inverted index of the prefixes in ``profiles``, a materialized table with one row per distinct text."""

    def __init__(self, profiles: DataFrame, threshold: Fraction) -> None:
        self._texts = profiles.filter(F.col("matches") > 0).withColumn(
            "node", F.col("key.node")
        )
        self._threshold = threshold

    def _postings(self, components: DataFrame | None = None) -> DataFrame:
        """Return one row per text and prefix shingle. Long posting lists are split into ``pieces`` shards."""
        texts = self._texts.withColumn("group", F.col("node"))
        if components is not None:
            roots = components.select(
                F.col("child.node").alias("node"), F.col("parent.node").alias("root")
            )
            texts = texts.join(roots, "node", "left").withColumn(
                "group", F.coalesce("root", "node")
            )
        prefix = F.arrays_zip(
            F.slice("shared", 1, F.size("frequencies")).alias("shingle"), "frequencies"
        )
        entries = texts.withColumn("n_shared", F.size("shared")).select(
            "*", F.posexplode(prefix)
        )
        parity = [
            F.col("parity")[word].alias(f"parity{word}") for word in range(PARITY_WORDS)
        ]
        return entries.select(
            "col.shingle",
            F.least(
                F.ceil(F.col("col.frequencies") / SHARD_ROWS), F.lit(_MAX_SHARDS)
            ).alias("pieces"),
            F.struct(
                "node", "group", "size", "n_shared", "matches", "pos", *parity
            ).alias("text"),
        )

    def _overlap_needed(self, total_size: Column) -> Column:
        """Return the minimum overlap for two sets whose sizes sum to ``total_size`` to meet the threshold."""
        numerator = self._threshold.numerator
        denominator = self._threshold.numerator + self._threshold.denominator
        return F.call_function(
            "div", total_size * numerator + denominator - 1, F.lit(denominator)
        )

    def _candidates(
        self, probes: DataFrame, postings: DataFrame, dedup_filter: Column
    ) -> DataFrame:
        """Return cross-component pairs with enough prefix matches. ``dedup_filter`` prevents double counting."""
        min_overlap = self._overlap_needed(F.col("probe.size") + F.col("text.size"))
        min_matches = F.least("probe.matches", "text.matches")
        remaining = F.least(
            *[
                F.col(f"{side}.n_shared") - F.col(f"{side}.pos")
                for side in ("probe", "text")
            ]
        )
        hamming_distance = sum(
            F.bit_count(
                F.col(f"probe.parity{word}").bitwiseXOR(F.col(f"text.parity{word}"))
            )
            for word in range(PARITY_WORDS)
        )
        is_candidate = (
            (remaining + min_matches > min_overlap)
            & (F.least("probe.n_shared", "text.n_shared") >= min_overlap)
            & (
                F.col("probe.n_shared") + F.col("text.n_shared") - hamming_distance
                >= 2 * min_overlap
            )
        )
        joined = _join_posting_lists(
            postings, probes.select("shingle", "pieces", F.col("text").alias("probe"))
        )
        joined = joined.filter(
            (F.col("probe.group") != F.col("text.group")) & dedup_filter & is_candidate
        )
        pair_key = F.least("probe.node", "text.node").alias("low"), F.greatest(
            "probe.node", "text.node"
        ).alias("high")
        pairs = joined.groupBy(*pair_key).agg(
            (F.count("*") >= F.min(min_matches)).alias("enough")
        )
        return checkpoint_dataframe(pairs.filter("enough").drop("enough"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidates whose exact Jaccard similarity meets the threshold, as (one, other, similarity)."""
        sets = self._texts.select("node", "key", "size", "shared")
        endpoints = join_large_lookup(
            pairs.withColumn("node", F.explode(F.array("low", "high"))), sets, "node"
        )
        paired = endpoints.groupBy("low", "high").agg(
            F.collect_list(F.struct("key", "size", "shared")).alias("ends")
        )
        left, right = F.col("ends")[0], F.col("ends")[1]
        overlap = F.size(F.array_intersect(left["shared"], right["shared"]))
        total_size = left["size"] + right["size"]
        return paired.filter(overlap >= self._overlap_needed(total_size)).select(
            F.least(left["key"], right["key"]).alias("one"),
            F.greatest(left["key"], right["key"]).alias("other"),
            (overlap / (total_size - overlap)).alias("similarity"),
        )

    def links(self) -> DataFrame:
        """Return all edges of the similarity graph: the pairs of distinct texts that meet the threshold."""
        postings = self._postings()
        return self._verified(
            self._candidates(
                postings, postings, F.col("probe.node") < F.col("text.node")
            )
        )

    def _pivot_links(
        self, eligible: DataFrame, postings: DataFrame, rank: Column
    ) -> DataFrame:
        """Return the edges of each posting list's pivot (minimum ``rank``). Output size is linear in the postings."""
        pivot = F.min_by("text", F.struct(rank, "text.node")).alias("text")
        pivots = eligible.groupBy("shingle", "pieces").agg(pivot)
        return self._verified(self._candidates(pivots, postings, F.lit(True))).drop(
            "similarity"
        )

    def _open_postings(self, components: DataFrame) -> DataFrame:
        """Return posting lists that span multiple components, flagging texts ``outside`` each list's largest one."""
        postings = self._postings(components)
        component_sizes = postings.groupBy("shingle", "pieces", "text.group").count()
        list_stats = component_sizes.groupBy("shingle", "pieces").agg(
            F.max(F.struct("count", "group")).alias("largest"),
            F.sum("count").alias("length"),
        )
        joined = _join_posting_lists(
            postings, list_stats.filter(F.col("largest.count") < F.col("length"))
        )
        is_outside = (F.col("text.group") != F.col("largest.group")).alias("outside")
        return checkpoint_dataframe(
            joined.select("shingle", "pieces", "text", "length", is_outside)
        )

    def groups(self) -> DataFrame:
        """Return the ``connected_components`` of the similarity graph without enumerating every edge.

        Texts already in the same component are never compared. Pivot iterations first merge large clusters
        of near-duplicates at linear cost. All remaining cross-component pairs are then checked.
        """
        postings = self._postings()
        shared_ratio_desc = -F.col("text.n_shared") / F.col("text.size")
        components = connected_components(
            self._pivot_links(postings, postings, shared_ratio_desc)
        )
        prev_n_rows = None
        for iteration in count(1):
            postings = self._open_postings(components)
            probes = postings.filter("outside")
            n_postings, n_rows = postings.agg(
                F.count("*"), F.sum(F.when(F.col("outside"), F.col("length")))
            ).first()
            log_event(
                "prefix_wave",
                wave=iteration,
                open_postings=n_postings,
                rows_to_join=n_rows,
            )
            if not n_postings:
                return components
            if n_rows <= _WAVE_COST * n_postings or (
                prev_n_rows and 2 * n_rows > prev_n_rows
            ):
                break
            new_edges = self._pivot_links(
                probes, postings, F.xxhash64("text.node", F.lit(iteration))
            )
            components = connected_components(components.union(new_edges))
            prev_n_rows = n_rows
        dedup_filter = ~F.col("outside") | (F.col("probe.node") < F.col("text.node"))
        remaining_edges = self._verified(
            self._candidates(probes, postings, dedup_filter)
        ).drop("similarity")
        return connected_components(components.union(remaining_edges))
