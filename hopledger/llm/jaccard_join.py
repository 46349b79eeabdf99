"""An exact, size-aware Jaccard similarity self-join on word shingles.

Based on Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees" (2018). With shingles sorted by
ascending frequency, two similar sets share one shingle in their prefixes, and two if the prefixes are extended by one.

- Small sets enumerate the two-element subsets of their prefix and join on those subsets, which stay selective
  even when every individual shingle is common.
- Large sets, which have too many subsets, scan the inverted lists of their prefix shingles.
- The size boundary between the two is chosen to minimize the estimated cost.

Both bucket types use the same filters, and candidate pairs are verified against the full sets.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from hopledger.llm.columns import temp_column_name, with_struct_fields
from hopledger.llm.shingle_sets import build_shingle_sets
from hopledger.llm.tally import BLOCK_BYTES
from hopledger.operators.components import connected_components
from hopledger.operators.joins import skew_safe_join, union_by_name
from hopledger.sources.scratch import stage, stage_result

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Shuffling and sorting a bucket entry costs about as much as scanning this many entries of an inverted list.
ENTRY_COST = 20
SIZE_CLASSES_PER_DOUBLING = 4
LIST_SAMPLING_INTERVAL = 8
SLICE_MEMBERS = 256

FAMILY_KEY_COLUMNS = ["bucket", "member_label"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Documents match when their `shingle_words`-word shingle sets have a Jaccard index >= `percent`.

    Letters A to Z are lowercased. A text shorter than one shingle is treated as a single shingle. `boundary`, the minimum
    size of a large set, defaults to a cost-based estimate. Neither it nor `block_bytes` affects the result.
    """

    shingle_words: int = SHINGLE_WORDS
    percent: int = SIMILARITY_PERCENT
    boundary: int | None = None
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be over 50 and at most 100 percent"
            )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Near-duplicate groups are never expanded into all pairs. Each bucket's members are first compared with its hub (the
    most central member), and then only members that are still in different components are compared with each other.

    Null, empty or blank texts have no shingles and no matches. Rows with a null id have no matches and a null component.
    Rows with the same id share a component. Texts are never truncated. Empty input returns an empty result.
    """

    def build() -> DataFrame:
        index = _Index.of(docs, config)
        hub_labels = stage(
            _connected_components(index.verified(index.pairs_with_hubs()))
        )
        cross_edges = stage(
            index.verified(index.pairs_across(hub_labels)).select("a", "b")
        )
        labels = (
            hub_labels
            if cross_edges.isEmpty()
            else _connected_components(cross_edges.union(hub_labels))
        )
        labelled = skew_safe_join(
            index.membership,
            labels.withColumnRenamed("doc_id", "representative"),
            "representative",
        )
        return labelled.select(
            "doc_id",
            "n_shingles",
            coalesce("label", "representative").alias("component_id"),
        )

    return stage_result(docs.sparkSession, build)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets (`a` < `b`, `jaccard`) and a mapping of rows to their `representative`.

    Identical sets are represented by their minimum id. Edge cases are handled as in `group_near_duplicates`, which is
    cheaper when the pairs themselves are not needed.
    """
    index = _Index.of(docs, config)
    empty_labels = index.sets.select("doc_id", col("doc_id").alias("label")).limit(0)
    return (
        index.verified(
            index.pairs_with_hubs().union(index.pairs_across(empty_labels))
        ).distinct(),
        index.membership,
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    earlier_versions: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows with the minimum id in each group from `group_near_duplicates`, and rows with a null id.

    If `earlier_versions` is given (such as the corpus before cleaning), also deduplicate by its groups, keeping only the
    minimum remaining id in each.
    """
    temp_col = temp_column_name()
    groups = group_near_duplicates(docs, config)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    if earlier_versions is not None:
        retained_ids = groups.filter("doc_id = component_id").select("doc_id")
        earlier_groups = stage(
            group_near_duplicates(earlier_versions, config).join(
                retained_ids, "doc_id", "left_semi"
            )
        )
        group_stats = earlier_groups.groupBy("component_id").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("members")
        )
        earlier_duplicates = skew_safe_join(
            earlier_groups, group_stats.filter("members > 1"), "component_id", "inner"
        ).filter("doc_id != first")
        duplicate_ids = duplicate_ids.union(earlier_duplicates.select("doc_id"))
    return docs.join(
        duplicate_ids.toDF(temp_col), col("doc_id") == col(temp_col), "left_anti"
    )


def choose_size_boundary(sets: DataFrame, percent: int) -> int:
    """Estimate the set size below which enumerating subsets is cheaper than scanning lists, using a log-size histogram.

    Near duplicates share both their subsets and their inverted lists, and are resolved by one hub either way. Scan cost
    therefore depends only on the number of unrelated families in a list, which are distinguished by MinHash. The cost is
    measured on a sample of the lists; the boundary affects only performance, never the result.
    """
    prefix_size = _prefix_size(percent)
    size_class = floor(log2("size") * SIZE_CLASSES_PER_DOUBLING).alias("class")
    minhash = array_min(F.slice("shared", prefix_size + 1, size("shared"))).alias(
        "family"
    )
    sampled_shingles = F.filter(
        F.slice("shared", 1, prefix_size),
        lambda shingle: shingle % LIST_SAMPLING_INTERVAL == 0,
    )
    entries = with_struct_fields(sets, struct(size_class, minhash)).withColumn(
        "shingle", explode(sampled_shingles)
    )
    entry_counts = stage(entries.groupBy("shingle", "class", "family").count())
    family_counts = entry_counts.groupBy("shingle").agg(
        count_distinct("family").alias("families")
    )
    scan_cost = col("count").cast("double") * col("families") * LIST_SAMPLING_INTERVAL
    scan_savings = skew_safe_join(entry_counts, family_counts, "shingle").select(
        "class", (-scan_cost).alias("extra")
    )
    subset_costs = sets.select(
        size_class,
        "size",
        (ENTRY_COST * prefix_size.cast("double") * (prefix_size - 1) / 2).alias(
            "extra"
        ),
    )
    class_costs = (
        union_by_name([subset_costs, scan_savings])
        .groupBy("class")
        .agg(F.max("size").alias("largest"), F.sum("extra").alias("extra"))
    )
    histogram = sorted(class_costs.select("largest", "extra").collect())
    cumulative_costs = accumulate((row.extra for row in histogram), initial=0)
    cost_by_boundary = dict(
        zip([1, *(row.largest + 1 for row in histogram)], cumulative_costs)
    )
    return min(reversed(cost_by_boundary), key=cost_by_boundary.get)


@dataclass(frozen=True)
class _Index:
    """An index of the distinct sets that could have a match, and their `entries` in buckets with multiple members."""

    percent: int
    membership: DataFrame
    sets: DataFrame
    entries: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, config: SimilarityConfig) -> "_Index":
        percent = config.percent
        all_sets = build_shingle_sets(
            docs, config.shingle_words, percent, config.block_bytes
        )
        is_eligible = (size("shared") > 0) & isnotnull("doc_id")
        digest = struct(
            xxhash64("shared").alias("high"), xxhash64(lit(1), "shared").alias("low")
        )
        all_sets = stage(
            all_sets.withColumn(
                "digest", when(is_eligible & (size("shared") == col("size")), digest)
            )
        )

        hashed_sets = all_sets.filter(isnotnull("digest"))
        representatives = hashed_sets.groupBy("digest").agg(
            F.min("doc_id").alias("representative")
        )
        singletons = all_sets.filter(isnull("digest")).withColumn(
            "representative", col("doc_id")
        )
        members = skew_safe_join(hashed_sets, representatives, "digest").unionByName(
            singletons
        )
        sets = stage(
            members.filter(is_eligible & (col("doc_id") == col("representative")))
        )

        entries = _build_bucket_entries(
            sets, percent, config.boundary or choose_size_boundary(sets, percent)
        )
        hub = max_by("member", struct("centrality", col("member.doc_id")))
        buckets = (
            entries.groupBy("bucket")
            .agg(hub.alias("hub"), F.count("*").alias("members"))
            .filter("members > 1")
        )
        entries = stage(
            skew_safe_join(entries.drop("centrality"), buckets, "bucket", "inner")
        )
        membership = members.select(
            "doc_id", col("size").alias("n_shingles"), "representative"
        )
        return cls(percent, membership, sets, entries)

    def pairs_with_hubs(self) -> DataFrame:
        """Return candidate pairs between each bucket's hub (its most central member) and its other members."""
        return self._plausible(self.entries, "member", "hub")

    def pairs_across(self, labels: DataFrame) -> DataFrame:
        """Return the remaining candidate pairs, excluding those whose sets have the same component label."""
        return self._plausible(self.meetings(labels), "member", "outsider")

    def meetings(self, labels: DataFrame) -> DataFrame:
        """Pair each `outsider` (an entry whose label differs from its bucket hub's) with each `member` it could match.

        A family is the members of a bucket that share a label. Outsiders are joined to families slice by slice, and are
        paired only with members of families whose size and overlap bounds allow a match. Large families that are similar
        but below the threshold therefore cost one comparison per member instead of one per pair.
        """
        entries = self._contested(labels)
        member = col("member")
        outsider = col("outsider")
        families = entries.groupBy(*FAMILY_KEY_COLUMNS, "is_outsider", "slices").agg(
            F.min(member["size"]).alias("smallest"),
            F.max(self._largest_partner(member)).alias("largest_partner"),
            bool_or(member["scans"]).alias("scans"),
            ceil(F.count("*") / SLICE_MEMBERS).alias("parts"),
        )
        families = stage(
            families.withColumn("slice", pmod(xxhash64("member_label"), "slices")).drop(
                "slices"
            )
        )
        probes = entries.filter("is_outsider").select(
            "bucket",
            member.alias("outsider"),
            col("member_label").alias("outsider_label"),
            _explode_range("slice", "slices"),
        )
        candidate_families = probes.join(families, ["bucket", "slice"]).filter(
            (~col("is_outsider") | (col("member_label") < col("outsider_label")))
            & (outsider["scans"] | col("scans"))
            & (outsider["size"] <= col("largest_partner"))
            & (col("smallest") <= self._largest_partner(outsider))
        )
        large_families = families.filter("parts > 1").select(
            *FAMILY_KEY_COLUMNS, "parts"
        )
        salt = pmod(xxhash64("member.doc_id"), coalesce("parts", lit(1))).alias("part")
        salted_members = skew_safe_join(
            entries, large_families, FAMILY_KEY_COLUMNS
        ).select(*FAMILY_KEY_COLUMNS, "member", salt)
        return candidate_families.select(
            *FAMILY_KEY_COLUMNS, "outsider", _explode_range("part", "parts")
        ).join(salted_members, [*FAMILY_KEY_COLUMNS, "part"])

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold, with their `jaccard` index."""
        pairs = pairs.distinct()
        for side in "ab":
            sets = self.sets.select(
                col("doc_id").alias(side), struct("size", "shared").alias(f"set_{side}")
            )
            pairs = skew_safe_join(pairs, sets, side, "inner")
        intersection_size = size(array_intersect("set_a.shared", "set_b.shared")).cast(
            "long"
        )
        union_size = col("set_a.size") + col("set_b.size") - col("common")
        with_overlap = pairs.withColumn("common", explode(array(intersection_size)))
        matches = with_overlap.filter(100 * col("common") >= self.percent * union_size)
        return matches.select("a", "b", (col("common") / union_size).alias("jaccard"))

    def _contested(self, labels: DataFrame) -> DataFrame:
        """Return the labelled non-hub entries of buckets that contain outsiders, with each bucket's `slices` count."""

        def add_label(df: DataFrame, role: str) -> DataFrame:
            joined = skew_safe_join(
                df.withColumn("doc_id", col(role)["doc_id"]), labels, "doc_id"
            )
            return joined.withColumn(f"{role}_label", coalesce("label", "doc_id")).drop(
                "doc_id", "label"
            )

        entries = add_label(
            add_label(self.entries.filter("member != hub"), "member"), "hub"
        )
        is_outsider = (col("member_label") != col("hub_label")).alias("is_outsider")
        entries = stage(entries.select(*FAMILY_KEY_COLUMNS, "member", is_outsider))
        num_slices = ceil(count_distinct("member_label") / SLICE_MEMBERS).alias(
            "slices"
        )
        buckets = stage(entries.filter("is_outsider").groupBy("bucket").agg(num_slices))
        return stage(skew_safe_join(entries, buckets, "bucket", "inner"))

    def _largest_partner(self, member: Column) -> Column:
        """Return the maximum size of a set that can match `member`, assuming their first shared shingles are in this bucket."""
        return (
            call_function(
                "div", (100 + self.percent) * member["reach"], lit(self.percent)
            )
            - member["size"]
        )

    def _plausible(self, pairs: DataFrame, left: str, right: str) -> DataFrame:
        """Filter to the pairs that can match, assuming their first shared shingles are in this bucket."""
        left, right = col(left), col(right)
        within_size_bounds = (left["size"] <= self._largest_partner(right)) & (
            right["size"] <= self._largest_partner(left)
        )
        ids = left["doc_id"], right["doc_id"]
        candidates = pairs.filter(
            within_size_bounds & (left["scans"] | right["scans"]) & (ids[0] != ids[1])
        )
        return candidates.select(least(*ids).alias("a"), greatest(*ids).alias("b"))


def _explode_range(name: str, count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1)).alias(name)


def _prefix_size(percent: int) -> Column:
    """Return the number of shared shingles in a set's prefix. Shingles unique to the set sort before them."""
    return expr(f"int(size(shared) - (size * {percent} + 99) div 100 + 1)")


def _build_bucket_entries(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Build each set's bucket entries. `reach` is its maximum overlap with a set whose first shared bucket is this one."""

    def entry_columns(
        bucket: Column, max_overlap: Column, is_probe: Column
    ) -> list[Column]:
        member = struct(
            "doc_id",
            "size",
            max_overlap.cast("long").alias("reach"),
            is_probe.alias("scans"),
        )
        return [bucket.alias("bucket"), member.alias("member"), col("centrality")]

    def explode_prefixes(df: DataFrame, extra_length: int) -> DataFrame:
        prefix = F.slice("shared", 1, _prefix_size(percent) + extra_length)
        truncated = df.withColumns({"n_shared": size("shared"), "shared": prefix})
        return truncated.select("*", posexplode("shared").alias("at", "shingle"))

    is_large = col("size") >= boundary
    suffix_size = col("n_shared") - col("at")
    # Small sets that could match a large set are also added to the inverted lists, but do not probe them.
    postings = explode_prefixes(sets.filter(100 * col("size") >= percent * boundary), 0)
    subsets = explode_prefixes(sets.filter(~is_large), 1).withColumn(
        "earlier", explode(F.slice("shared", 1, col("at")))
    )
    return postings.select(entry_columns(col("shingle"), suffix_size, is_large)).union(
        subsets.select(
            entry_columns(xxhash64("earlier", "shingle"), suffix_size + 1, lit(True))
        )
    )


def _connected_components(links: DataFrame) -> DataFrame:
    """Return each `doc_id` in `links` with its `label`, the minimum id in its connected component."""
    nodes = connected_components(links)
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("label"))
    return skew_safe_join(nodes, min_ids, "component").select(
        col("node").alias("doc_id"), "label"
    )
