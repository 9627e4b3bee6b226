"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

1. `incidence` builds the matrix of distinct shingle sets by shingles, pruned using size bounds.
2. `blocks` partitions the rows into bounded-size blocks, co-locating similar rows. Two blocks form a tile only if their
   prefixes overlap, and the tile includes only the rows with an overlapping prefix.
3. `tiles` accumulates each tile's overlap counts and reduces the pairs that meet the threshold to a spanning forest.
4. `components` merges the forests.

Exact duplicates collapse into one row. A large near-duplicate cluster is first connected using a few tiles; its other
internal tiles cannot change the components and are skipped. Both cases therefore cost time linear in the cluster size,
and candidate pairs never leave a task.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge.llm import blocks, incidence
from faregauge.llm.components import connected_components
from faregauge.llm.spread import broadcast_if_small, spread_join
from faregauge.operators.frames import checkpoint_eagerly

SHINGLE_WORDS = 5
THRESHOLD = 0.75
BLOCK_ROWS = 256


def jaccard_classes(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate `docs` (`doc_id`, `text`), returning `doc_id`, `n_shingles` and `component_id` per row.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A document's shingles are its distinct word
    n-grams of length `width`, or a single shingle of all its words if it is shorter. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least `threshold`. `component_id` is the minimum id in the connected
    component. `block_rows` controls task size and does not affect the result.

    With `count_links`, `n_links` is the exact number of other rows linked to each row. This requires computing every
    tile, so the cost becomes quadratic in the size of a near-duplicate cluster.

    Null or blank texts have no shingles and no links. Long texts are not truncated. Rows with the same id are treated
    as separate documents, so duplicate rows link to each other. Null ids are linked normally but ignored when taking
    the minimum id. Other columns are ignored, and empty input produces empty output.
    """
    classes = _assign_classes(docs, width, threshold, count_links, block_rows)
    n_shingles = F.col("shingle_set.size").cast("bigint").alias("n_shingles")
    return classes.select(
        "doc_id", n_shingles, "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the row with the minimum id in each `jaccard_classes` component, preserving all columns.

    Ties are broken by ascending text, and null ids rank last. Rows without words have no links, so all are kept.
    Texts are shuffled only if there are too many ids to drop for a broadcast join.
    """
    classes = checkpoint_eagerly(
        _assign_classes(docs, width, threshold, False, BLOCK_ROWS)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    is_ambiguous = (F.count("*") > 1) | F.col("doc_id").isNull()
    id_flags = classes.groupBy("doc_id").agg(
        is_ambiguous.alias("is_ambiguous"), F.bool_or(is_canonical).alias("leads")
    )
    excluded = checkpoint_eagerly(
        id_flags.filter(F.col("is_ambiguous") | ~F.col("leads"))
    )
    n_excluded, n_tied = excluded.agg(F.count("*"), F.count_if("leads")).first()

    rows = docs.select("doc_id", F.struct("*").alias("row"))
    excluded_ids = broadcast_if_small(excluded.select("doc_id"), n_excluded)
    deduplicated = (
        rows.filter(F.col("doc_id").isNotNull())
        .join(excluded_ids, "doc_id", "anti")
        .select("row")
    )
    if n_tied:
        tied_ids = broadcast_if_small(
            excluded.filter("leads").select(F.col("doc_id").alias("id")), n_tied
        )
        tied_rows = rows.join(tied_ids, F.col("doc_id").eqNullSafe(F.col("id")), "semi")
        deduplicated = deduplicated.union(
            _break_ties_by_text(tied_rows, classes.filter(is_canonical), width)
        )
    return deduplicated.select("row.*")


def _break_ties_by_text(
    tied_rows: DataFrame, canonical_docs: DataFrame, width: int
) -> DataFrame:
    """Select one `row` per component among rows with duplicate or null ids, plus all such rows without words."""
    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), "shingle_set"
    ).alias("identity")
    keyed_rows = tied_rows.withColumn(
        "shingle_set", incidence.shingle_set("row.text", width)
    ).select(join_key, "row")
    has_words = F.col("identity.shingle_set.size") > 0
    row_number = F.row_number().over(
        Window.partitionBy("root").orderBy("row.text", F.to_json("row"))
    )
    candidates = keyed_rows.filter(has_words).join(
        canonical_docs.select(join_key, "root").distinct(), "identity"
    )
    first_rows = candidates.withColumn("place", row_number).filter(F.col("place") == 1)
    return first_rows.select("row").union(keyed_rows.filter(~has_words).select("row"))


def _assign_classes(
    docs: DataFrame, width: int, threshold: float, count_links: bool, block_rows: int
) -> DataFrame:
    """Return each document's `shingle_set`, `component_id`, component `root` set and `n_links`.

    `n_links` is exact only with `count_links`; otherwise it omits links in skipped tiles.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shingle_stats = checkpoint_eagerly(incidence.compute_shingle_stats(docs, width))
    rows = checkpoint_eagerly(
        incidence.find_candidate_sets(docs, shingle_stats, width, exact_threshold)
    )

    initial_roots = rows.select(
        F.col("shingle_set").alias("node"), F.col("shingle_set").alias("root")
    ).filter(F.lit(False))
    if (
        not count_links
        and not (
            overflow_pairs := checkpoint_eagerly(
                blocks.overflow_block_pairs(rows, block_rows)
            )
        ).isEmpty()
    ):
        initial_forests = checkpoint_eagerly(
            blocks.multiply(rows, overflow_pairs, exact_threshold)
        )
        initial_roots = connected_components(
            initial_forests.select("shingle_set", "first")
        )
    block_pairs = checkpoint_eagerly(
        blocks.candidate_block_pairs(rows, initial_roots, block_rows)
    )
    forests = checkpoint_eagerly(blocks.multiply(rows, block_pairs, exact_threshold))
    roots = connected_components(
        forests.select("shingle_set", "first").union(initial_roots)
    )

    doc_sets = shingle_stats.filter(F.col("shingle").isNull()).select(
        "doc_id", "shingle_set"
    )
    sets = doc_sets.groupBy("shingle_set").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("n_copies")
    )
    sets = checkpoint_eagerly(
        sets.join(roots.withColumnRenamed("node", "shingle_set"), "shingle_set", "left")
        .join(
            forests.groupBy("shingle_set").agg(F.sum("n_links").alias("n_near")),
            "shingle_set",
            "left",
        )
        .withColumn("n_links", F.col("n_copies") - 1 + F.coalesce("n_near", F.lit(0)))
    )
    linked = sets.filter(F.col("root").isNotNull())
    components = linked.groupBy("root").agg(
        F.min("least_id").alias("component_id"), F.count("*").alias("n_sets")
    )
    singletons = sets.filter(F.col("root").isNull()).withColumns(
        {"root": sets.shingle_set, "component_id": sets.least_id}
    )
    set_components = checkpoint_eagerly(
        spread_join(linked, components, "root", "n_sets").drop("n_sets")
    ).unionByName(singletons)

    has_words = F.col("shingle_set.size") > 0
    return spread_join(doc_sets, set_components, "shingle_set", "n_copies").select(
        "doc_id",
        "shingle_set",
        "root",
        F.when(has_words, F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )
