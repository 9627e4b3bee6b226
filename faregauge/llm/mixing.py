"""Mix a corpus to target weights by allocating a token budget over a hierarchy such as domain, language and source.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to its siblings first,
and only the remaining shortfall goes to the parent's siblings. Each leaf then samples its documents in epochs, with a
new seeded order per epoch, and stops at the document boundary nearest to its budget.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.operators.frames import checkpoint_eagerly
from faregauge.operators.joins import join_lookup


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the column holding its node names, and each node's weight relative to its siblings.

    Null and unlisted names get the `default` weight. Nodes with zero weight are excluded from the mixture.
    """

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, name: Column) -> Column:
        """Look up a node's weight by name, falling back to `default`."""
        names = F.lit(list(self.weights))
        weights = F.lit([float(weight) for weight in self.weights.values()])
        weight_map = F.map_from_arrays(
            names.cast("array<string>"), weights.cast("array<double>")
        )
        return F.coalesce(
            F.try_element_at(weight_map, name), F.lit(float(self.default))
        )


@dataclass(frozen=True)
class Recipe:
    """Mixture configuration: the levels from root to leaf, the token budget (default: corpus size) and the epoch limit.

    Documents are ordered by a hash of the seed, the epoch and their `identity` columns.
    """

    levels: Sequence[Level]
    budget: int | None = None
    max_epochs: int = 2
    seed: int = 0
    identity: Sequence[Column | str] = ("doc_id",)

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "a recipe needs a level, an epoch and a budget that is not negative"
            )

    def path(self) -> Column:
        """Return the array of node names from the root to a document's leaf."""
        return F.array(
            *(F.coalesce(level.column).cast("string") for level in self.levels)
        )


def mix_to_recipe(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | str, epoch: str | None = "epoch"
) -> DataFrame:
    """Sample `docs` according to `recipe`, returning one row per occurrence with its zero-based `epoch`.

    Documents are never truncated, so a leaf misses its budget by at most half a document. If the corpus cannot fill
    the budget, all of it is repeated `max_epochs` times. A null name is treated as a regular node, and null or negative
    token counts as zero. Rows with the same leaf and identity are sampled together. All columns are preserved, except
    that the column named by `epoch` is overwritten; `epoch=None` adds no column. Empty input gives empty output.

    Token counts are computed once. Texts are shuffled only if there are too many leaves to broadcast.
    """
    keys = [
        _leaf_id(recipe.path()).alias("leaf"),
        F.xxhash64(*recipe.identity).alias("identity"),
    ]
    token_count = F.greatest(F.coalesce(n_tokens).cast("bigint"), F.lit(0)).alias(
        "n_tokens"
    )
    doc_sizes = checkpoint_eagerly(
        docs.select(*keys, recipe.path().alias("path"), token_count)
    )
    leaf_sizes = doc_sizes.groupBy("path").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    leaves = checkpoint_eagerly(
        leaf_budgets(checkpoint_eagerly(leaf_sizes), recipe)
        .filter(F.col("budget") > 0)
        .select(
            _leaf_id(F.col("path")).alias("leaf"),
            "n_docs",
            F.expr("budget div n_tokens").cast("int").alias("full_epochs"),
            (F.col("budget") % F.col("n_tokens")).alias("rest"),
        )
    )
    n_leaves = leaves.count()
    sample_key = F.shiftrightunsigned(
        F.xxhash64("identity", F.lit(recipe.seed), "full_epochs"), 1
    )
    keyed_docs = join_lookup(
        doc_sizes, leaves, ["leaf"], "n_docs", n_leaves
    ).withColumn("draw", sample_key)
    cutoffs = checkpoint_eagerly(
        leaves.join(_sampling_cutoffs(keyed_docs, n_leaves), "leaf", "left")
    )

    n_copies = F.col("full_epochs") + (sample_key <= F.col("last_draw")).eqNullSafe(
        True
    ).cast("int")
    mixed = join_lookup(
        docs.select(*keys, F.struct("*").alias("row")),
        cutoffs,
        ["leaf"],
        "n_docs",
        n_leaves,
    ).select(
        "row",
        F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))).alias(
            "epoch"
        ),
    )
    row = F.col("row").withField(epoch, F.col("epoch")) if epoch else F.col("row")
    return mixed.select(row.alias("row")).select("row.*")


def leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a `budget` column with the integer token allocation for each leaf (`path`, `n_tokens`)."""
    weights = [
        level.weight(F.col("path")[depth]) for depth, level in enumerate(recipe.levels)
    ]
    is_included = F.array_min(F.array(*weights)) > 0
    supply = F.when(is_included, F.col("n_tokens") * recipe.max_epochs).otherwise(0)
    target_tokens = F.sum("n_tokens") if recipe.budget is None else F.lit(recipe.budget)
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("node")).agg(
        F.least(target_tokens, F.sum(supply)).alias("budget")
    )
    for depth, weight in enumerate(weights):
        by_child = leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("child"),
            F.slice("path", 1, depth).alias("node"),
        )
        children = by_child.agg(
            F.sum(supply).alias("supply"), F.max(weight).alias("weight")
        ).filter(F.col("supply") > 0)
        budgets = _allocate_budgets(children.join(budgets, "node"))
    return leaves.join(
        budgets.withColumnRenamed("node", "path"), "path", "left"
    ).fillna({"budget": 0})


def _allocate_budgets(children: DataFrame) -> DataFrame:
    """Split each node's budget by weight, capping each child at its supply and redistributing the shortfall."""
    sibling_window = Window.partitionBy("node")
    supply_per_weight = F.col("supply") / F.col("weight")
    supply_window = sibling_window.orderBy(supply_per_weight, "child")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(supply_per_weight.desc(), F.desc("child"))
    )
    candidate_rate = (
        F.col("budget") - F.sum("supply").over(supply_window) + F.col("supply")
    ) / remaining_weight
    share = F.least("supply", F.col("weight") * F.max("rate").over(sibling_window))
    # Round the running total so that the integer shares sum to the budget.
    rounded_share = F.col("total") - F.lag("total", 1, 0).over(supply_window)
    return (
        children.withColumn("rate", candidate_rate)
        .withColumn("share", share)
        .withColumn("total", F.round(F.sum("share").over(supply_window)).cast("bigint"))
        .select("child", F.least("supply", rounded_share).alias("budget"))
        .withColumnRenamed("child", "node")
    )


def _sampling_cutoffs(keyed_docs: DataFrame, n_leaves: int) -> DataFrame:
    """Compute the inclusive sample key cutoff (`last_draw`) for each leaf with a partial epoch.

    Each leaf's key range is split into about sqrt(n_docs) buckets. Their token totals identify the bucket containing
    the cutoff, so only the documents in that bucket need sorting.
    """
    bucket = F.floor(F.col("draw") / 2.0**63 * F.ceil(F.sqrt("n_docs")))
    docs = keyed_docs.filter(F.col("rest") > 0).select(
        "leaf", "rest", "draw", "n_tokens", bucket.alias("stretch")
    )

    def remaining_budget(order_col: str) -> Column:
        return (
            F.col("rest")
            - F.sum("n_tokens").over(Window.partitionBy("leaf").orderBy(order_col))
            + F.col("n_tokens")
        )

    aggregations = [F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_docs")]
    cutoff_buckets = (
        docs.groupBy("leaf", "rest", "stretch")
        .agg(*aggregations)
        .withColumn("rest", remaining_budget("stretch"))
        .filter(F.col("rest").between(1, F.col("n_tokens")))
        .drop("n_tokens")
    )
    is_sampled = F.col("n_tokens") <= 2 * F.col("rest")
    return (
        join_lookup(
            docs.drop("rest"), cutoff_buckets, ["leaf", "stretch"], "n_docs", n_leaves
        )
        .groupBy("leaf", "rest", "draw")
        .agg(*aggregations)
        .withColumn("rest", remaining_budget("draw"))
        .groupBy("leaf")
        .agg(
            F.coalesce(
                F.max(F.when(is_sampled, F.col("draw"))), F.min("draw") - 1
            ).alias("last_draw")
        )
    )


def _leaf_id(path: Column) -> Column:
    """Hash a path to a leaf id. The path is serialised to JSON first, because hashing an array skips its nulls."""
    return F.xxhash64(F.to_json(path))
