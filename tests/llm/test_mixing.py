"""Test token budgets against hand-computed values, and sampling against a sequential reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faregauge.llm import jobs
from faregauge.llm.mixing import Level, Recipe, leaf_budgets, mix_to_recipe
from tests.support import as_pandas, make_df, physical_plan, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, lang string, source string, n_tokens bigint"
LEVELS = [Level("lang", {"en": 3, "xx": 0}), Level("source", {"double": 2})]


def collect_budgets(spark, sizes, recipe):
    leaves = make_df(
        spark,
        [(*path, n) for path, n in sizes.items()],
        "lang string, source string, n_tokens bigint",
    )
    budgets = leaf_budgets(
        leaves.select(recipe.path().alias("path"), "n_tokens"), recipe
    )
    return {tuple(row.path): row.budget for row in budgets.collect()}


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        pytest.param(
            [900, 900, 900, 900], [300, 600, 150, 150], id="enough everywhere"
        ),
        pytest.param(
            [900, 50, 900, 900],
            [800, 100, 150, 150],
            id="a sibling makes up for a shortage",
        ),
        pytest.param(
            [100, 50, 900, 100],
            [200, 100, 700, 200],
            id="a short branch passes on the rest",
        ),
        pytest.param(
            [10, 20, 30, 0], [20, 40, 60, 0], id="the whole corpus falls short"
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_first(spark, sizes, expected):
    paths = [
        ("en", "single"),
        ("en", "double"),
        (None, "single"),
        (None, None),
        ("xx", "single"),
    ]
    budgets = collect_budgets(
        spark, dict(zip(paths, [*sizes, 5000])), Recipe(LEVELS, budget=1200)
    )
    assert budgets == dict(zip(paths, [*expected, 0]))


def test_large_integer_budgets_sum_exactly_to_total(spark):
    budgets = collect_budgets(
        spark,
        {("de", f"s{n}"): 10**13 for n in range(7)},
        Recipe(LEVELS, budget=10**13 + 1),
    ).values()
    assert sum(budgets) == 10**13 + 1 and max(budgets) - min(budgets) == 1


@pytest.mark.usefixtures("as_if_large")
def test_samples_each_leaf_in_seeded_epochs_up_to_budget(spark):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["double", None]
    lengths = [None, -3, 0, *range(1, 60)]
    rows = [
        (
            n,
            rng.choice(["en", "de", "xx", None]),
            rng.choice(sources),
            rng.choice(lengths),
        )
        for n in range(1500)
    ]
    rows += [*rows[:40], (None, "en", "hot", 9), (2000, "fr", "huge", 20_000)]
    docs = make_df(spark, rows, DOCS_SCHEMA)
    recipe = Recipe(LEVELS, budget=45_000, max_epochs=3, seed=7)

    sort_keys_col = F.array(
        *(
            F.shiftrightunsigned(
                F.xxhash64(F.xxhash64("doc_id"), F.lit(7), F.lit(n)), 1
            )
            for n in range(3)
        )
    )
    leaves = defaultdict(Counter)
    for *row, sort_keys in collect_sorted_rows(docs.withColumn("order", sort_keys_col)):
        leaves[row[1], row[2]][tuple(row), tuple(sort_keys)] += 1
    sizes = {
        path: sum(max(row[3] or 0, 0) * n for (row, _), n in leaf.items())
        for path, leaf in leaves.items()
    }
    expected = []
    for path, budget in collect_budgets(spark, sizes, recipe).items():
        full_epochs, remaining = divmod(budget, sizes[path])
        expected += [
            (*row, epoch)
            for row, _ in leaves[path].elements()
            for epoch in range(full_epochs)
        ]
        for (row, _), n_rows in sorted(
            leaves[path].items(), key=lambda item: item[0][1][full_epochs % 3]
        ):
            n_tokens = max(row[3] or 0, 0) * n_rows
            if remaining <= 0 or n_tokens > 2 * remaining:
                break
            expected, remaining = (
                expected + [(*row, full_epochs)] * n_rows,
                remaining - n_tokens,
            )

    mixed = mix_to_recipe(
        docs.repartition(3).withColumns({"epoch": F.lit("x"), "leaf": F.lit(0)}),
        recipe,
        "n_tokens",
    )
    assert mixed.columns == [*docs.columns, "epoch", "leaf"] and {
        row[-1] for row in expected
    } == {0, 1, 2}
    assert Counter(collect_sorted_rows(mixed.drop("leaf"))) == Counter(expected)


def test_source_mixture_matches_target_weights_without_shuffle(spark, sample_dir):
    result = jobs.source_mixture(spark, sample_dir)
    assert "Exchange hashpartitioning" not in physical_plan(result)
    mixed = as_pandas(result)
    mixed["share"] = mixed.n_tokens / mixed.n_tokens.sum()
    assert mixed.groupby("domain").share.sum().to_dict() == pytest.approx(
        jobs.DOMAIN_WEIGHTS, abs=0.02
    )
    assert mixed[mixed.lang == "en"].share.sum() == pytest.approx(0.5, abs=0.02)
    assert not mixed.duplicated(["doc_id", "epoch"]).any()


def test_empty_input_returns_no_rows_and_invalid_recipes_raise(spark):
    assert mix_to_recipe(
        make_df(spark, [], DOCS_SCHEMA), Recipe(LEVELS), "n_tokens"
    ).isEmpty()
    with pytest.raises(ValueError):
        Level("lang", {"en": -1})
    with pytest.raises(ValueError):
        Recipe(LEVELS, max_epochs=0)
