"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from quotemill.llm.corpus import (
    WORD_PATTERN,
    content_digest,
    text_or_empty,
    explode_groups,
)
from quotemill.operators.joins import join_lookup
from quotemill.operators.numbering import with_row_numbers
from quotemill.workspace import materialize, materialize_measured

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_FAN_IN = 64
# Distributes the `total` copies as evenly as possible across duplicate rows.
_COPIES_EXPR = "total DIV n_rows + int(repeat < total % n_rows)"


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Weight sources by name, using `default` for unlisted and null sources."""
    weight_map = create_map(*map(lit, chain(*weights.items()))).cast(
        "map<string, double>"
    )
    weight = coalesce(try_element_at(weight_map, "source"), lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.withColumn("all", lit(0)).orderBy(asc_nulls_last("source"))
        weight = lit([float(value) for value in weights])[
            expr(f"int(rank % {len(weights)})")
        ]
        numbered = with_row_numbers(ordered, {"rank": "all"})
        return numbered.withColumn("weight", weight).drop("all", "rank")

    return assign_weights


def build_mixing_plan(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the `copies` of each document needed to meet each source's target word count.

    `budget` times the corpus word count is allocated to sources by weight. Each `target` is capped
    at `max_epochs` times `source_size`, and the excess is redistributed to the other sources. A
    document's expected copy count is target / source_size. Fractional counts are rounded in pairs
    by randomly shifting words until one count is an integer, which preserves each document's
    expected copies and the source's word total. Remainders are merged up a tree of small groups,
    and the one left at the root is rounded to the nearest integer. A source therefore misses its
    target by at most half a document. Results are deterministic regardless of input partitioning.

    Returns `doc_id`, `source`, `digest` (text hash), `size` (word count), `source_size`, `target`
    and `copies` for every row. Rows with the same id, source and text are grouped before rounding,
    so the bound holds for any number of duplicates. Null sources and ids are treated as regular
    values. Null and blank texts have size 0 and their copy counts are rounded down. Other columns
    are ignored, and empty input produces empty output.
    """
    rows = explode_groups(_allocate_copies(docs, weighting, budget, max_epochs, seed))
    return rows.withColumn("copies", expr(_COPIES_EXPR)).drop(
        "n_rows", "total", "repeat"
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of `docs` according to `build_mixing_plan`, preserving all columns.

    If copies do not divide evenly among rows with the same id, source and text, the first rows
    each get one extra copy.
    """
    units = _allocate_copies(docs, weighting, budget, max_epochs, seed).filter(
        "total > 0"
    )
    plan = units.selectExpr("struct(doc_id, source, digest) AS key", "n_rows", "total")
    join_key = struct("doc_id", "source", content_digest().alias("digest"))
    rows = docs.select(join_key.alias("key"), struct("*").alias("row"))

    is_divisible = expr("total % n_rows = 0")
    selected = join_lookup(rows, plan.filter(is_divisible), ["key"]).withColumn(
        "repeat", lit(0)
    )
    if not plan.filter(~is_divisible).isEmpty():
        duplicates = join_lookup(
            rows, plan.filter(~is_divisible), ["key"]
        ).sortWithinPartitions("key")
        selected = selected.unionByName(with_row_numbers(duplicates, {"repeat": "key"}))
    return selected.selectExpr(
        "row", f"explode(array_repeat(0, int({_COPIES_EXPR})))"
    ).select("row.*")


def _allocate_copies(
    docs: DataFrame, weighting: Weighting, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Allocate `total` copies to each group of `n_rows` rows with the same id, source and text."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", content_digest().alias("digest"), size.alias("size")
    )
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(expr("count(*) n_rows")), "sizes"
    )
    sources = units.groupBy("source").agg(
        expr("sum(size * n_rows) AS source_size"), expr("count(*) AS n_units")
    )
    sources, max_units = materialize_measured(
        weighting(sources), "sources", F.max("n_units")
    )
    targets = _with_targets(sources, budget, max_epochs)

    # Wrap the join key in a struct to make the join null-safe for the null source.
    join_key = struct("source")
    lookup = targets.withColumn("key", join_key).drop("source")
    units_with_targets = join_lookup(units.withColumn("key", join_key), lookup, ["key"])
    return _round_hierarchically(units_with_targets, max_units or 0, seed)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no new source is capped."""
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        total, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight).cast("decimal(38, 15)")),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = max(scale, (budget * total - capped_words) / float(uncapped_weight))
        prev_n_capped = n_capped


def _round_hierarchically(units: DataFrame, max_units: int, seed: int) -> DataFrame:
    """Round copy counts to integers with a tree reduction per source.

    Units are hashed into leaves of about `_FAN_IN` each, and each level merges `_FAN_IN` nodes.
    """
    expected_copies = "coalesce(try_divide(target, source_size), 0) * n_rows"
    hash_expr = f"xxhash64({seed}L, doc_id, source, digest)"
    pending = units.selectExpr(
        f"pmod({hash_expr}, ceil(n_units / {_FAN_IN})) AS node",
        "double(size) AS mass",
        f"{hash_expr} AS draw",
        f"IF(size > 0, {expected_copies} - floor({expected_copies}), 0) AS chance",
        f"""struct(doc_id, source, digest, n_rows, size, source_size, target,
            floor({expected_copies}) AS whole) AS unit""",
    )
    resolved, level = [], 0
    while level == 0 or _FAN_IN**level < max_units:
        level_result = materialize(_round_within_nodes(pending, level), "rounding")
        resolved.append(level_result.filter("chance IN (0, 1)"))
        fractional = level_result.filter("chance NOT IN (0, 1)")
        pending = fractional.withColumn("node", expr(f"node DIV {_FAN_IN}"))
        level = level + 1
    rounded = reduce(DataFrame.unionByName, [*resolved, pending])
    total_expr = "unit.whole + bigint(round(chance)) AS total"
    return rounded.selectExpr("unit.*", total_expr).drop("whole")


def _round_within_nodes(units: DataFrame, level: int) -> DataFrame:
    """Round each node's units pairwise, largest first, until at most one is fractional."""
    entry = struct("mass", "draw", "chance", "unit")
    nodes = units.groupBy("unit.source", "node").agg(
        sort_array(collect_list(entry), asc=False).alias("entries")
    )
    candidates = transform(
        "entries",
        lambda item, index: struct(
            index.alias("place"),
            item.mass.alias("mass"),
            item.chance.alias("chance"),
            (pmod(xxhash64(item.draw, lit(level)), lit(2**53)) / 2**53).alias("coin"),
        ),
    )
    sentinel = expr("named_struct('place', -1, 'mass', 0D, 'chance', 0D, 'coin', 0D)")
    initial_state = struct(sentinel.alias("holder"), array(sentinel).alias("done"))
    results = aggregate(
        candidates,
        initial_state,
        _pivotal_sampling_step,
        lambda acc: array_append(acc.done, acc.holder),
    )
    ordered = sort_array(F.filter(results, lambda result: result.place >= 0))
    updated = zip_with(
        "entries", ordered, lambda old, new: old.withField("chance", new.chance)
    )
    return nodes.select("node", inline(updated))


def _pivotal_sampling_step(state: Column, player: Column) -> Column:
    """Redistribute expected words between the pivot (`state.holder`) and the next unit (`player`).

    The pivot gets its maximum or minimum feasible allocation, with probabilities that preserve its
    expected value. One unit ends at probability 0 or 1 and is resolved; the other is the new pivot.
    """
    pivot = state.holder
    total = pivot.mass * pivot.chance + player.mass * player.chance
    max_words = least(pivot.mass, total)
    min_words = greatest(lit(0.0), total - player.mass)
    pivot_gets_max = (
        player.coin * (max_words - min_words) < pivot.mass * pivot.chance - min_words
    )

    def build_state(resolved: Column, pending: Column) -> Column:
        return struct(
            pending.alias("holder"), concat(state.done, array(resolved)).alias("done")
        )

    def with_words(unit: Column, words: Column) -> Column:
        return unit.withField("chance", least(lit(1.0), words / unit.mass))

    def transfer_words(recipient: Column, donor: Column) -> Column:
        rounded_up = build_state(
            with_words(recipient, recipient.mass),
            with_words(donor, total - recipient.mass),
        )
        rounded_down = build_state(
            with_words(donor, lit(0.0)), with_words(recipient, total)
        )
        return when(total >= recipient.mass, rounded_up).otherwise(rounded_down)

    return (
        when(player.chance.isin(0.0, 1.0), build_state(player, pivot))
        .when(pivot.chance.isin(0.0, 1.0), build_state(pivot, player))
        .when(pivot_gets_max, transfer_words(pivot, player))
        .otherwise(transfer_words(player, pivot))
    )
