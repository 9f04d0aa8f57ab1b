"""Mix sources by target weight with exact word budgets, using only DataFrame functions.

Each document gets a hash key, which gives its source a deterministic pseudorandom order. A source
whose budget exceeds its size is repeated for as many full epochs as fit. The remaining budget is
filled in key order using prefix sums of word counts, truncating the last document if necessary.

Prefix sums are partitioned by key range, so a large source is spread across many tasks. Per-source
data stays in a DataFrame, so the number of sources is unbounded. Only keys and sizes are sorted.
This yields one cutoff per source, and each document is compared with it in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakewarden.functions.columns import column
from lakewarden.llm.frames import temp_column_name, with_struct_fields
from lakewarden.llm.ranges import block_count
from lakewarden.llm.words import NON_SPACE, SPACE
from lakewarden.operators.ordering import number_rows
from lakewarden.operators.sizing import lookup_join
from lakewarden.scratch import materialize


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(column(source_column).alias("source")).distinct()
    numbered = number_rows(
        sources.withColumn("last", F.isnull("source")), ["last", "source"]
    )
    weight_index = ((F.col("row_num") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source", F.lit(list(weight_cycle))[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add the word counts ``size``, ``source_size``, ``target`` and ``taken`` to each row.

    The total budget, ``share`` times the corpus size, is allocated by ``weights``, a DataFrame of
    ``source`` and ``weight``. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed by weight. Per source, ``taken`` sums to the rounded target.

    Null is treated as a regular source. Multiple weights for a source are summed, and a source
    without a positive weight is not sampled. Null or blank text has size 0, and text that exceeds
    the budget is partially sampled. Duplicate rows and rows with a null id count as separate
    documents, and hash ties are broken by id. Empty input returns an empty DataFrame. Existing
    columns with the same name as an output column are overwritten.
    """
    columns = (id_column, text_column, source_column)
    planned, plan_column = _with_mix_plan(
        docs, weights, share, max_epochs, seed, *columns
    )
    with_size = planned.withColumn("size", _word_count(text_column))
    size = F.col("size")
    outputs = F.struct(
        *(F.col(plan_column)[name].alias(name) for name in ("source_size", "target")),
        (
            F.col(plan_column)["epochs"] * size
            + F.least(size, F.col(plan_column)["part"])
        ).alias("taken"),
    )
    return with_struct_fields(with_size, outputs).drop(plan_column)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, with one row per sampled document and epoch.

    ``epoch_column`` holds the zero-based epoch; pass None to omit it. The document at a source's
    budget cutoff is truncated after the last sampled word. Documents with no words are dropped.
    """
    columns = (id_column, text_column, source_column)
    planned, plan_column = _with_mix_plan(
        docs, weights, share, max_epochs, seed, *columns
    )
    full_epochs = F.col(plan_column)["epochs"]
    word_limit = F.col(plan_column)["part"]
    temp_epoch = temp_column_name(planned, "epoch")
    text = column(text_column)
    last_epoch = F.when(word_limit == 0, full_epochs - 1).otherwise(full_epochs)
    is_sampled = (last_epoch >= 0) & text.rlike(NON_SPACE)
    epochs = F.when(is_sampled, F.sequence(F.lit(0), last_epoch.cast("int")))
    is_truncated = (F.col(temp_epoch) == full_epochs) & word_limit.isNotNull()
    output_text = F.when(
        is_truncated, _truncate_to_words(text, word_limit.cast("int"))
    ).otherwise(text)
    outputs = {text_column: output_text} | (
        {epoch_column: F.col(temp_epoch)} if epoch_column else {}
    )
    return (
        planned.withColumn(temp_epoch, F.explode(epochs))
        .withColumns(outputs)
        .drop(plan_column, temp_epoch)
    )


def _with_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float,
    seed: int,
    id_column: str,
    text_column: str,
    source_column: str,
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a per-row sampling plan struct, along with that column's name.

    The struct holds ``source_size``, ``target``, the number of full ``epochs``, and ``part``: the
    words sampled from the row in the final partial epoch, or null if the whole row is sampled.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    hash_key = F.xxhash64(
        F.lit(seed), column(id_column), F.coalesce(column(text_column), F.lit(""))
    )
    sort_key = F.struct(hash_key.alias("key"), column(id_column).alias("id")).alias(
        "place"
    )
    doc_sizes = docs.select(
        column(source_column).alias("source"),
        sort_key,
        _word_count(text_column).alias("size"),
    )
    cutoffs = materialize(_cuts(doc_sizes, weights, share, max_epochs))
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), _group(source_column), sort_key
    )
    with_cutoffs = lookup_join(keyed_docs, cutoffs, on=["group"], spread_by=["place"])
    has_duplicates = not cutoffs.filter("copies > 1").isEmpty()
    numbered = (
        _number_boundary_duplicates(with_cutoffs)
        if has_duplicates
        else with_cutoffs.withColumn("copy", F.lit(1))
    )

    remaining_budget = F.greatest(
        F.col("left") - (F.col("copy") - 1) * F.col("size"), F.lit(0)
    )
    is_truncated = (F.col("place") == F.col("cut")) & (remaining_budget < F.col("size"))
    word_limit = (
        F.when(F.col("place") > F.col("cut"), 0)
        .when(is_truncated, remaining_budget)
        .alias("part")
    )
    plan = F.struct("source_size", "target", "epochs", word_limit)
    plan_column = temp_column_name(docs, "plan")
    return numbered.select("doc.*", plan.alias(plan_column)), plan_column


def _number_boundary_duplicates(df: DataFrame) -> DataFrame:
    """Add a one-based ``copy`` index to distinguish duplicate rows at a budget cutoff."""
    is_cutoff = F.col("place").eqNullSafe(F.col("cut"))
    cutoff_rows = materialize(
        df.filter(is_cutoff).withColumn("task", F.spark_partition_id())
    )
    numbered = number_rows(cutoff_rows, ["task"], ["group"], "copy").drop("task")
    return df.filter(~is_cutoff).withColumn("copy", F.lit(1)).unionByName(numbered)


def _cuts(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's budget and ``cut``, the first sort key that overflows the last epoch.

    That key has ``copies`` rows of ``size`` words each, with ``left`` words of budget remaining.
    """
    key_range = F.shiftright(
        "place.key", 64 - block_count(doc_sizes.sparkSession).bit_length()
    )
    key_totals = materialize(
        doc_sizes.groupBy("source", "place", "size").agg(F.count("*").alias("copies"))
    ).withColumns(
        {
            "group": _group("source"),
            "range": key_range,
            "words": F.expr("size * copies"),
        }
    )
    range_totals = materialize(
        key_totals.groupBy("group", "range").agg(F.sum("words").alias("words"))
    )
    budgets = _compute_source_budgets(range_totals, weights, share, max_epochs)

    range_offset = _exclusive_cumsum(
        "words", Window.partitionBy("group").orderBy("range")
    )
    range_budgets = range_totals.join(budgets, "group").select(
        "group", "range", (F.col("rest") - range_offset).alias("left")
    )
    key_offset = _exclusive_cumsum(
        "words", Window.partitionBy("group", "range").orderBy("place")
    )
    cutoffs = (
        key_totals.join(range_budgets, ["group", "range"])
        .withColumn("left", F.col("left") - key_offset)
        .filter(F.col("left").between(0, F.col("words") - 1))
        .select("group", F.col("place").alias("cut"), "size", "copies", "left")
    )
    return budgets.drop("rest").join(cutoffs, "group", "left")


def _compute_source_budgets(
    range_totals: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size and target, split into full ``epochs`` and ``rest`` words."""
    source_sizes = range_totals.groupBy("group.source").agg(
        F.sum("words").alias("source_size")
    )
    source_weights = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        source_sizes.join(
            source_weights, F.col("source").eqNullSafe(F.col("weighted")), "left"
        ).select(
            "source",
            "source_size",
            F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
            (F.col("source_size") * float(max_epochs)).alias("limit"),
        )
    )
    target = F.least("limit", F.col("weight") * _solve_words_per_weight(sources, share))
    budget = F.floor(target + 0.5)
    epoch_size = F.greatest("source_size", F.lit(1))
    return sources.select(
        _group("source"),
        "source_size",
        target.alias("target"),
        F.call_function("div", budget, epoch_size).alias("epochs"),
        (budget % epoch_size).alias("rest"),
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Increase the words per unit of weight until the uncapped sources absorb the excess."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("limit") <= F.col("weight") * words_per_weight
        )
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (share * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _exclusive_cumsum(name: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(name).over(cumulative_window) - F.col(name)


def _group(source_column: str) -> Column:
    """Wrap the source in a struct so it can be used as a null-safe join key."""
    return F.struct(column(source_column).alias("source")).alias("group")


def _word_count(text_column: str) -> Column:
    text = F.coalesce(column(text_column), F.lit(""))
    return F.regexp_count(text, F.lit(f"{NON_SPACE}+")).cast("bigint")


def _truncate_to_words(text: Column, word_limit: Column) -> Column:
    tokens = F.split(text, f"(?<={NON_SPACE})(?={SPACE})", word_limit + 1)
    return F.array_join(F.slice(tokens, 1, word_limit), "")
