"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame operations.

The mix is measured in fixed-size blocks of words. Blocks are allocated to sources, then to each source's shards, so
that all quotas are integers and sum to the total. Each shard sorts its documents in a seeded order and samples its
quota of consecutive blocks from a seeded offset, wrapping around as needed. Every word is thus equally likely to be
sampled, none is repeated before all are used, and a shard splits at most two documents.

Neither the sources nor a single source's documents are ever collected in one place.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.text import ColumnOrName
from chairside.llm.frames import checkpoint_to_scratch, unpack_documents
from chairside.operators.joins import lookup_join
from chairside.operators.numbering import with_running_totals, with_surrogate_keys

_RESULT_COLUMNS = ("size", "source_size", "target", "taken", "spans", "copies")


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting a budget of `share` times the total word count across sources by `weights`.

    Each source is capped at `max_repeats` times its size, and any shortfall is redistributed to the others by weight.
    `weights` is either a mapping by source name, where unlisted sources get nothing, or a sequence assigned cyclically
    to the sources in code point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 2
    seed: int = 0
    block_words: int = 32
    shard_words: int = 250_000

    def __post_init__(self) -> None:
        if min(self.share, self.max_repeats, self.block_words, self.shard_words) <= 0:
            raise ValueError(
                "The share, the repeats and the block and shard sizes must be positive"
            )
        if not self.weights or not all(
            0 <= weight < math.inf for weight in self.listed_weights()
        ):
            raise ValueError("Weights must be given, and be finite and not negative")

    def listed_weights(self) -> list[float]:
        """Return the weights as a list of floats, without source names."""
        return list(
            map(
                float,
                (
                    self.weights.values()
                    if isinstance(self.weights, Mapping)
                    else self.weights
                ),
            )
        )


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace; 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def plan_mix(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Plan how much to sample from each document, given its `doc_id`, `source` and `size` in words or tokens.

    Adds the document's `source_size`, its source's `target`, the words `taken` (including repeats), their `spans`
    (zero-based `begin` and `end`), and `copies`, how often to use the document if it cannot be split. Input columns
    with these names are replaced. A source's sampled word count is within about one block per shard of its target.

    A null source is treated like any other. A null size counts as 0, so that document is not sampled. Duplicate rows
    and ids count separately. Results are deterministic regardless of partitioning. Empty input returns an empty result.
    """
    return unpack_documents(
        _build_mix_plan(
            _with_sampling_keys(
                checkpoint_to_scratch(sizes), F.col("size"), "size", config.seed
            ),
            config,
        ),
        _RESULT_COLUMNS,
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix from `plan_mix` as whole documents, each repeated `copies` times. The schema is unchanged."""
    plan = _build_mix_plan(
        _with_sampling_keys(documents, word_count("text"), "text", config.seed), config
    )
    return unpack_documents(
        plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def allocate_sainte_lague(
    parties: DataFrame,
    group_col: str,
    party_col: str,
    votes_col: str,
    total_seats_col: str,
) -> DataFrame:
    """Add `seats` by allocating each group's total seats to the highest quotients `votes / (1, 3, 5, ...)`.

    Ties go to the smaller `party_col` value. Rounding each exact share misses the total by at most half a seat per
    party, so all but about one seat per party are guaranteed, and only the quotients for the rest are ranked.
    """
    totals = parties.groupBy(group_col).agg(
        _exact_sum(votes_col).cast("double").alias("_votes"), F.count("*").alias("_n")
    )

    def rounded_share(seats: Column) -> Column:
        exact_share = F.try_divide(F.col(votes_col), F.col("_votes")) * F.greatest(
            seats, F.lit(0)
        )
        return F.coalesce(F.floor(exact_share + 0.5), F.lit(0))

    slack = F.col("_n") / 2 + 1
    bounds = {
        "_certain": rounded_share(F.col(total_seats_col) - slack),
        "_possible": rounded_share(F.col(total_seats_col) + slack),
    }
    bounded = checkpoint_to_scratch(
        lookup_join(parties, totals, [group_col]).withColumns(bounds)
    )

    candidates = bounded.filter(F.col("_possible") > F.col("_certain"))
    candidates = candidates.withColumn(
        "_held", F.explode(F.sequence("_certain", F.col("_possible") - 1))
    )
    quotients = candidates.select(
        group_col,
        party_col,
        (-F.col(votes_col) / (2 * F.col("_held") + 1)).alias("_order"),
    )
    quotients = with_surrogate_keys(
        quotients, "_rank", [group_col, "_order", party_col]
    )
    remaining_seats = bounded.groupBy(group_col).agg(
        (F.max(total_seats_col) - F.sum("_certain")).alias("_unfilled")
    )
    cutoffs = checkpoint_to_scratch(
        quotients.groupBy(group_col)
        .agg(F.min("_rank").alias("_best"))
        .join(remaining_seats, group_col)
    )
    top_quotients = quotients.join(cutoffs, group_col).filter(
        F.col("_rank") < F.col("_best") + F.col("_unfilled")
    )
    extra_seats = top_quotients.groupBy(group_col, party_col).agg(
        F.count("*").alias("_won")
    )
    seats = F.col("_certain") + F.coalesce("_won", F.lit(0))
    return checkpoint_to_scratch(
        bounded.join(extra_seats, [group_col, party_col], "left").select(
            *parties.columns, seats.alias("seats")
        )
    )


def _with_sampling_keys(
    documents: DataFrame, size: Column, content_col: str, seed: int
) -> DataFrame:
    """Pack each document and add `lot`, a seeded hash that determines its shard and its order within the shard."""
    return documents.select(
        F.struct("*").alias("row"),
        _source_key(F.col("source")).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", content_col).alias("lot"),
    )


def _build_mix_plan(rows: DataFrame, config: MixConfig) -> DataFrame:
    sizes = checkpoint_to_scratch(rows.drop("row"))
    sources = _with_targets(sizes, config)
    totals = {
        "mix": F.lit(0),
        "blocks": F.round(
            sources.agg(_exact_sum("target")).scalar() / config.block_words
        ).cast("long"),
        "shards": F.ceil(
            (F.col("source_size") + F.col("documents")) / config.shard_words
        ),
    }
    sources = allocate_sainte_lague(
        sources.withColumns(totals), "mix", "source", "target", "blocks"
    )

    def with_shard(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, sources.select("source", "shards"), ["source"]
        ).withColumn("shard", F.pmod("lot", "shards"))

    shards = (
        with_shard(sizes)
        .groupBy("source", "shard")
        .agg(F.sum("size").alias("shard_size"))
    )
    quotas = sources.select(
        "source", "source_size", "target", F.col("seats").alias("source_blocks")
    )
    shards = allocate_sainte_lague(
        checkpoint_to_scratch(shards.join(quotas, "source")),
        "source",
        "shard",
        "shard_size",
        "source_blocks",
    )
    return _select_blocks(with_shard(rows).join(shards, ["source", "shard"]), config)


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts like the source, with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _exact_sum(name: str) -> Column:
    """Sum a column as decimals so that, unlike with doubles, the result does not depend on row order."""
    return F.sum(F.col(name).cast("decimal(28,9)"))


def _with_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source, with a `target` of its weight times a common scale factor, limited to its cap.

    Sources reach their caps in order of cap / weight. Assuming that the first k are capped and the others split the
    remainder never overestimates the scale factor and is exact for the correct k, so take the maximum over all k.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = with_surrogate_keys(sources, "place", ["source"]).withColumn(
        "weight", _weight(config)
    )
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * config.max_repeats).otherwise(0)
    running_totals = with_running_totals(
        sources, [F.try_divide(cap, weight), F.col("place")], caps=cap, weights=weight
    )

    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    remaining_weight = (F.lit(total_weight) - F.col("weights") + weight).cast("double")
    scale = running_totals.agg(
        F.max(
            F.try_divide(
                config.share * (total_words or 0) - F.col("caps") + cap,
                remaining_weight,
            )
        )
    ).first()[0]
    return sources.withColumn(
        "target", F.least(cap.cast("double"), weight.cast("double") * (scale or 0.0))
    )


def _weight(config: MixConfig) -> Column:
    weight_array = F.lit(config.listed_weights())
    if isinstance(config.weights, Mapping):
        weight_map = F.map_from_arrays(
            F.array(*[_source_key(F.lit(name)) for name in config.weights]),
            weight_array,
        )
        weight = F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0))
    else:
        weight = weight_array[((F.col("place") - 1) % len(config.weights)).cast("int")]
    return weight.cast("decimal(18,6)")


def _select_blocks(rows: DataFrame, config: MixConfig) -> DataFrame:
    size = F.col("size")
    shard_size = F.col("shard_size")
    cumulative_window = (
        Window.partitionBy("source", "shard")
        .orderBy("lot", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    num_blocks = F.greatest(F.ceil(shard_size / config.block_words), F.lit(1))
    first_block = F.pmod(F.xxhash64(F.lit(config.seed), "source", "shard"), num_blocks)
    plan = rows.withColumns(
        {
            "start": first_block * config.block_words
            - (F.sum(size).over(cumulative_window) - size),
            "quota": F.least(
                F.col("seats") * config.block_words, shard_size * config.max_repeats
            ),
        }
    )

    def span_for_epoch(epoch: Column) -> Column:
        start = F.col("start") - epoch * shard_size
        return F.struct(
            F.greatest(start, F.lit(0)).alias("begin"),
            F.least(start + F.col("quota"), size).alias("end"),
        )

    spans = F.transform(F.sequence(F.lit(0), F.lit(config.max_repeats)), span_for_epoch)
    sampled_words = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["begin"],
    )
    copies = F.size(
        F.filter(
            "spans", lambda span: (span["begin"] <= size / 2) & (size / 2 < span["end"])
        )
    )
    plan = plan.withColumn(
        "spans", F.filter(spans, lambda span: span["begin"] < span["end"])
    )
    return plan.withColumns({"taken": sampled_words, "copies": copies})
