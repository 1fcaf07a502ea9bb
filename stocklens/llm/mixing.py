"""Mix data sources according to target weights, using only DataFrame operations.

Each source first contributes as many full epochs as fit within its target. The remainder is a
weighted sample without replacement: each document gets an exponentially distributed key with its
quality as the rate, and the lowest keys are selected until the target is met (Efraimidis and
Spirakis, "Weighted Random Sampling with a Reservoir", 2006).
"""

from collections.abc import Mapping, Sequence
from math import fsum, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stocklens.llm.columns import (
    WORD_PATTERN,
    sanitize_text,
    restore_columns,
    stash_columns,
)
from stocklens.llm.steps import as_table
from stocklens.operators.joins import lookup
from stocklens.operators.ordering import with_running_totals

QUALITY_RANGE = (1e-6, 1e6)

Weights = Mapping[str | None, float] | Sequence[float]


def prose_quality(text: Column | str) -> Column:
    """Return a quality weight that halves for every 10% of the text that is digits or symbols."""
    text = sanitize_text(text)
    non_prose_chars = regexp_count(text, lit(r"[^\p{L}\p{M}\s.,']"))
    return F.pow(0.5, 10 * try_divide(non_prose_chars, length(text)))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    order = [asc_nulls_last("source")]
    numbered = with_running_totals(sources.withColumn("turn", lit(1)), order, "turn")
    weight = lit([*map(float, weights)])[(col("running_turn") - 1) % len(weights)]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit weight that meet the budget, capping each source at ``room``.

    Each iteration redistributes the budget that capped sources cannot use, and collects up to two
    rows per distinct weight. This is Newton's method: each step halves either the word shortfall or
    the uncapped weight, so it converges in few iterations.
    """
    words_per_weight = 0.0
    while True:
        is_capped = (col("room") <= col("weight") * words_per_weight).alias("is_full")
        sums = [F.sum(name).alias(name) for name in ("source_size", "room")]
        groups = (
            sources.groupBy("weight", is_capped)
            .agg(count("*").alias("n"), *sums)
            .collect()
        )
        remaining_words = budget * sum(group.source_size for group in groups)
        remaining_words -= sum(group.room for group in groups if group.is_full)
        uncapped_weight = fsum(
            group.weight * group.n for group in groups if not group.is_full
        )
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` word count to a table with one ``(source, source_size)`` row per source.

    No single task processes all sources, so this scales to one source per web domain.
    """
    capacity = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    weighted = as_table(_with_weights(sources, weights).withColumn("room", capacity))
    target = least("room", col("weight") * _solve_words_per_weight(weighted, budget))
    return weighted.select("source", "source_size", target.alias("target"))


def _window_sum(col_name: str, window: Window) -> Column:
    return coalesce(F.sum(col_name).over(window), lit(0))


def sampling_key(quality: Column, seed: int) -> Column:
    """Return an exponential variate with rate ``quality``, deterministic in ID, text and seed."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", sanitize_text("text")), 12)
    min_rate, max_rate = map(lit, QUALITY_RANGE)
    rate = least(greatest(nanvl(quality.cast("double"), min_rate), min_rate), max_rate)
    return -log((bits + 0.5) / 2.0**52) / rate


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.5,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken``.

    A total of ``budget`` times the corpus word count is allocated to sources by weight, with each
    capped at ``max_epochs`` times its own size. ``weights`` is either a mapping from source to
    weight (0 for unlisted sources) or a list assigned round-robin to the sorted sources. Null
    counts as one source and sorts last. The document at the cutoff is included if at least half of
    it fits, so a source misses its target by at most half a document. ``quality`` defaults to
    :func:`prose_quality`; null, NaN and negative values are treated as the minimum quality.

    Null and empty texts have size 0 and no copies. Rows with the same ID and text tie at the
    cutoff, so which of them are selected is nondeterministic, but their number is not. Everything
    else is deterministic across runs and partitionings. Long texts, empty tables and extra columns
    follow the package conventions.

    To avoid sorting a whole source in one task, keys are bucketed into narrow log-scale bands.
    Running totals are computed over the bands of each source and the documents of each band, both
    of which number roughly the square root of the row count.
    """
    bands_per_unit = isqrt(docs.count()) // 8 + 1
    key = sampling_key(prose_quality("text") if quality is None else quality, seed)
    word_count = regexp_count(sanitize_text("text"), lit(WORD_PATTERN)).cast("long")
    band = struct("source", floor(log("key") * bands_per_unit).alias("number"))
    keyed = stash_columns(
        docs, source=col("source").cast("string"), size=word_count, key=key
    )
    keyed = keyed.withColumn("band", band).drop("source")

    bands = as_table(keyed.groupBy("band").agg(F.sum("size").alias("size")))
    bands = bands.withColumn("source", col("band.source"))
    sources = bands.groupBy("source").agg(F.sum("size").alias("source_size"))
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    offset = _window_sum(
        "size", preceding_rows.partitionBy("source").orderBy("band.number")
    )
    bands = bands.select("band", "source", offset.alias("offset"))
    bands = lookup(
        bands, compute_source_targets(sources, weights, budget, max_epochs), "source"
    )

    full_epochs = floor(try_divide("target", "source_size"))
    start = col("offset") + _window_sum(
        "size", preceding_rows.partitionBy("band").orderBy("key", "size")
    )
    is_sampled = start + col("size") / 2 <= col("target") - full_epochs * col(
        "source_size"
    )
    plan = (
        keyed.join(bands, "band", "left")
        .withColumn(
            "copies",
            when(col("size") > 0, full_epochs + is_sampled.cast("long")).otherwise(0),
        )
        .withColumn("taken", col("copies") * col("size"))
    )
    return restore_columns(plan, "size", "source_size", "target", "copies", "taken")


def explode_copies(plan: DataFrame) -> DataFrame:
    """Explode each :func:`plan_mix` row into ``copies`` rows, numbered by ``epoch``."""
    epochs = when(col("copies") > 0, sequence(lit(1), "copies"))
    return plan.drop("epoch").select("*", explode(epochs).alias("epoch"))
