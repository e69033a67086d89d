"""Random sampling as column expressions. All randomness is hash-based, so task retries are deterministic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.corpus import array_sum, let

_SWAP_OR_NOT_ROUNDS = 32

# Outcomes further from the mean than this many standard deviations, plus the margin, have negligible probability
# at double precision.
_DEVIATIONS, _MARGIN = 9, 12


def hash_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def permute_index(index: Column, count: Column, seed: Column) -> Column:
    """Map `index` through a pseudorandom permutation of [0, `count`) determined by `seed`.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table and works for any
    count.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_number), count) - current, count)
        return F.when(
            F.xxhash64(seed, round_number, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_OR_NOT_ROUNDS)),
        index.cast("bigint"),
        swap_or_not,
    )


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement from a population of size `total`.

    `successes` is the number of successes in the population. All counts are bigints.

    Uses weighted reservoir sampling over the outcomes in order. Each outcome's weight is derived from the previous
    one, and it replaces the current choice with probability weight / cumulative weight.
    """
    p = successes / F.greatest(total, F.lit(1))
    half_width = _DEVIATIONS * F.sqrt(
        draws * p * (1 - p) * (total - draws) / F.greatest(total - 1, F.lit(1))
    )
    lower_bound = F.greatest(
        F.floor(draws * p - half_width) - _MARGIN, draws + successes - total, F.lit(0)
    )
    upper_bound = F.least(F.ceil(draws * p + half_width) + _MARGIN, draws, successes)

    def make_state(weight: Column, cum_weight: Column, choice: Column) -> Column:
        return F.struct(
            weight.alias("weight"), cum_weight.alias("so_far"), choice.alias("choice")
        )

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        cum_weight = acc["so_far"] + acc["weight"]
        choice = F.when(
            hash_uniform(seed, outcome) * cum_weight < acc["weight"], outcome
        ).otherwise(acc["choice"])
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        return make_state(acc["weight"] * pmf_ratio, cum_weight, choice)

    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        make_state(F.lit(1.0), F.lit(0.0), draws),
        update_reservoir,
    )["choice"]


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample the count per category in `draws` draws without replacement, given the category sizes in `counts`."""

    def make_state(total: Column, remaining_draws: Column, samples: Column) -> Column:
        return F.struct(
            total.alias("total"), remaining_draws.alias("due"), samples.alias("taken")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        sample = sample_hypergeometric(
            acc["total"], count, acc["due"], F.xxhash64(seed, F.size(acc["taken"]))
        )
        return let(
            sample,
            lambda n: make_state(
                acc["total"] - count, acc["due"] - n, F.array_append(acc["taken"], n)
            ),
        )

    return F.aggregate(
        counts,
        make_state(array_sum(counts), draws, F.array().cast("array<bigint>")),
        sample_category,
    )["taken"]
