"""Order-independent approximate medians per group.

``percentile_approx`` builds a summary whose result can depend on the order rows arrive
in. This median instead refines a histogram: per group, the finite values are counted
in equal-width bins (count, min and max per bin, aggregated partially on every task);
the bin holding the median rank is found from the running counts over at most ``bins``
rows per group; when that bin holds few enough rows, or a single distinct value, its
smallest value is the answer, otherwise the next round bins the values inside it.
Counts, minima and maxima do not depend on row order, so neither does the result.

The returned value is always one of the group's values, and its rank lies within
``rank_error * n`` of the median rank. Each round reads only the rows of unresolved
groups that fall in their current bin; ties and infinities end the refinement early,
and NaN sorts above every number, as in Spark's ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from assetflow.session import materialize

_NEG_INF = float("-inf")
_POS_INF = float("inf")


def approx_median(
    df: DataFrame,
    key: str,
    value: str,
    rank_error: float = 0.01,
    bins: int = 1024,
    name: str = "median",
) -> DataFrame:
    """``(key, name)``: per group, a value of ``value`` whose rank is within ``rank_error * n``
    of the lower median rank ``(n + 1) div 2``, where ``n`` counts non-null values.

    Groups whose values are all NULL get NULL.
    """
    v = F.col(value)
    # A non-null stand-in for the key, so that a NULL group survives the joins below.
    surrogate = F.to_json(F.struct(F.col(key).alias("k")))
    vals = materialize(df.where(v.isNotNull()).select(surrogate.alias("_k"), v.alias("_v")), "median-values")
    is_nan = F.isnan("_v")
    finite = ~is_nan & (F.col("_v") != _NEG_INF) & (F.col("_v") != _POS_INF)
    stats = vals.groupBy("_k").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_v") == _NEG_INF, 1)).alias("_neg"),
        F.count(F.when(finite, 1)).alias("_fin"),
        F.count(F.when(~is_nan & (F.col("_v") == _POS_INF), 1)).alias("_pos"),
        F.min(F.when(finite, F.col("_v"))).alias("_lo"),
        F.max(F.when(finite, F.col("_v"))).alias("_hi"),
    )
    target = ((F.col("_n") + 1) / 2).cast("long")
    stats = stats.select(
        "*", target.alias("_r"), F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(rank_error))).cast("long").alias("_tol")
    )
    # The median rank falls on -inf, a finite value, +inf or NaN.
    special = stats.select(
        "_k",
        F.when(F.col("_r") <= F.col("_neg"), F.lit(_NEG_INF))
        .when(F.col("_r") <= F.col("_neg") + F.col("_fin"), F.lit(None).cast("double"))
        .when(F.col("_r") <= F.col("_neg") + F.col("_fin") + F.col("_pos"), F.lit(_POS_INF))
        .otherwise(F.lit(float("nan")))
        .alias("_ans"),
        ((F.col("_r") > F.col("_neg")) & (F.col("_r") <= F.col("_neg") + F.col("_fin"))).alias("_open"),
    )
    answers = [special.where(~F.col("_open")).select("_k", "_ans")]
    state = materialize(
        stats.join(special.where("_open").select("_k"), "_k").select(
            "_k", (F.col("_r") - F.col("_neg")).alias("_r"), "_tol", "_lo", "_hi"
        ),
        "median-state",
    )
    while not state.isEmpty():
        single = state.where(F.col("_lo") == F.col("_hi"))
        answers.append(single.select("_k", F.col("_lo").alias("_ans")))
        open_ = state.where(F.col("_lo") < F.col("_hi"))
        if open_.isEmpty():
            break
        # Halve before subtracting so the width cannot overflow.
        width = F.col("_hi") / 2 - F.col("_lo") / 2
        pos = (F.col("_v") / 2 - F.col("_lo") / 2) / width * F.lit(bins)
        binned = vals.join(open_.select("_k", "_lo", "_hi"), "_k").where(
            (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
        ).select("_k", F.least(F.floor(pos).cast("int"), F.lit(bins - 1)).alias("_b"), "_v")
        per_bin = binned.groupBy("_k", "_b").agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
        )
        # At most ``bins`` rows per group: a window per group is small.
        running = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        located = per_bin.select(
            "*", F.coalesce(F.sum("_c").over(running), F.lit(0)).alias("_before")
        ).join(open_.select("_k", "_r", "_tol"), "_k").where(
            (F.col("_before") < F.col("_r")) & (F.col("_r") <= F.col("_before") + F.col("_c"))
        )
        located = materialize(located, "median-bins")
        settled = (F.col("_c") <= F.col("_tol")) | (F.col("_bmin") == F.col("_bmax"))
        answers.append(located.where(settled).select("_k", F.col("_bmin").alias("_ans")))
        state = materialize(
            located.where(~settled).select(
                "_k", (F.col("_r") - F.col("_before")).alias("_r"), "_tol",
                F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
            ),
            "median-state",
        )
    found = answers[0]
    for part in answers[1:]:
        found = found.unionByName(part)
    groups = df.select(surrogate.alias("_k"), F.col(key)).distinct()
    return groups.join(found, "_k", "left").select(key, F.col("_ans").alias(name))
