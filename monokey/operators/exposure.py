"""What the order of ciphertexts gives away to someone who holds an older plaintext copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monokey.operators.running import carried, in_blocks, running_sums


def rank_guesses(values: DataFrame, store) -> DataFrame:
    """The guess for every distinct target value, from its rank alone.

    ``values`` has ``dataset, value`` and ``known``: whether the row is in the older copy
    or is a target.  The target rows' middle rank r among n is scaled to the m known rows,
    and the guess is the known value of that rank, the next whole one.  Returns ``dataset,
    value, known_rows, target_rows, rows`` (target rows of this value) and ``guess``;
    datasets without known or target rows are left out.

    Ranks come from running counts of distinct values, and a guess is the known value
    carried to its rank, so no task holds a whole dataset.
    """
    counts = values.groupBy("dataset", "value").agg(F.count_if("known").alias("known"), F.count_if(~F.col("known")).alias("rows"))
    blocks = in_blocks(counts, "dataset", ["value"], store, "counts")
    ranked = running_sums(blocks, "dataset", ["value"], {"upto_known": "known", "upto": "rows"})
    totals = counts.groupBy("dataset").agg(F.sum("known").alias("known_rows"), F.sum("rows").alias("target_rows"))
    ranked = store.save("ranked", ranked.join(totals.filter("known_rows > 0 AND target_rows > 0"), "dataset"))
    # Ranks run downwards, so that a rank's next known value is one met before it.
    middle = "CAST(upto - rows + ceil(rows / 2) AS DECIMAL(19, 0))"
    wanted = F.expr(f"-CAST(({middle} * known_rows + target_rows - 1) DIV target_rows AS BIGINT)")
    known = ranked.filter("known > 0").select("dataset", (-F.col("upto_known")).alias("place"), F.lit(0).alias("side"), "value", F.col("value").alias("_known"))
    targets = ranked.filter("rows > 0").select("dataset", wanted.alias("place"), F.lit(1).alias("side"), "value", "known_rows", "target_rows", "rows")
    order = ["place", "side", "value"]
    lines = in_blocks(known.unionByName(targets, allowMissingColumns=True), "dataset", order, store, "ranks")
    return carried(lines, "dataset", order, "_known", "guess").filter("side = 1").drop("place", "side", "_known")
