"""Exact search for the largest inner products, pruned by vector length and by coordinates.

Candidates are grouped by length. A first look at the longest vectors gives each query a
score that its results must reach. Divided by the query's length and the largest length in a
group, that score is a cosine which a candidate of the group must reach. Above 1, the whole
group is skipped. If it is high, the query's largest coordinates bound the candidate's same
coordinates, and few candidates pass; if it is low, only too short candidates are skipped.
What passes is multiplied out exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The longest vectors looked at first, the candidates in a group, the queries in a block.
FIRST_LOOK = 1024
GROUP_ROWS = 4096
BLOCK_ROWS = 1024
# From this cosine on, coordinates are compared before products are formed.
COORDINATE_COSINE = 0.5
FOCUS = 4
# Room for rounding in the bounds; products themselves are exact.
SLACK = 1e-9


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for n, v in enumerate(vectors):
        out[n, :len(v)] = v
    return out


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products, while they fit 64 bits."""
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if bound < 2 ** 53:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def coordinate_range(direction: float, cosine: float) -> tuple[float, float]:
    """Least and largest coordinate of any unit vector that reaches ``cosine`` with one whose coordinate is ``direction``.

    Where the axis itself reaches the cosine, so does a vector along it, and the range goes up to 1 or down to -1.
    """
    middle = direction * cosine
    spread = np.sqrt(max(0.0, (1 - direction ** 2) * (1 - min(cosine, 1.0) ** 2)))
    return -1.0 if -direction >= cosine else middle - spread, 1.0 if direction >= cosine else middle + spread


def search_group(queries: pd.DataFrame, group: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` candidates of one length group for each query of one block."""
    none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    if queries.empty or group.empty:
        return none
    group = group.sort_values(["length", "vec_id"], ascending=[False, True])
    ids, lengths = group["vec_id"].to_numpy(), group["length"].to_numpy()
    width = max(group["vector"].map(len).max(), queries["vector"].map(len).max())
    candidates = _matrix(group["vector"], width)
    unit = candidates / np.maximum(lengths, 1e-300)[:, None]
    asked = _matrix(queries["vector"], width)
    out = []
    for row, (query, needed, length) in enumerate(zip(queries["vec_id"], queries["needed"], queries["length"])):
        reach = length * lengths[0]
        if needed > reach * (1 + SLACK) + SLACK:
            continue
        cosine = needed / reach if reach > 0 else -1.0
        if cosine >= COORDINATE_COSINE:
            direction = asked[row] / length
            passed = np.ones(len(ids), bool)
            for at in np.argsort(-np.abs(direction))[:FOCUS]:
                low, high = coordinate_range(direction[at], cosine)
                passed &= (unit[:, at] >= low - 1e-6) & (unit[:, at] <= high + 1e-6)
            chosen = np.flatnonzero(passed)
        else:
            long_enough = len(ids) if needed <= 0 else int(np.searchsorted(-lengths, -needed / length * (1 - SLACK), "right"))
            chosen = np.arange(long_enough)
        chosen = chosen[ids[chosen] != query]
        scores = products(asked[row:row + 1], candidates[chosen])[0]
        if len(scores) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            chosen, scores = chosen[scores >= least], scores[scores >= least]
        best = np.lexsort((ids[chosen], -scores))[:k]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[chosen][best], "score": scores[best]}))
    return pd.concat(out).astype("int64") if out else none


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors with the largest integer inner product: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. A vector is never its own
    result, and ties go to the smaller id. Rows with a null id or vector, or with a null or
    non-finite component, take no part; shorter vectors count as filled up with zeros.
    """
    def usable(df: DataFrame) -> DataFrame:
        ok = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = df.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).filter("vec_id is not null and vector is not null").filter(ok)
        return rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))

    vectors, queries = usable(vectors), usable(queries)
    head = vectors.orderBy(F.desc("length"), "vec_id").limit(FIRST_LOOK).toPandas()

    def first_look(batches):
        for batch in batches:
            if len(batch) and len(head):
                width = max(head["vector"].map(len).max(), batch["vector"].map(len).max())
                scores = products(_matrix(batch["vector"], width), _matrix(head["vector"], width)).astype(float)
                scores[batch["vec_id"].to_numpy()[:, None] == head["vec_id"].to_numpy()[None, :]] = -np.inf
                needed = np.sort(scores, axis=1)[:, -k] if len(head) >= k else np.full(len(batch), -np.inf)
                yield batch.assign(needed=needed)

    # Lengths in steps of a twelfth of their binary logarithm: a bounded number of classes, numbered with the groups they need.
    step = F.coalesce(F.floor(F.log2(F.when(F.col("length") > 0, F.col("length"))) * 12), F.lit(-100_000))
    classes = vectors.groupBy(step.alias("length_class")).count().orderBy(F.desc("length_class")).toPandas()
    classes["groups"] = -(-classes["count"] // GROUP_ROWS)
    classes["first_group"] = classes["groups"].cumsum() - classes["groups"]
    n_groups, n_blocks = int(classes["groups"].sum()), max(1, -(-queries.count() // BLOCK_ROWS))
    spark = vectors.sparkSession
    numbered = F.broadcast(spark.createDataFrame(
        [tuple(map(int, r)) for r in classes[["length_class", "groups", "first_group"]].itertuples(index=False)],
        "length_class long, groups long, first_group long"))
    grouped = (vectors.withColumn("length_class", step).join(numbered, "length_class")
               .withColumn("group", F.col("first_group") + F.pmod(F.xxhash64("vec_id"), "groups"))
               .select("vec_id", "vector", "length", "group", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")))
    asked = (queries.mapInPandas(first_look, "vec_id long, vector array<double>, length double, needed double")
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(n_groups - 1, 0))).cast("array<bigint>"))))
    found = (asked.groupBy("group", "block").cogroup(grouped.groupBy("group", "block"))
             .applyInPandas(lambda q, c: search_group(q, c, k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
