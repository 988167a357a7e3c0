"""Results do not depend on how the input tables are partitioned or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from renewcast.plans import scoring, training
from renewcast.sources.tables import SourceTables


def _reshuffled(t: SourceTables, parts: int) -> SourceTables:
    return SourceTables(**{k: v.repartition(parts).orderBy(F.rand(seed=parts)) for k, v in t.as_dict().items()})


def _rounded(df):
    # Batch means are floating-point sums whose order follows the partitioning; compare at 1e-9.
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def _same(a, b) -> bool:
    a, b = _rounded(a), _rounded(b)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_training_and_scoring_sets_survive_repartitioning(spark, data_root):
    t = SourceTables.load(spark, f"{data_root}/odd")
    other = _reshuffled(t, 13)
    assert _same(training.training_set(t), training.training_set(other))
    assert _same(scoring.scoring_set(t), scoring.scoring_set(other))
