"""Model input, exact class balancing and an exact seeded train/test split.

Both the undersampling and the split must pick *exactly* k rows, repeatably
for a seed and whatever the partitioning. Rows are ranked by a seeded
64-bit hash of their id: the hash picks one of ``buckets`` buckets, small
per-bucket counts give each bucket's offset, and a window per bucket ranks
its rows. The global rank is offset plus rank in bucket; there is no global
sort and no window keyed only by the class.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.functions.numeric import round_half_even
from renewcast.schemas import MODEL_INPUTS

ID = "user_subscription_id"
LABEL = "actual_Y"
TYPE_CODE = "subscription_type_code"
DEFAULT_SEED = 7
DEFAULT_BUCKETS = 1 << 16


def fit_type_coding(training: DataFrame) -> StringIndexerModel:
    """Alphabetical coding of ``subscription_type`` ('new' 0, 'renew' 1), fitted on the training set."""
    return StringIndexer(
        inputCol="subscription_type", outputCol=TYPE_CODE, stringOrderType="alphabetAsc", handleInvalid="keep"
    ).fit(training)


def model_frame(training: DataFrame, type_coding: StringIndexerModel) -> DataFrame:
    """Deduplicated model rows: the 11 inputs (type both as text and as code), label and id.

    The average rating is rounded to one decimal and the late rate is rounded
    and then scaled to a percentage. One row per distinct combination of the
    11 inputs (nulls equal) survives: the lowest id, with its own label.
    """
    rounded = training.withColumns(
        {
            "avg_rating": round_half_even("avg_rating"),
            "otif_late": round_half_even("otif_late") * 100,
        }
    )
    coded = type_coding.transform(rounded).withColumn(TYPE_CODE, F.col(TYPE_CODE).cast("int"))
    keys = [c for c in MODEL_INPUTS if c != "subscription_type"] + [TYPE_CODE]
    first = coded.groupBy(*keys).agg(F.min(F.struct(ID, LABEL, "subscription_type")).alias("_first"))
    return first.select(
        F.col(f"_first.{ID}").alias(ID),
        *[F.col(c) for c in keys],
        F.col("_first.subscription_type").alias("subscription_type"),
        F.col(f"_first.{LABEL}").alias(LABEL),
    )


def as_model_input(frame: DataFrame) -> DataFrame:
    """The published shape: the type as its integer code."""
    cols = [F.col(TYPE_CODE).alias(c) if c == "subscription_type" else F.col(c) for c in MODEL_INPUTS]
    return frame.select(ID, *cols, LABEL)


def hash_rank(df: DataFrame, seed: int, salt: str, buckets: int = DEFAULT_BUCKETS, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_rank``: 1-based rank of each row by a seeded hash of its id, within groups ``by``."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col(ID))
    df = df.withColumn("_h", h).withColumn("_bucket", F.pmod(F.col("_h"), F.lit(buckets)))
    sizes = df.groupBy(*by, "_bucket").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    in_bucket = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy("_h", ID))
    ranked = df.withColumn("_r", in_bucket).join(F.broadcast(offsets), [*by, "_bucket"], "inner")
    return ranked.withColumn("_rank", F.col("_offset") + F.col("_r")).drop("_h", "_bucket", "_r", "_offset")


def _fail_unless(cond: Column, message: str) -> Column:
    return F.when(cond, F.lit(True)).otherwise(F.raise_error(F.lit(message)).cast("boolean"))


def balanced_sample(frame: DataFrame, seed: int = DEFAULT_SEED, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keep every row of the smaller class and exactly as many rows of the larger, without replacement.

    Fails when the input holds fewer than two classes.
    """
    sizes = frame.groupBy(LABEL).agg(F.count("*").alias("n"))
    stats = sizes.agg(
        F.struct(
            F.count("*").alias("classes"),
            F.min("n").alias("c"),
            F.max("n").alias("nmax"),
            F.max_by(LABEL, "n").alias("major"),
        ).alias("s")
    ).scalar()
    ranked = hash_rank(frame, seed, "undersample", buckets, by=(LABEL,))
    s = F.col("_s")
    keep = (F.col(LABEL) != s["major"]) | (s["c"] == s["nmax"]) | (F.col("_rank") <= s["c"])
    return (
        ranked.withColumn("_s", stats)
        .where(_fail_unless(s["classes"] >= 2, "the training set holds fewer than two classes"))
        .where(keep)
        .drop("_s", "_rank")
    )


def split_train_test(
    sample: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = 0.2, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_fraction * n)`` rows are 'test', the rest 'train'; not stratified."""
    k = sample.agg(F.ceil(F.lit(test_fraction) * F.count("*"))).scalar()
    ranked = hash_rank(sample, seed, "split", buckets)
    return ranked.withColumn("split", F.when(F.col("_rank") <= k, "test").otherwise("train")).drop("_rank")
