"""Document fingerprints by winnowing, in DataFrame expressions only.

Every run of ``GRAM`` words gets a hash, and of every ``WINDOW`` neighbouring hashes the
smallest is kept, the rightmost one of equals, with its position. Two texts that share
``GRAM + WINDOW - 1`` words in a row therefore always share a kept hash. Letters of scripts
written without spaces count as words of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.llm.storage import stored

GRAM = 5
WINDOW = 12
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
WORDS = rf"[{_UNSPACED}]|[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]+"
# A kept value holds its hash above this many bits, and its position, counted down, below.
POSITION_BITS = 24
_LAST = (1 << POSITION_BITS) - 1


def word_codes(text: Column) -> Column:
    """Hashes of the words of a text; a text of signs only is one word, an empty one has none."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0))
    return F.transform(F.when((F.size(words) == 0) & (text != ""), F.array(text)).otherwise(words), lambda word: F.xxhash64(word))


def gram_codes(codes: Column) -> Column:
    """One value per run of words, smaller for smaller hashes and, for equal ones, for later places. Short texts are one run."""
    last = F.greatest(F.size(codes) - GRAM, F.lit(0))

    def gram(at: Column) -> Column:
        value = F.xxhash64(*[F.get(codes, at + k) for k in range(GRAM)])
        return value.bitwiseAND(F.lit(~_LAST)).bitwiseOR(F.lit(_LAST) - at.cast("long") % (_LAST + 1))

    return F.when(F.size(codes) > 0, F.transform(F.sequence(F.lit(0), last), gram)).otherwise(F.array().cast("array<bigint>"))


def winnow(grams: Column) -> Column:
    """The smallest value of every window, in order of position."""
    windows = F.sequence(F.lit(1), F.greatest(F.size(grams) - WINDOW + 1, F.lit(1)))
    kept = F.array_distinct(F.transform(windows, lambda at: F.array_min(F.slice(grams, at, WINDOW))))
    return F.when(F.size(grams) > 0, kept).otherwise(F.array().cast("array<bigint>"))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the kept values of column ``text`` as column ``name``."""
    return (df.withColumn(name, word_codes(F.coalesce(text, F.lit("")))).withColumn(name, gram_codes(F.col(name)))
            .withColumn(name, winnow(F.col(name))))


def spelled(kept: Column) -> Column:
    """A fingerprint as text: hash@position for each kept value."""
    return F.array_join(F.transform(kept, lambda v: F.concat(
        F.hex(F.shiftrightunsigned(v, POSITION_BITS)), F.lit("@"), (F.lit(_LAST) - v.bitwiseAND(F.lit(_LAST))).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints, wherever they lie; 1 for two empty ones."""
    a, b = (F.array_distinct(F.transform(x, lambda v: F.shiftright(v, POSITION_BITS))) for x in (a, b))
    common = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - common
    return F.when(total == 0, 1.0).otherwise(common / total)


def next_lower(keys: DataFrame, bits: int = 56) -> DataFrame:
    """For each distinct ``key`` the next lower one, or null: (key, lower).

    Works in groups of at most 65,536 neighbouring keys, then on the groups in the same way.
    """
    in_order = Window.partitionBy("upper").orderBy(F.desc("key"))
    rows = keys.withColumn("upper", F.shiftright("key", 16)).withColumn("lower", F.lead("key").over(in_order))
    if bits <= 16:  # only the sign is left above, so there are two groups at most
        top = keys.filter("key < 0").agg(F.max("key").alias("below"))
        return rows.join(F.broadcast(top)).select("key", F.coalesce("lower", F.when(F.col("key") >= 0, F.col("below"))).alias("lower"))
    groups = rows.groupBy("upper").agg(F.max("key").alias("top"))
    order = next_lower(groups.select(F.col("upper").alias("key")), bits - 16)
    below = (order.withColumnsRenamed({"key": "upper", "lower": "lower_group"})
             .join(groups.select(F.col("upper").alias("lower_group"), "top"), "lower_group"))
    return rows.join(below, "upper", "left").select("key", F.coalesce("lower", "top").alias("lower"))


def with_next(docs: DataFrame, columns: list[str], prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows, group_bits: int = 8) -> DataFrame:
    """Add ``next_<column>`` of the row with the next lower ``doc_id``; after the lowest comes the highest.

    Rows are put in order within small ranges of ids, so no window holds more than a few hundred. The
    highest row of each range is also lent to the range above it, where it comes last. ``prepare`` adds
    columns to the rows before they are shuffled, once for each. Rows without an id are left out. Of rows
    that share an id, each but the last is followed by the next of them.
    """
    rows = docs.filter("doc_id is not null")
    id_range = F.shiftright("doc_id", group_bits)
    tops = stored(rows.groupBy(id_range.alias("key")).agg(F.max("doc_id").alias("doc_id")), "id-ranges")
    highest = tops.agg(F.max("key")).first()[0]
    borrowers = next_lower(tops.select("key")).select(F.col("key").alias("_range"), F.coalesce("lower", F.lit(highest)).alias("key"))
    lent = stored(tops.join(borrowers, "key").select("doc_id", "_range"), "lent-ids")
    grouped = prepare(rows.withColumns({"_range": id_range, "_lent": F.lit(False)})
                      .unionByName(rows.join(lent, "doc_id").withColumn("_lent", F.lit(True))))
    in_order = Window.partitionBy("_range").orderBy("_lent", F.desc("doc_id"), *columns)
    return grouped.withColumns({f"next_{c}": F.lead(c).over(in_order) for c in columns}).filter("not _lent").drop("_range", "_lent")
