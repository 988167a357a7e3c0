"""Finding credentials in texts, and telling live-looking ones from widely copied examples.

Patterns find candidates in every text. How many owners and repositories hold the same
value, over the whole corpus, separates a documentation example that everybody copied from
a credential that belongs to one owner. Values are compared by hash only. Everything is a
DataFrame expression; texts are read once and never shuffled for the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.llm.storage import set_aside, stored

# Kind of secret, pattern, group holding the value, least length of the value. Letters of the names may be in either case.
ASSIGN = ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12)
ACCESS = ("access", r"AKIA[A-Z0-9]{14,}", 0, 18)
HEX = ("hex", r"[0-9a-f]{16,}", 0, 16)
# Long unbroken runs with letters and digits: likely keys, but only their owners can tell.
OPAQUE = ("opaque", r"[A-Za-z0-9_-]{20,}+", 0, 20)
BASE_KINDS = (ASSIGN, ACCESS, HEX)
KINDS = (*BASE_KINDS, OPAQUE)
# A value that this many owners hold is an example, not a credential.
WIDELY_COPIED = 5
MARK = "[credential removed]"


def _matches(text: Column, rank: int, kind: tuple[str, str, int, int]) -> Column:
    """Array of (start, rank, end, value_hash), in code points, of the kind's matches.

    The pieces between the matches give their places: a match starts after all earlier pieces and matches.
    """
    name, pattern, group, least = kind
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    rows = F.arrays_zip(whole.alias("whole"), value.alias("value"), gaps.alias("gap"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,value_hash:bigint>>")

    def add(state: Column, row: Column) -> Column:
        start = state["at"] + row["gap"]
        end = start + F.coalesce(F.length(row["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.xxhash64(row["value"]).alias("value_hash"))
        good = F.length(row["value"]) >= least
        if name == OPAQUE[0]:
            good &= (F.length(F.regexp_replace(row["value"], "[^0-9]", "")) >= 4) & (F.length(F.regexp_replace(row["value"], "[^A-Za-z]", "")) >= 4)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(rows, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def find_spans(text: Column) -> Column:
    """All candidate spans of a text by start, then kind. Opaque runs that touch a span of another kind are left out."""
    base = F.concat(*[_matches(text, rank, kind) for rank, kind in enumerate(BASE_KINDS)])
    opaque = _matches(text, len(BASE_KINDS), OPAQUE)
    return F.array_sort(F.concat(base, opaque))


def _without_touching(spans: Column) -> Column:
    rank = len(BASE_KINDS)
    base = F.filter(spans, lambda s: s["rank"] < rank)
    return F.filter(spans, lambda s: (s["rank"] < rank) | ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def text_key() -> Column:
    """The document's id, or a hash of its text where it has none. Rows that share a key by chance do no harm: values are live or not for all."""
    return F.coalesce(F.col("doc_id"), F.xxhash64("text"))


def scan(docs: DataFrame, owner: str = "source", repository: str = "lang") -> DataFrame:
    """One row per row of ``docs``: scan_id, doc_id, text_key, owner, repository and its candidate ``spans``. A null text has none.

    A repository is named by its owner and the ``repository`` column. The result is stored.
    """
    spans = (docs.select("doc_id", text_key().alias("text_key"), F.col(owner).cast("string").alias("owner"),
                         F.concat_ws("/", F.col(owner).cast("string"), F.col(repository).cast("string")).alias("repository"),
                         find_spans(F.coalesce("text", F.lit(""))).alias("spans"))
             .withColumn("spans", _without_touching(F.col("spans"))))
    return stored(spans.withColumn("scan_id", F.monotonically_increasing_id()), "secret-spans")


def ownership(scanned: DataFrame, widely_copied: int = WIDELY_COPIED) -> DataFrame:
    """Per candidate value hash: distinct owners and repositories over the corpus, and whether it looks live."""
    holders = (scanned.select("owner", "repository", F.explode("spans.value_hash").alias("value_hash")).distinct())
    return (holders.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
            .withColumn("live", F.col("owners") < widely_copied))


def judge(scanned: DataFrame, widely_copied: int = WIDELY_COPIED) -> DataFrame:
    """``scanned`` with the hashes of its live-looking values in ``live_hashes``, and how far its most copied value has spread.

    ``owners`` and ``repositories`` count the distinct holders of that value; they are 0 for texts without credentials.
    """
    held = scanned.select("scan_id", F.explode("spans.value_hash").alias("value_hash")).distinct()
    judged = held.join(ownership(scanned, widely_copied), "value_hash").groupBy("scan_id").agg(
        F.collect_set(F.when(F.col("live"), F.col("value_hash"))).alias("live_hashes"),
        F.max("owners").alias("owners"), F.max("repositories").alias("repositories"))
    none = F.array().cast("array<bigint>")
    return scanned.join(judged, "scan_id", "left").withColumns(
        {"live_hashes": F.coalesce("live_hashes", none), "owners": F.coalesce("owners", F.lit(0)), "repositories": F.coalesce("repositories", F.lit(0))})


def kind_name(rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(k[0]) for k in KINDS]), rank + 1)


def count_kind(spans: Column, rank: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def spelled(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind_name(s["rank"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, owner: str = "source", repository: str = "lang", widely_copied: int = WIDELY_COPIED) -> DataFrame:
    """``docs`` with every live-looking credential replaced by a mark; all rows and columns stay.

    Widely copied examples are left as they are, and so are null and empty texts.
    """
    live = (judge(scan(docs, owner, repository), widely_copied).filter(F.size("live_hashes") > 0)
            .groupBy("text_key").agg(F.array_distinct(F.flatten(F.collect_list("live_hashes"))).alias("live_hashes")))
    text = F.col("text")
    spans = F.filter(find_spans(text), lambda s: F.array_contains(F.col("live_hashes"), s["value_hash"]))

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.lit(MARK)).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], before, mark).alias("out"))

    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    rows = set_aside(docs, "live_hashes", "text_key")
    marked = rows.withColumn("text_key", text_key()).join(live.hint("merge"), "text_key", "left").withColumn("text", F.when(F.col("live_hashes").isNull(), text).otherwise(clean))
    return marked.select(*rows.columns).toDF(*docs.columns)
