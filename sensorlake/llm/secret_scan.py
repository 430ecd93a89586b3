"""Scan for secrets, with weak candidates reported only beside their complement.

Assignments to secret-like names, access key identifiers and long hex runs are
reported wherever they stand. Two further kinds of text are too common to
report alone: opaque tokens (20 or more letters and digits mixed) and
endpoints (URLs and IPv4 addresses). An interval join over the parts of each
document links them: a token counts when an access identifier or an endpoint
stands within ``SCOPE`` code points of it, an endpoint when an access
identifier or a secret does. The distance is that from the end of the earlier
part to the start of the later one.

All work is done by DataFrame functions. Offsets count code points, ends are
exclusive. Defined cases: a null text is empty and has no spans; repeated rows
are scanned each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.scratch import stage

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
ENDPOINT = r"""https?://[^\s"'<>]{3,}|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?(?![0-9])"""
KINDS = ("assign", "access", "hex", "token", "endpoint")
SCOPE = 200
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """(start, kind, end) of every match: the lengths of the pieces between matches and of the matches add up to offsets.

    ``keep`` maps the text to an array that says which matches count.
    """
    rank = F.lit(KINDS.index(kind))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match")), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("match")))
    none = F.array().cast(SPANS)
    summed = F.aggregate(
        F.filter(lengths, lambda x: x["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["match"]).alias("at"),
            F.array_append(
                acc["spans"],
                F.struct((acc["at"] + x["gap"]).alias("start"), rank.alias("kind"), (acc["at"] + x["gap"] + x["match"]).alias("end")),
            ).cast(SPANS).alias("spans"),
        ),
    )["spans"]
    if keep is not None:
        summed = F.transform(F.filter(F.arrays_zip(summed.alias("s"), keep(text).alias("k")), lambda x: x["k"]), lambda x: x["s"])
    return F.when(F.rlike(text, F.lit(pattern)), summed).otherwise(none)


def _long_value(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= 8)


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then kind, with commas between."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def linked_candidates(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak rows of ``parts`` (row, start, kind, end) that have a complementary part within ``scope``.

    Parts meet by document and stretch of ``scope`` code points, so a document
    with very many parts is spread over many keys. A weak part lies in every
    stretch that it touches, its complement also in those that its scope
    touches. A semi-join makes no pairs.
    """
    token, endpoint = KINDS.index("token"), KINDS.index("endpoint")
    stretches = lambda first, last: F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope)))
    near = parts.select(
        F.col("row").alias("r"), F.col("start").alias("s"), F.col("end").alias("e"), F.col("kind").alias("k"),
        stretches(F.col("start") - scope, F.col("end") + scope).alias("near"),
    )
    weak = parts.where(F.col("kind") >= token).withColumn("stretch", stretches(F.col("start"), F.col("end")))
    complement = F.when(F.col("kind") == token, F.col("k").isin(KINDS.index("access"), endpoint)).otherwise(F.col("k") != endpoint)
    within = (F.col("start") - F.col("e") <= scope) & (F.col("s") - F.col("end") <= scope)
    linked = weak.join(near, (F.col("row") == F.col("r")) & (F.col("stretch") == F.col("near")) & within & complement, "left_semi")
    return linked.drop("stretch").distinct()


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Per row: counts of each certain kind, a digest of those spans, and all spans reported, linked ones included."""
    text = F.coalesce(F.col("text"), F.lit(""))
    overlaps = lambda w: F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"]))
    found = stage(
        docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
        .select(
            "id",
            F.monotonically_increasing_id().alias("row"),
            F.concat(_spans(text, ASSIGN, "assign", _long_value), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")).alias("base"),
            F.concat(_spans(text, TOKEN, "token"), _spans(text, ENDPOINT, "endpoint")).alias("weak"),
        )
        .withColumn("weak", F.filter("weak", lambda w: ~overlaps(w))),
        "secret-parts",
    )
    parts = found.where(F.size("weak") > 0).select("row", F.inline(F.concat("base", "weak")))
    linked = linked_candidates(parts, scope).groupBy(F.col("row").alias("linked_row")).agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("linked")
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.join(linked, F.col("row") == F.col("linked_row"), "left").select(
        F.col("id").alias(id_col),
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.concat("base", F.coalesce("linked", F.array().cast(SPANS)))).alias("spans"),
    )
