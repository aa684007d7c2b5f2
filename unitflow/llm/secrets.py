"""Find credentials, and link the parts of those that come in several.

Assigned secrets, access identifiers and long hexadecimal strings are reported
wherever they stand.  A bare 40-letter key or a network address means little by
itself: it is reported only near the part that makes it usable, that is a key
near an access identifier, and an address near an identifier or a secret.  Near
means within ``SCOPE`` code points.

Texts are cut into cells of that width.  A strong part counts in every cell it
touches, and each cell keeps the outermost places of its parts.  A weak candidate
meets one row for each cell in its scope, however many secrets a text holds.

Defined cases: null counts as the empty text, which has no secret; repeated rows
get a row each; an empty table gives an empty result.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitflow.llm.matches import spans
from unitflow.session import Scratch

SCOPE = 200
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"""https?://[^\x00-\x20"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])"""
#: In the order in which spans of one start are listed.
BASE = ("assign", "access", "hex")
WEAK = ("key", "endpoint")
_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")


def _any_of(text: Column, words: tuple[str, ...]) -> Column:
    found = F.lit(False)
    for w in words:
        found = found | F.contains(text, F.lit(w))
    return found


def find_parts(docs: DataFrame) -> DataFrame:
    """(row_id, doc_id, assign, access, hex, key, endpoint): all parts in each text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id",
        spans(text, ASSIGN, 2, 6, _any_of(F.lower(text), _WORDS)).alias("assign"),
        spans(text, ACCESS, guard=F.contains(text, F.lit("AKIA"))).alias("access"),
        spans(text, HEX).alias("hex"), spans(text, KEY).alias("key"), spans(text, ENDPOINT).alias("endpoint"))


def _tagged(kind: str, name: str, tag: Column) -> Column:
    """The spans of one kind with a tag in place of their values."""
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), tag.alias(name), s["end"].alias("end")))


def _exploded(parts: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    every = F.flatten(F.array(*[_tagged(k, "kind", F.lit(k)) for k in kinds]))
    return parts.select("row_id", F.explode(every).alias("s")).select("row_id", "s.*")


def linked(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(row_id, kind, start, end): the weak candidates with a complementary part in scope."""

    def cells(wider: int) -> Column:
        """All cells from the part's start to its end, and so many code points around it."""
        return F.explode(F.sequence(F.floor((F.col("start") - wider) / scope), F.floor((F.col("end") + wider) / scope)))

    strong = _exploded(parts, BASE).withColumn("cell", cells(0)).groupBy("row_id", "cell").agg(
        *[f(F.when(who, F.col(c))).alias(f"{name}_{c}")
          for name, who in (("any", F.lit(True)), ("id", F.col("kind") == "access"))
          for f, c in ((F.min, "start"), (F.max, "end"))])
    weak = _exploded(parts, WEAK).withColumn("cell", cells(scope))
    met = weak.join(strong, ["row_id", "cell"])
    name = {"key": "id", "endpoint": "any"}
    near = [(F.col("kind") == k) & (F.col(f"{n}_start") <= F.col("end") + scope) & (F.col(f"{n}_end") >= F.col("start") - scope)
            for k, n in name.items()]
    return met.filter(near[0] | near[1]).select("row_id", "kind", "start", "end").distinct()


def _listed(found: Column) -> Column:
    """kind:start:end of (start, rank, end) structs in order, comma-joined."""
    names = F.array(*map(F.lit, BASE + WEAK))
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base, spans): counts, and all spans as text without and with linked parts."""
    parts = Scratch(docs.sparkSession, "secrets").write(find_parts(docs), "parts")
    rank = F.array_position(F.array(*map(F.lit, BASE + WEAK)), F.col("kind")).cast("int") - 1
    more = linked(parts).groupBy("row_id").agg(
        F.collect_list(F.struct("start", rank.alias("rank"), "end")).alias("more"))
    base = F.flatten(F.array(*[_tagged(k, "rank", F.lit(r)) for r, k in enumerate(BASE)]))
    return parts.withColumn("found", base).join(more, "row_id", "left").select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE], _listed(F.col("found")).alias("base"),
        _listed(F.concat("found", F.coalesce("more", F.array().cast("array<struct<start:int,rank:int,end:int>>")))).alias("spans"))


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in each of ``documents``, with a digest of those found without linking."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")
