"""Find benchmark passages in training texts with a positional inverted index.

The index is a table of postings: each training word that some benchmark item
also uses, with its document and place.  A phrase is looked up by its rarest
words: their lists, each moved back by the word's place in the phrase, meet
where the phrase may begin.  What meets is compared with the text itself.  The
same lists answer where two words are close to each other.

The training texts are split once and never moved: the benchmark's word list goes
to them if it is small, which Spark checks.  Only documents with a possible match
are read again.

Defined cases: a null or empty text has no words and matches nothing; an item
without words is ignored; an item shorter than a phrase is one phrase; repeated
rows get a row each; equal items are all reported; an empty table on either side
gives documents without hits.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitflow.session import Scratch

PHRASE = 10
RAREST = 2
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A posting at the end of each document; its place is the document's length.
END = ""


def split_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased.

    Other letters stay: lower-casing some of them depends on what follows, so a
    word could differ between a text and a phrase.
    """
    return F.array_remove(F.split(F.coalesce(F.translate(text, _UPPER, _LOWER), F.lit("")), _BETWEEN), "")


def row_key() -> Column:
    """Tells rows of different ids or texts apart; repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def phrases(benchmark: DataFrame, length: int = PHRASE) -> DataFrame:
    """(item_id, phrase): all runs of ``length`` words of each item, as arrays."""
    found = benchmark.select("item_id", split_words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return found.select("item_id", "w", F.explode(starts).alias("s")).select(
        "item_id", F.slice("w", F.col("s"), length).alias("phrase")).distinct()


def build_index(docs: DataFrame, terms: DataFrame, scratch: Scratch) -> DataFrame:
    """Postings (doc_key, doc_id, place, term_id) of the words in ``terms`` (term, term_id), written as a table."""
    marked = F.concat(split_words(F.col("text")), F.array(F.lit(END)))
    split = docs.select("doc_id", row_key().alias("doc_key"), marked.alias("terms"))
    postings = split.select("doc_id", "doc_key", F.posexplode_outer("terms").alias("place", "term"))
    return scratch.write(postings.join(terms, "term").select("doc_key", "doc_id", "place", "term_id"), "postings")


def _terms(found: DataFrame, scratch: Scratch) -> DataFrame:
    """The distinct words of all phrases, numbered by hash; the end mark is 0."""
    words = found.select(F.explode("phrase").alias("term")).distinct()
    mark = words.sparkSession.range(1).select(F.lit(END).alias("term"), F.lit(0).cast("long").alias("term_id"))
    return scratch.write(words.select("term", F.xxhash64("term").alias("term_id")).unionByName(mark), "terms")


def rarest_terms(index: DataFrame, found: DataFrame, rarest: int = RAREST) -> DataFrame:
    """(phrase_id, length, term_id, offset, bit, all_bits): the words to look up for
    each phrase, rarest first; phrases with a word that no document has are left out."""
    uses = index.groupBy("term_id").agg(F.count("*").alias("uses"))
    each = found.select(F.xxhash64("phrase").alias("phrase_id"), F.size("phrase").alias("length"), "phrase").distinct()
    each = each.select("phrase_id", "length", F.posexplode("phrase").alias("offset", "term")).withColumn(
        "term_id", F.xxhash64("term")).join(uses, "term_id")
    whole = Window.partitionBy("phrase_id", "length")
    ranked = each.withColumn("known", F.count("*").over(whole)).filter("known = length").withColumn(
        "rank", F.row_number().over(whole.orderBy("uses", "offset")) - 1).filter(F.col("rank") < rarest)
    return ranked.select(
        "phrase_id", "length", "term_id", "offset", F.expr("shiftleft(1, rank)").alias("bit"),
        (F.expr(f"shiftleft(1, least(length, {rarest}))") - 1).alias("all_bits"))


def possible_starts(index: DataFrame, chosen: DataFrame) -> DataFrame:
    """(doc_key, start, length): where the moved lists of all a phrase's chosen words meet."""
    return index.join(chosen, "term_id").withColumn("start", F.col("place") - F.col("offset")).filter(
        "start >= 0").groupBy("doc_key", "phrase_id", "start", "length", "all_bits").agg(
        F.bit_or("bit").alias("bits")).filter("bits = all_bits").select("doc_key", "start", "length").distinct()


def exact_matches(docs: DataFrame, starts: DataFrame, found: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_key, start, length, item_id): the possible starts whose words equal a phrase."""
    starts = scratch.write(starts, "starts")
    keys = scratch.write(starts.select("doc_key").distinct(), "keys")
    texts = docs.select("text", row_key().alias("doc_key")).join(keys, "doc_key", "left_semi").dropDuplicates(["doc_key"])
    places = starts.groupBy("doc_key").agg(F.collect_list(F.struct("start", "length")).alias("at"))
    cut = texts.join(places, "doc_key").select("doc_key", "at", split_words(F.col("text")).alias("w")).select(
        "doc_key", F.explode(F.transform("at", lambda a: F.struct(
            a["start"].alias("start"), a["length"].alias("length"),
            F.array_join(F.slice("w", a["start"] + 1, a["length"]), " ").alias("phrase")))).alias("m")).select("doc_key", "m.*")
    return cut.join(found.select("item_id", F.array_join("phrase", " ").alias("phrase")), "phrase").select(
        "doc_key", "start", "length", "item_id")


def close_terms(index: DataFrame, pairs: DataFrame, distance: int) -> DataFrame:
    """(doc_key, doc_id, first_id, second_id, least): documents in which two words
    of ``pairs`` (first_id, second_id) stand at most ``distance`` words apart.

    Places are cut into cells of that width, so a place meets at most three
    cells' places and common words do not multiply over a long text.
    """
    cell = F.floor(F.col("place") / (distance + 1))
    first = index.join(pairs, F.col("term_id") == F.col("first_id")).select(
        "doc_key", "doc_id", "first_id", "second_id", F.col("place").alias("p"), cell.alias("cell"))
    second = index.join(pairs.select("second_id").distinct(), F.col("term_id") == F.col("second_id")).select(
        "doc_key", "second_id", F.col("place").alias("q"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    apart = F.abs(F.col("p") - F.col("q"))
    return first.join(second, ["doc_key", "second_id", "cell"]).filter((apart <= distance) & (apart > 0)).groupBy(
        "doc_key", "doc_id", "first_id", "second_id").agg(F.min(apart).alias("least"))


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = PHRASE) -> DataFrame:
    """(doc_key, doc_id, n_words, n_hit, items): per document its words, those
    inside benchmark phrases, and the items the phrases are from."""
    scratch = Scratch(docs.sparkSession, "index")
    found = scratch.write(phrases(benchmark, length), "phrases")
    index = build_index(docs, _terms(found, scratch), scratch)
    chosen = scratch.write(rarest_terms(index, found), "chosen")
    matches = scratch.write(exact_matches(docs, possible_starts(index, chosen), found, scratch), "matches")
    # Words covered by overlapping phrases: what each adds beyond the furthest end before it.
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("doc_key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.select("doc_key", "start", "length").distinct().withColumn(
        "new", F.greatest(F.lit(0), end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0)))))
    hits = spans.groupBy("doc_key").agg(F.sum("new").alias("n_hit")).join(
        matches.groupBy("doc_key").agg(F.collect_set("item_id").alias("items")), "doc_key")
    return index.filter("term_id = 0").select("doc_key", "doc_id", F.col("place").cast("long").alias("n_words")).join(
        hits, "doc_key", "left").select(
        "doc_key", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = PHRASE) -> DataFrame:
    """The documents without any benchmark phrase."""
    hit = contamination(docs, benchmark, length).filter("n_hit > 0").select("doc_key").distinct()
    hit = Scratch(docs.sparkSession, "hits").write(hit, "keys")
    return docs.select(F.struct("*").alias("row"), row_key().alias("doc_key")).join(hit, "doc_key", "left_anti").select("row.*")


def find_contaminated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each of ``documents`` is from ``benchmark``, and from which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
