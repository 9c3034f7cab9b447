"""Find benchmark passages in training text with a positional inverted index.

The words of the benchmark are counted in the corpus first.  The index then stores
where the rarest words of each window of consecutive benchmark words stand.
Their position lists, shifted by the words' offsets in the window, are
intersected, and what remains is compared word by word.  The same lists tell where
these words stand near each other in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"


def split_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII.  The first
    and the last element can be empty; positions count from the first element."""
    return F.split(text, NO_WORD)


def words_of(text: Column) -> Column:
    """The words alone, A-Z lower-cased."""
    return F.filter(split_words(F.translate(text, ASCII_UPPER, ASCII_LOWER)), lambda w: w != "")


def folded_words(text: Column) -> Column:
    """All words with their positions, A-Z lower-cased."""
    return F.posexplode(split_words(F.translate(text, ASCII_UPPER, ASCII_LOWER))).alias("pos", "term")


def count_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each word of ``phrases`` (``words``) stands in ``docs``: ``term,
    df``, stored in the shared folder.  Words that don't occur are left out."""
    terms = phrases.select(F.explode("words").alias("term")).distinct()
    words = docs.select(folded_words(F.col("text"))).join(terms, "term", "left_semi")
    return stored(words.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "term-counts")


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Positions in ``docs`` (``doc_id, text``) of the words in ``terms``: ``term,
    doc_id, pos``, stored in the shared folder."""
    postings = docs.select("doc_id", folded_words(F.col("text")))
    wanted = terms.select("term").distinct()
    return stored(postings.join(wanted, "term", "left_semi").select("term", "doc_id", "pos"), "postings")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Every run of ``window`` consecutive words of each item (all words of a
    shorter one): ``item_id, words``.  Items without words have none."""
    words = items.select("item_id", words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return words.select("item_id", "all", F.explode(starts).alias("start")).select(
        "item_id", F.slice("all", F.col("start"), window).alias("words")
    )


def rare_terms(phrases: DataFrame, counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` rarest places of each phrase (``phrase, words``) by the number
    of times that their words occur: ``phrase, term, offset, rank, places``, where
    ``places`` counts all of the phrase.  Phrases with a word that the corpus lacks
    cannot occur and are left out."""
    terms = phrases.select("phrase", F.posexplode("words").alias("offset", "term"))
    all_places = Window.partitionBy("phrase")
    return (
        terms.join(counts, "term", "left")
        .withColumn("rank", F.row_number().over(all_places.orderBy("df", "offset")))
        .withColumn("known", F.count("df").over(all_places))
        .withColumn("places", F.count(F.lit(1)).over(all_places))
        .where((F.col("rank") <= most) & (F.col("known") == F.col("places")))
        .select("phrase", "term", "offset", "rank", "places")
    )


def find_phrases(postings: DataFrame, rare: DataFrame, intersect: int = 2) -> DataFrame:
    """Where phrases can start: ``doc_id, start, phrase``, from the intersection
    of the shifted position lists of their ``intersect`` rarest words."""
    hits = (
        postings.join(rare.where(F.col("rank") <= intersect), "term")
        .select("doc_id", (F.col("pos") - F.col("offset")).alias("start"), "phrase", "places", F.expr("1 << (rank - 1)").alias("mark"))
        .where("start >= 0")
    )
    met = hits.groupBy("doc_id", "start", "phrase").agg(F.bit_or("mark").alias("met"), F.max("places").alias("places"))
    wanted = F.pow(F.lit(2), F.least("places", F.lit(intersect))) - 1
    return met.where(F.col("met") == wanted).select("doc_id", "start", "phrase")


def find_near(postings: DataFrame, rare: DataFrame, within: int = 20) -> DataFrame:
    """Documents where the different ``rare`` words of a phrase stand within
    ``within`` words of each other in any order: ``doc_id, phrase, start``."""
    of_phrase = Window.partitionBy("phrase")
    different = rare.select("phrase", "term").distinct().withColumn("wanted", F.count(F.lit(1)).over(of_phrase))
    ahead = Window.partitionBy("doc_id", "phrase").orderBy("pos").rangeBetween(0, within)
    met = postings.join(different, "term").withColumn("met", F.size(F.collect_set("term").over(ahead)))
    return met.where(F.col("met") == F.col("wanted")).groupBy("doc_id", "phrase").agg(F.min("pos").alias("start"))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark words in every document: ``doc_id, n_words, n_hit, item_ids,
    near_item_ids``.

    A document word is hit if it lies inside any occurrence of a window of
    ``window`` consecutive words of an item (of all its words, if fewer).
    ``item_ids`` are the items with occurring windows, sorted as strings, and
    ``near_item_ids`` those whose three rarest words stand close together, in any
    order, which can be a changed copy or chance.  Null
    and empty texts have no words; items without words match nothing; items that
    repeat a text are all named; rows that repeat a doc_id are judged by their
    own text; other columns are ignored.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    phrases = (
        item_windows(items, window)
        .groupBy(F.xxhash64("words").alias("phrase"), "words")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )
    phrases = stored(phrases, "windows")
    # Only the rarest words of each window are indexed, so frequent ones take no
    # space unless a window has no others.  An item as a whole has rarer ones.
    counts = count_terms(docs, phrases)
    rare = stored(rare_terms(phrases, counts, 2), "rare-terms")
    whole = items.groupBy(F.col("item_id").cast("string").alias("phrase")).agg(words_of(F.min("text")).alias("words"))
    rare_of_items = stored(rare_terms(whole.where("phrase IS NOT NULL"), counts, 3), "rare-terms")
    postings = index_terms(docs, rare.select("term").union(rare_of_items.select("term")))
    exact_hits = find_phrases(postings, rare).join(phrases, "phrase").select("doc_id", "start", "words", "items", F.lit(True).alias("exact"))
    near_hits = find_near(postings, rare_of_items).select(
        "doc_id", "start", F.array().cast("array<string>").alias("words"), F.array("phrase").alias("items"), F.lit(False).alias("exact")
    )
    found = (
        exact_hits.unionByName(near_hits)
        .groupBy(F.col("doc_id").alias("f_doc_id"))
        .agg(F.collect_list(F.struct("start", "words", "items", "exact")).alias("found"))
    )
    # Compared word by word, by the document's own words.
    exact = F.filter("found", lambda f: f["exact"] & (F.slice("words", f["start"] + 1, F.size(f["words"])) == f["words"]))
    near_items = F.flatten(F.transform(F.filter("found", lambda f: ~f["exact"]), lambda f: f["items"]))
    covered = F.flatten(
        F.transform("hits", lambda f: F.sequence(f["start"], f["start"] + F.size(f["words"]).cast("int") - 1))
    )
    edges = F.when(F.element_at("words", 1) == "", 1).otherwise(0) + F.when(
        (F.size("words") > 1) & (F.element_at("words", -1) == ""), 1
    ).otherwise(0)
    text = F.coalesce(F.col("text"), F.lit(""))
    judged = (
        docs.join(found, F.col("doc_id").eqNullSafe(F.col("f_doc_id")), "left")
        .select(
            "doc_id",
            "found",
            split_words(F.when(F.col("found").isNotNull(), F.translate(text, ASCII_UPPER, ASCII_LOWER)).otherwise(text)).alias("words"),
        )
        .select(
            "doc_id",
            (F.size("words") - edges).cast("long").alias("n_words"),
            F.coalesce(exact, F.array()).alias("hits"),
            F.array_sort(F.array_distinct(F.coalesce(near_items, F.array()))).alias("near_item_ids"),
        )
    )
    return judged.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda f: f["items"])))).alias("item_ids"),
        "near_item_ids",
    )
