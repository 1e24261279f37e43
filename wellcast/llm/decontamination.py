"""Benchmark passages in training texts, looked up in a positional inverted index.

Each benchmark item is cut into phrases of ``size`` consecutive words (an item with
fewer words is one phrase).  The corpus is indexed by word: a posting says in which
document and at which place the word stands.  Looking up all words of a phrase would
read the long lists of common words, so each phrase starts from its words that are
rarest in the corpus.  Their lists are intersected pair by pair: two of the words must
stand near each other, and at the phrase's own distance for an exact match.  The few
places left are compared with the whole phrase.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.llm.scratch import stored

#: Phrase tables up to this size are sent to all executors; larger ones are joined by shuffle.
BROADCAST_BYTES = 32 << 20

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    plain = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(plain, _BETWEEN_WORDS), "")


def phrases(items: DataFrame, size: int) -> DataFrame:
    """Different phrases of ``items`` (``item_id``, ``text``): ``phrase``, ``item_ids``."""
    words = items.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("phrase"))
        .groupBy("phrase").agg(F.collect_set("item_id").alias("item_ids"))
    )


class _Lookup:
    """Phrases, their rare words and the places where documents may hold them."""

    def __init__(self, docs: DataFrame, items: DataFrame, size: int, slop: int, changed: int):
        if changed and not slop:
            raise ValueError("changed words are looked for only with slop above 0")
        self.slop, self.size, self.changed = slop, size, changed
        # Documents are told apart by a number of their own: ids may be null or repeated.
        self.texts = stored(docs.select(
            "doc_id", F.monotonically_increasing_id().alias("row"), _words(F.col("text")).alias("words")))
        self.phrases = stored(phrases(items, size).withColumn("phrase_id", F.monotonically_increasing_id()))
        volume = self.phrases.agg(F.sum(F.octet_length(F.array_join("phrase", " ")) + 24 * F.size("phrase"))).first()[0]
        self._small = (volume or 0) <= BROADCAST_BYTES

    def _whole(self, table: DataFrame) -> DataFrame:
        return F.broadcast(table) if self._small else table

    def _spare(self) -> Column:
        """Words of a phrase that a near match may lack."""
        return F.when(F.size("phrase") == self.size, F.lit(self.changed)).otherwise(F.lit(0))

    def _rare(self) -> DataFrame:
        """``phrase_id`` and its rarest different words, each with its first place in the phrase."""
        each = self.phrases.select("phrase_id", F.posexplode("phrase").alias("place", "word"), self._spare().alias("spare"))
        each = each.groupBy("phrase_id", "word", "spare").agg(F.min("place").alias("place"))
        vocabulary = each.select("word").distinct()
        spoken = self.texts.select(F.explode("words").alias("word"))
        counts = stored(spoken.join(self._whole(vocabulary), "word").groupBy("word").count())
        # One word more than a near match may lack, and another to meet it.
        known = F.col("count").isNotNull()
        rarest = F.sort_array(F.collect_list(F.when(known, F.struct("count", "word", "place"))))
        ranked = each.join(counts, "word", "left").groupBy("phrase_id").agg(
            F.count_if(~known).alias("unknown"), F.first("spare").alias("spare"),
            F.slice(rarest, 1, self.changed + 2).alias("rarest"))
        return ranked.where("unknown <= spare").select("phrase_id", "rarest")

    def places(self) -> DataFrame:
        """Places worth a comparison: ``row``, ``phrase_id``, ``start``, ``low``, ``high``.

        ``start`` is where the phrase would begin; ``low`` and ``high`` are the places
        of two of its rare words (the same one for phrases of a single word).
        """
        rare = stored(self._rare())
        vocabulary = stored(rare.select(F.explode("rarest.word").alias("word")).distinct().withColumn(
            "w", F.monotonically_increasing_id()))
        placed = rare.select("phrase_id", F.size("rarest").alias("n"), F.inline("rarest")).join(vocabulary, "word").select(
            "phrase_id", "n", "w", "place")
        other = placed.select("phrase_id", F.col("w").alias("other"), F.col("place").alias("other_place"))
        pairs = placed.join(other, "phrase_id").where("w <> other").select(
            "phrase_id", "w", "other", "place", (F.col("other_place") - F.col("place")).alias("distance"))
        postings = self.texts.select("row", F.posexplode("words").alias("at", "word")).join(
            self._whole(vocabulary), "word").select("row", "at", "w")

        span = self.size + 2 * self.slop
        ahead = Window.partitionBy("row").orderBy("at").rangeBetween(1, max(span - 1, 1))
        met = postings.withColumn("next", F.collect_list(F.struct(F.col("at").alias("high"), F.col("w").alias("other"))).over(
            ahead)).where(F.size("next") > 0).select("row", "at", "w", F.inline("next")).where("w <> other")
        found = met.join(self._whole(pairs), ["w", "other"])
        if not self.slop:
            found = found.where("high - at = distance")
        found = found.select("row", "phrase_id", (F.col("at") - F.col("place")).alias("start"), F.col("at").alias("low"), "high")
        single = placed.where("n = 1").select("phrase_id", "w", "place")
        alone = postings.join(self._whole(single), "w").select(
            "row", "phrase_id", (F.col("at") - F.col("place")).alias("start"), F.col("at").alias("low"), F.col("at").alias("high"))
        return found.union(alone)

    def matches(self) -> DataFrame:
        """Places that hold a phrase: ``row``, ``phrase_id``, ``start``, ``length``, ``exact``."""
        span = self.size + 2 * self.slop
        first = F.greatest(F.col("high") - span + 1, F.lit(0))
        around = F.slice("words", first + 1, F.col("low") + span - first)
        there = F.when(F.col("start") >= 0, F.slice("words", F.greatest("start", F.lit(0)) + 1, self.size))
        # Texts travel as strings, which take half the room of word lists.
        texts = self.texts.select("row", F.array_join("words", " ").alias("text")).repartition("row").select(
            "row", F.split("text", " ").alias("words"))
        compared = self.places().join(texts, "row").select(
            "row", "phrase_id", "start", there.alias("there"), *([around.alias("around")] if self.slop else []))
        compared = compared.join(self._whole(self.phrases.select("phrase_id", "phrase", self._spare().alias("spare"))), "phrase_id")
        length = F.size("phrase")
        exact = F.coalesce(F.slice("there", 1, length) == F.col("phrase"), F.lit(False))
        kept = F.col("exact")
        if self.slop:
            different = F.size(F.array_distinct("phrase"))
            needed = F.greatest(different - F.col("spare"), F.lit(2))

            def holds(words: Column) -> Column:
                return F.size(F.array_intersect("phrase", words)) >= needed

            stretches = F.sequence(F.lit(1), F.greatest(F.size("around") - length - 2 * self.slop + 1, F.lit(1)))
            kept |= holds(F.col("around")) & F.exists(
                stretches, lambda i: holds(F.slice("around", i, length + 2 * self.slop)))
        return compared.withColumn("exact", exact).where(kept).select(
            "row", "phrase_id", "start", length.alias("length"), "exact").distinct()


def find_phrases(docs: DataFrame, items: DataFrame, size: int = 10, slop: int = 0, changed: int = 0) -> DataFrame:
    """Every document with the places where phrases of ``items`` stand in it.

    Returns ``doc_id``, ``n_words`` and ``found``, structs of ``start`` (word from
    0), ``phrase``, ``item_ids`` and ``exact``.  With ``slop`` above 0, near matches
    are found too: all different words of a phrase, in any order, within a stretch of
    the phrase's length and twice ``slop`` words.  Up to ``changed`` words of a phrase
    of full ``size`` may then be missing, but two different ones must be there; shorter
    phrases need all of theirs.  ``start`` is then where the phrase would begin, judged
    by one of its words.  Null and empty texts have no words.  Every row of ``docs``
    has a row in the result, whether or not its ``doc_id`` is null or repeated.
    """
    lookup = _Lookup(docs, items, size, slop, changed)
    found = lookup.matches().join(lookup.phrases, "phrase_id").groupBy("row").agg(
        F.collect_list(F.struct("start", "phrase", "item_ids", "exact")).alias("found"))
    return lookup.texts.select("row", "doc_id", F.size("words").cast("long").alias("n_words")).join(
        found, "row", "left").select("doc_id", "n_words", F.coalesce("found", F.array()).alias("found"))


def contamination(docs: DataFrame, items: DataFrame, size: int = 10, slop: int = 0, changed: int = 0) -> DataFrame:
    """Per document, how much of it stands in benchmark phrases, and in which items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words under any exact phrase),
    ``item_ids`` (of exact phrases) and ``near_item_ids`` (of items found only nearly,
    which takes ``slop`` above 0; see ``find_phrases``), both ascending as text.
    """
    lookup = _Lookup(docs, items, size, slop, changed)
    matches = stored(lookup.matches())
    covered = matches.where("exact").groupBy("row").agg(F.collect_set(F.struct("start", "length")).alias("places"))
    hit = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p.start, p.start + p.length - 1))))
    named = matches.select("row", "phrase_id", "exact").distinct().join(
        lookup.phrases.select("phrase_id", F.explode(F.col("item_ids").cast("array<string>")).alias("item")), "phrase_id")
    named = named.groupBy("row", "item").agg(F.bool_or("exact").alias("exact")).groupBy("row").agg(
        *[F.array_sort(F.collect_list(F.when(is_exact, F.col("item")))).alias(name)
          for name, is_exact in (("item_ids", F.col("exact")), ("near_item_ids", ~F.col("exact")))])
    none = F.array().cast("array<string>")
    return (
        lookup.texts.select("row", "doc_id", F.size("words").cast("long").alias("n_words"))
        .join(covered.select("row", F.size(hit).cast("long").alias("n_hit")), "row", "left").join(named, "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("near_item_ids", none).alias("near_item_ids"))
    )
