"""Benchmark decontamination with a positional index of the corpus.

A benchmark passage occurs in a document where all words of one of its windows
stand at the right distances.  The index keeps, for a term, the documents and
positions it stands at.  Only the two rarest terms of each window are looked
up: their position lists, moved back by the term's offset in the passage, must
meet at one alignment of passage and document.  The few alignments that remain
are compared word by word, so the result is exact.

Passages copied with small changes are found by proximity.  A window of ten
words in which up to two are inserted, dropped or changed keeps at least two of
its runs of three words.  Where two such runs of a window stand close to their
places, it is a near match if nearly all of its words do.

All stages are joins and groupings of built-in expressions.  Frequent words are
never anchors as long as a window has rarer ones, so their long position lists
are never stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import (bit_filter, inside, let, read_table, save_table, sealed, split_words,
                     text_or_empty)

WINDOW = 10
# Long passages are cut into overlapping segments of this many windows.
SEGMENT_WINDOWS = 100
# In a near match, one word in so many may be missing, and words may be off by as many places.
WORDS_PER_CHANGE = 5

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything that separates words, before and after A-Z are lower-cased.
GAP_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def row_key(doc_id: str, text: str) -> Column:
    """One number for a row's id and text; rows equal in both share their result."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def segments(benchmark: DataFrame, item_id: str, text: str, width: int) -> DataFrame:
    """``segment``, ``item``, ``words``, ``width`` and ``windows`` of each stretch of a passage.

    ``windows`` are the starts of the windows to look for: of equal windows of an item
    only the first, so a passage that repeats itself takes no more work than its content.
    """
    words = split_words(lower_ascii(text_or_empty(text)), GAP_ANY_CASE)
    items = save_table(
        benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                         words.alias("all_words"))
        .filter(F.size("all_words") > 0).distinct()
        .withColumn("width", F.least(F.lit(width), F.size("all_words")))
        .withColumn("passage", F.xxhash64("item", "all_words")))
    last = F.size("all_words") - F.col("width")
    spelled = F.transform(F.sequence(F.lit(0), last),
                          lambda s: F.xxhash64(F.slice("all_words", s + 1, F.col("width"))))
    part = F.floor(F.col("start") / SEGMENT_WINDOWS).alias("part")
    windows = (items.select("passage", F.posexplode(spelled).alias("start", "window"))
               .groupBy("passage", "window").agg(F.min("start").alias("start"))
               .groupBy("passage", part).agg(F.sort_array(F.collect_list(
                   F.col("start") % SEGMENT_WINDOWS)).alias("windows")))
    return (items.withColumn("start", F.explode(F.sequence(F.lit(0), last, F.lit(SEGMENT_WINDOWS))))
            .withColumn("part", part).join(windows, ["passage", "part"])
            .select(F.xxhash64("passage", "start").alias("segment"), "item", "width", "windows",
                    F.slice("all_words", F.col("start") + 1,
                            F.col("width") + SEGMENT_WINDOWS - 1).alias("words")))


def corpus_terms(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every word of every document: row key, position and the hash of the word."""
    words = F.posexplode(split_words(text_or_empty(text), GAP_ANY_CASE)).alias("pos", "w")
    return (docs.select(row_key(doc_id, text).alias("key"), words)
            .select("key", "pos", F.xxhash64(lower_ascii(F.col("w"))).alias("term")))


def with_anchors(parts: DataFrame, terms: DataFrame) -> DataFrame:
    """``parts`` with ``pairs``: per window, its start and where its two rarest terms stand."""
    spelled = parts.select("segment", F.posexplode("words").alias("pos", "w")).select(
        "segment", "pos", F.xxhash64("w").alias("term"))
    in_benchmark = bit_filter(spelled, "term")
    counts = (terms.filter(in_benchmark(F.col("term")))
              .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    ranked = (spelled.join(counts, "term", "left").groupBy("segment").agg(F.sort_array(
        F.collect_list(F.struct("pos", F.coalesce("n", F.lit(0)).alias("n")))).alias("terms")))

    def rarest(start: Column) -> Column:
        window = F.sort_array(F.transform(
            F.slice("terms", start + 1, F.col("width")),
            lambda t: F.struct(t["n"].alias("n"), t["pos"].alias("pos"))))
        return F.struct(start.alias("start"), window[0]["pos"].alias("a"),
                        F.coalesce(F.get(window, F.lit(1))["pos"], window[0]["pos"]).alias("b"))

    return (parts.join(ranked, "segment")
            .select("segment", "item", "width", "words", "windows",
                    F.transform("windows", rarest).alias("pairs")))


def find_alignments(parts: DataFrame, terms: DataFrame) -> DataFrame:
    """Where a passage may stand in a document: ``key``, the segment, and its ``places``.

    A place has the ``starts`` of the windows whose two anchors both stand in the
    document when the segment is laid over it ``shift`` words in.
    """
    anchors = save_table(
        parts.select("segment", "words", F.explode(F.array_distinct(F.flatten(F.transform(
            "pairs", lambda p: F.array(p["a"], p["b"]))))).alias("offset"))
        .select("segment", "offset",
                F.xxhash64(F.get("words", F.col("offset"))).alias("term")))
    is_anchor = bit_filter(anchors, "term")
    found = (terms.filter(is_anchor(F.col("term"))).join(anchors, "term")
             .groupBy("key", "segment", (F.col("pos") - F.col("offset")).alias("shift"))
             .agg(F.collect_set("offset").alias("offsets")))
    both = F.transform(
        F.filter("pairs", lambda p: F.array_contains("offsets", p["a"])
                 & F.array_contains("offsets", p["b"])), lambda p: p["start"])
    return places_by_segment(found.join(parts.select("segment", "pairs"), "segment")
                             .withColumn("starts", both), parts)


def places_by_segment(found: DataFrame, parts: DataFrame) -> DataFrame:
    """``found`` (``key, segment, shift, starts``) with one row per document and segment."""
    return (found.filter(F.size("starts") > 0).groupBy("key", "segment")
            .agg(F.collect_list(F.struct("shift", "starts")).alias("places"))
            .join(parts.select("segment", "item", "width", "words"), "segment")
            .select("key", "item", "width", "words", "places"))


def word_runs(texts: DataFrame, *keep: str) -> DataFrame:
    """Every three words in a row of the array ``words``: position ``pos`` and hash ``run``."""
    words = F.col("words")
    after = [F.slice(words, n, F.greatest(F.size(words), F.lit(1))) for n in (2, 3)]
    runs = F.arrays_zip(words.alias("a"), after[0].alias("b"), after[1].alias("c"))
    return (texts.select(*keep, F.posexplode(runs).alias("pos", "r"))
            .filter(F.col("r.c").isNotNull())
            .select(*keep, "pos", F.xxhash64(*[lower_ascii(F.col(f"r.{x}")) for x in "abc"])
                    .alias("run")))


def slack(width: Column) -> Column:
    """How many words of a window may be missing, and how far the others may be off."""
    return F.floor(width / WORDS_PER_CHANGE).cast("int")


def find_near_alignments(parts: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Like ``find_alignments``, for windows with two runs of words close to their places."""
    in_window = F.exists("windows", lambda s: F.col("pos").between(s, s + F.col("width") - 3))
    known = save_table(word_runs(parts, "segment", "width", "windows").filter(in_window)
                       .drop("windows").withColumnRenamed("pos", "offset"))
    is_known = bit_filter(known, "run")
    words = docs.select(row_key(doc_id, text).alias("key"),
                        split_words(text_or_empty(text), GAP_ANY_CASE).alias("words"))
    shift = F.col("pos") - F.col("offset")
    found = (word_runs(words, "key").filter(is_known(F.col("run"))).join(known, "run")
             .select("key", "segment", "offset", F.explode(F.sequence(
                 shift - slack(F.col("width")), shift + slack(F.col("width")))).alias("shift"))
             .groupBy("key", "segment", "shift").agg(F.collect_set("offset").alias("offsets"))
             .filter(F.size("offsets") > 1))
    starts = F.filter(
        "windows",
        lambda s: F.size(F.filter("offsets", lambda o: (o >= s) & (o <= s + F.col("width") - 3))) > 1)
    return places_by_segment(found.join(parts.select("segment", "width", "windows"), "segment")
                             .withColumn("starts", starts), parts)


def near_items(doc_words: Column, alignments: Column) -> Column:
    """The items of which a window has nearly all words close to their places."""
    def stands(a: Column, shift: Column, start: Column) -> Column:
        def close(word: Column, i: Column) -> Column:
            place = shift + start + i
            first = F.greatest(place - slack(a["width"]), F.lit(0))
            end = F.greatest(place + slack(a["width"]) + 1, first)
            return F.array_contains(F.slice(doc_words, first + 1, end - first), word)

        window = F.slice(a["words"], start + 1, a["width"])
        return F.size(F.filter(window, close)) >= a["width"] - slack(a["width"])

    near = F.filter(alignments, lambda a: F.exists(a["places"], lambda p: F.exists(
        p["starts"], lambda s: stands(a, p["shift"], s))))
    return F.array_sort(F.array_distinct(F.transform(near, lambda a: a["item"])))


def matched_windows(doc_words: Column, alignments: Column) -> Column:
    """The alignments as (item, width, hits): document positions where whole windows are equal."""
    def verify(a: Column) -> Column:
        def hits(p: Column) -> Column:
            same = F.filter(p["starts"], lambda s: (p["shift"] + s >= 0) & (
                F.slice(doc_words, F.greatest(p["shift"] + s, F.lit(0)) + 1, a["width"])
                == F.slice(a["words"], s + 1, a["width"])))
            return F.transform(same, lambda s: p["shift"] + s)

        return F.struct(a["item"].alias("item"), a["width"].alias("width"),
                        F.flatten(F.transform(a["places"], hits)).alias("hits"))

    return F.filter(F.transform(alignments, verify), lambda m: F.size(m["hits"]) > 0)


def covered_words(matches: Column) -> Column:
    """How many word positions lie inside any matched window."""
    spans = F.sort_array(F.flatten(F.transform(matches, lambda m: F.transform(
        m["hits"], lambda h: F.struct(h.alias("start"), (h + m["width"]).alias("end"))))))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["end"]), F.lit(0))).alias("n"),
        F.greatest(acc["end"], s["end"]).alias("end")), lambda acc: acc["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", width: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``overlap`` that tells which benchmark texts a document holds.

    Its fields are ``n_words``, ``n_hit``, ``items``, ``matches`` and ``near_items``; a
    column of that name in ``docs`` is replaced.

    A benchmark text counts by its windows of ``width`` words, or as one window
    if it is shorter; one without words never matches.  ``n_hit`` counts the
    document's words inside a matched window, ``items`` lists the ids of the
    benchmark texts found, sorted as strings, and ``matches`` gives their
    positions.  ``near_items`` lists the benchmark texts found only with small
    changes: in a window of ten words, two may be missing and the others up to
    two places off.  A null or empty document has no words and no match.
    """
    docs = docs.drop("overlap")
    terms = corpus_terms(docs, doc_id, text)
    parts = save_table(with_anchors(segments(benchmark, item_id, item_text, width), terms))
    alignment = F.struct("item", "width", "words", "places")
    per_doc = save_table(
        find_alignments(parts, terms).withColumn("near", F.lit(False))
        .unionByName(find_near_alignments(parts, docs, doc_id, text).withColumn("near", F.lit(True)))
        .groupBy("key").agg(F.collect_list(F.when(~F.col("near"), alignment)).alias("alignments"),
                            F.collect_list(F.when(F.col("near"), alignment)).alias("near")))
    # Only documents with an alignment take part in the join; the others stay where they are.
    has_alignment = bit_filter(per_doc, "key", log2_bits=23)
    key = row_key(doc_id, text)
    words = split_words(text_or_empty(text), GAP_ANY_CASE)
    no_match = F.array().cast("array<struct<item:string,width:int,hits:array<int>>>")
    no_items = F.array().cast("array<string>")

    def rows(part: DataFrame) -> DataFrame:
        return part.select(F.struct("*").alias("doc"), key.alias("key"))

    def of_doc(column: Column) -> Column:
        return let(split_words(F.coalesce(column, F.lit("")), GAP_ANY_CASE), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            let(F.transform(w, lower_ascii), lambda x: let(
                F.coalesce(matched_windows(x, F.col("alignments")), no_match),
                lambda m: F.struct(m.alias("matches"), F.coalesce(near_items(x, F.filter(
                    "near", lambda a: ~F.exists(m, lambda e: e["item"] == a["item"]))),
                    no_items).alias("near_items")))).alias("of")))

    touched = (rows(docs.filter(has_alignment(key))).join(per_doc, "key", "left")
               .withColumn("found", of_doc(F.col(f"doc.{text}"))))
    found = touched.select("doc.*", F.struct(
        "found.n_words", covered_words(F.col("found.of.matches")).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.col("found.of.matches.item"))).alias("items"),
        "found.of.matches", "found.of.near_items").alias("overlap"))
    clean = docs.filter(~has_alignment(key)).withColumn("overlap", F.struct(
        F.size(words).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        no_items.alias("items"), no_match.alias("matches"), no_items.alias("near_items")))
    return found.unionByName(clean)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                        text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no window of any benchmark text, changed a little or not."""
    found = find_contamination(sealed(docs), benchmark, doc_id=inside(doc_id), text=inside(text),
                               **options)
    return found.filter((F.col("overlap.n_hit") == 0)
                        & (F.size("overlap.near_items") == 0)).select("document.*")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and in which."""
    found = find_contamination(read_table(spark, base, "documents").select("doc_id", "text"),
                               read_table(spark, base, "benchmark"))
    o = F.col("overlap")
    return found.select(
        "doc_id", o["n_words"].alias("n_words"), o["n_hit"].alias("n_hit"),
        F.size(o["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(o["items"], ","), 256).alias("items_sha256"),
        (o["n_hit"] > 0).alias("contaminated"), o["items"].alias("items"),
        o["near_items"].alias("near_items"))
