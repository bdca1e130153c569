"""Finding personal data, and the words that give it away, to sanitise texts.

Addresses, card numbers and phone numbers are found by pattern.  They are the
protected entities.  A word that hardly ever stands anywhere but beside one of
them, a surname beside an e-mail address, say, discloses it even where the address
itself is blacked out.  How much a word discloses is estimated from the whole
corpus: the pointwise mutual information of word and entity, as a share of the
entity's own information.  At 1, whoever reads the word knows the entity.

Everything runs as column expressions and joins, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .common import bit_filter, let, read_table, save_table, text_or_empty

# A search resumes where the last match ended, or starts where a run of these signs does:
# starting anywhere else in the run gives nothing new, but would take quadratic time.
MAIL_SIGN = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{MAIL_SIGN})){MAIL_SIGN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    # A whole run of 13 to 19 digits, single blanks or hyphens between them.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
# Each digit doubled, with the digits of the result summed.
DOUBLED = "0246813579"

TERM_SIGN = r"[\p{L}\p{M}'’]"
TERM = rf"\p{{L}}{TERM_SIGN}++"
NEAR_CHARS = 60  # words within this distance stand beside an entity
LEAST_CONTEXTS = 3  # different surroundings in which word and entity must meet
DISCLOSURE = 0.9

SPAN = "array<struct<kind:int,start:int,end:int>>"


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether a card number's check digit is right."""
    digits = F.reverse(digits_of(value))
    place = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1))
        return total + F.when(i % 2 == 1, digit).otherwise(
            F.translate(digit, "0123456789", DOUBLED)).cast("int")

    return F.aggregate(place, F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": passes_luhn,
    "phone": lambda value: F.length(digits_of(value)).between(9, 15),
}


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind: what they say, how far they are from the last, and what is near."""
    pattern = PATTERNS[kind]

    def near(gap: Column, before: bool) -> Column:
        """The whole words at one end of the text between two matches."""
        cut = (F.right if before else F.left)(gap, F.lit(NEAR_CHARS))
        part = F.regexp_replace(cut, r"^\S++" if before else r"(?<!\S)\S++$", "")
        return F.when(F.length(gap) > NEAR_CHARS, part).otherwise(gap)

    def entries(found: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda gaps: F.transform(found, lambda value, i: (
            F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"),
                     F.length(gaps[i]).alias("gap"), F.length(value).alias("length"),
                     VALID[kind](value).alias("valid"), value.alias("value"),
                     F.concat_ws(" ", near(gaps[i], True), near(gaps[i + 1], False))
                     .alias("near")))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, entries(found)))


def with_positions(pieces: DataFrame, *text_key: str) -> DataFrame:
    """``start`` and ``end`` in code points, from the ``gap`` before each match ``i``."""
    so_far = Window.partitionBy(*text_key).orderBy("i").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")
    return pieces.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))


def disclosing_terms(spans: DataFrame, texts: DataFrame, disclosure: float = DISCLOSURE,
                     least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """The words (``term``, lower case) that disclose an entity.

    ``spans`` has ``row``, ``kind``, ``value`` and ``near`` of every entity found;
    ``texts`` has the column ``text``.  A word counts only if it stands beside the
    entity in ``least_contexts`` different surroundings, and in as many as half of
    the documents where they meet: copies of one text are no evidence.
    """
    value = F.when(F.col("kind") == KINDS.index("email"), F.lower("value")).when(
        F.col("kind") == KINDS.index("ip"), F.col("value")).otherwise(digits_of(F.col("value")))
    met = spans.select("row", F.concat_ws(":", "kind", value).alias("entity"), "near")
    entities = save_table(
        met.groupBy("entity", "row").agg(F.lit(1).alias("one"))
        .groupBy("entity").agg(F.count("one").alias("entity_docs"))
        .filter(F.col("entity_docs") >= least_contexts))
    beside = (met.join(entities, "entity", "left_semi")
              .select("row", "entity", F.xxhash64(F.lower("near")).alias("context"),
                      F.explode(F.array_distinct(F.regexp_extract_all(
                          F.lower("near"), F.lit(TERM), F.lit(0)))).alias("term"))
              .groupBy("row", "entity", "term").agg(F.min("context").alias("context"))
              .groupBy("entity", "term", "context").agg(F.count(F.lit(1)).alias("n")))
    pairs = save_table(
        beside.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("contexts"),
                                             F.sum("n").alias("together"))
        .filter((F.col("contexts") >= least_contexts)
                & (2 * F.col("contexts") >= F.col("together"))))
    candidates = pairs.select("term").distinct()
    likely = bit_filter(candidates.select(F.xxhash64("term").alias("h")), "h")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    term_docs = (texts.select(F.explode(words).alias("term")).filter(likely(F.xxhash64("term")))
                 .groupBy("term").agg(F.count(F.lit(1)).alias("term_docs")))
    n = save_table(texts.agg(F.count(F.lit(1)).cast("double").alias("n"))).scalar()
    information = F.log(n / F.col("entity_docs"))
    mutual = F.log(F.col("together") * n / (F.col("term_docs") * F.col("entity_docs")))
    return (pairs.join(entities, "entity").join(term_docs, "term")
            .filter((information > 0) & (mutual >= disclosure * information))
            .select("term").distinct())


def term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``text_key`` and ``terms`` (their spans) of every different text that holds ``terms``."""
    likely = bit_filter(terms.select(F.xxhash64("term").alias("h")), "h")
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))
    alone = F.concat(F.lit(rf"(?<!{TERM_SIGN})\Q"), "word", F.lit(rf"\E(?!{TERM_SIGN})"))
    lengths = F.transform(F.split("text", alone, -1), F.length)
    found = (texts.select("text", F.explode(words).alias("word"))
             .filter(likely(F.xxhash64(F.lower("word"))))
             .select(text_key(F.col("text")).alias("text_key"), "word", lengths.alias("gaps"))
             .join(terms, F.lower("word") == F.col("term"), "left_semi")
             .dropDuplicates(["text_key", "word"]))
    pieces = (found.select("text_key", "word", F.length("word").alias("length"),
                           F.size("gaps").alias("parts"), F.posexplode("gaps").alias("i", "gap"))
              .filter(F.col("i") < F.col("parts") - 1))  # nothing follows the last gap
    return (with_positions(pieces, "text_key", "word").groupBy("text_key")
            .agg(F.array_sort(F.collect_list(F.struct(
                F.lit(KINDS.index("term")).alias("kind"), "start", "end"))).alias("terms")))


def text_key(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def find_personal_data(docs: DataFrame, keep: list[str] | None = None, text: str = "text",
                       disclosure: float = DISCLOSURE,
                       least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """Where every text holds personal data, or words that disclose it.

    Returns ``document`` (a struct of the columns in ``keep``, by default all, so that
    no name can clash) and ``spans``: ``kind`` (place in ``KINDS``), ``start`` and
    ``end`` (exclusive) in code points, ordered by kind and start.  Spans of different
    kinds may overlap.  A null or empty text has none.  Repeated rows are found alike.
    """
    texts = docs.select(text_or_empty(text).alias("text"))
    found = F.flatten(F.array_compact(F.array(*[matches(F.col("_text"), k) for k in PATTERNS])))
    rows = save_table(
        docs.select(F.struct(*[docs[c] for c in keep or docs.columns]).alias("document"),
                    F.coalesce(docs[text], F.lit("")).alias("_text"))
        .select("document", text_key(F.col("_text")).alias("text_key"), found.alias("found"),
                F.monotonically_increasing_id().alias("row")))
    spans = save_table(with_positions(rows.select("row", F.inline("found")), "row", "kind")
                       .filter("valid").select("row", "kind", "start", "end", "value", "near"))
    terms = save_table(disclosing_terms(spans, texts, disclosure, least_contexts))
    by_row = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("base"))
    none = F.array().cast(SPAN)
    return (rows.join(by_row, "row", "left").join(save_table(term_spans(texts, terms)),
                                                  "text_key", "left")
            .select("document", F.concat(F.coalesce("base", none), F.coalesce("terms", none))
                    .alias("spans")))


def sanitise(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, or removed if it is a word.

    Where spans overlap, the one that starts first counts, and of those the longest.
    Columns and rows stay; a null text stays null.  Options as in ``find_personal_data``.
    """
    found = find_personal_data(docs, text=text, **options)
    body = F.col(f"document.`{text}`")
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("minus_end"), s["kind"].alias("kind"))))
    name = F.array(*[F.lit("" if k == "term" else f"[{k}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        before = F.substr(body, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(
            (-span["minus_end"]).alias("at"),
            F.concat(done["parts"], F.array(before, name[span["kind"]])).alias("parts")))

    clean = F.aggregate(by_start, start, replace, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substr(body, done["at"] + 1)))
    return found.select(*[
        (F.when(F.size("spans") > 0, clean).otherwise(body) if c == text
         else F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, base, "documents"), keep=["doc_id"])
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", names[s["kind"]], s["start"], s["end"])), ",")

    def of_kind(i: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")

    base_spans = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "document.doc_id", *[of_kind(i).alias(f"n_{k}") for i, k in enumerate(PATTERNS)],
        F.sha2(listed(base_spans), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
