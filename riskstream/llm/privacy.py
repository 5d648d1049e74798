"""Personal data and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are protected entities.
Removing them is not enough where other words of the same text still tell whose they were,
so terms are judged by information theory: the pointwise mutual information of a term with
an entity over all different texts, as a share of the entity's own information, says how
much of the entity the term discloses. Terms above the threshold are masked wherever they
stand in a text that holds the entity.

Everything is column expressions and grouped counts. Only words of texts that hold a
recurring entity are paired with it, and other texts are only searched for those words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.joins import join_small, join_split
from riskstream.llm.spans import count_of, find_spans, listed, mask, no_spans
from riskstream.session import checkpoint_root

# The look-behinds start each match at the head of its run of characters, where the
# leftmost match starts anyway; long runs are then read once, not once per character.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TERM = r"\p{L}{2,}+"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
KINDS = ["email", "ip", "card", "phone"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def weigh(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weigh), F.lit(0), lambda a, b: a + b)
    return F.length(digits).between(13, 19) & (F.when(F.length(digits).between(13, 19), total % 10) == 0)


def personal_spans(text: Column) -> Column:
    """Spans of the four kinds of entities, by kind, then by position."""
    return F.concat(
        find_spans(text, EMAIL, "email"),
        find_spans(text, IP, "ip", lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}\z")),
        find_spans(text, CARD, "card", _passes_luhn),
        find_spans(text, PHONE, "phone", lambda v: F.length(_digits(v)).between(9, 15)))


def _words(text: Column) -> Column:
    """The lower-case words of a text, those within e-mail addresses aside."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(text, EMAIL, " @ ")), F.lit(TERM), F.lit(0))


def disclosing_terms(texts: DataFrame, mentions: DataFrame, disclosure: float, support: int) -> DataFrame:
    """Return (entity, term) for texts (text_hash, text) and mentions (text_hash, entity, copies).

    Information is judged over all rows, copies of a text included. Besides, a term needs ``support`` different texts with the entity, with other
    neighbours (three words to each side) in at least that many and in half of them: words that
    always have the same neighbours come from one copied passage, which says nothing about the
    entity.
    """
    total = F.lit(float(max(texts.count(), 1)))
    entities = (mentions.groupBy("entity").agg(F.sum("copies").alias("n_entity"), F.count(F.lit(1)).alias("texts"))
                .where(F.col("texts") >= support).drop("texts"))
    held = mentions.join(entities, "entity").checkpoint()
    words = F.col("words")
    placed = F.transform(words, lambda w, i: F.struct(w.alias("term"), F.xxhash64(
        *[F.get(words, i + d) for d in (-3, -2, -1, 1, 2, 3)]).alias("beside")))
    known = (join_small(texts, held.select("text_hash").distinct(), "text_hash", "left_semi")
             .select("text_hash", _words(F.col("text")).alias("words"))
             .select("text_hash", F.explode(placed).alias("w")).groupBy("text_hash", "w.term")
             .agg(F.min("w.beside").alias("beside")))
    together = (known.join(held, "text_hash").groupBy("entity", "n_entity", "term", "beside")
                .agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("rows")).groupBy("entity", "n_entity", "term")
                .agg(F.sum("texts").alias("texts"), F.sum("rows").alias("both"), F.count(F.lit(1)).alias("places"))
                .where((F.col("places") >= support) & (2 * F.col("places") >= F.col("texts"))))
    terms = (texts.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))
    share = (F.log2(F.col("both") * total / (F.col("n_term") * F.col("n_entity")))
             / F.log2(total / F.least(F.col("n_entity"), total / 2)))
    return together.join(terms, "term").where(share >= disclosure).select("entity", "term")


def find_disclosures(docs: DataFrame, key: str = "doc_id", text: str = "text", disclosure: float = 0.85,
                     support: int = 3) -> DataFrame:
    """Return (key, text_hash, personal, terms), one row per row of ``docs``.

    ``personal`` holds the entities' spans and ``terms`` the spans of all words that disclose at
    least the share ``disclosure`` of the information of an entity in the same text, judged by
    ``support`` different texts or more. Null and empty texts have no spans; repeated rows stay
    repeated and get equal spans.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    found = rows.select("key", "text_hash", personal_spans(F.col("text")).alias("personal")).checkpoint()
    entities = F.array_distinct(F.transform("personal", lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))))
    mentions = (found.select("text_hash", F.explode(entities).alias("entity")).groupBy("text_hash", "entity")
                .agg(F.count(F.lit(1)).alias("copies")))
    texts = rows.select("text_hash", "text")
    telling = (disclosing_terms(texts, mentions, disclosure, support).join(mentions, "entity")
               .groupBy("text_hash").agg(F.collect_set("term").alias("telling")).checkpoint())

    def free(w: Column) -> Column:
        # Only e-mail addresses hold letters.
        hidden = F.exists("emails", lambda e: (e["start"] < w["end"]) & (w["start"] < e["end"]))
        return F.array_contains("telling", F.lower(w["value"])) & ~hidden

    spans = (join_small(texts, telling, "text_hash", "inner").withColumn("emails", find_spans(F.col("text"), EMAIL, "email"))
             .select("text_hash", F.filter(find_spans(F.col("text"), TERM, "term"), free).alias("terms"))
             .dropDuplicates(["text_hash"]).checkpoint())
    return join_split(found, spans, "text_hash").select(
        F.col("key").alias(key), "text_hash", "personal", F.coalesce("terms", no_spans()).alias("terms"))


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: float) -> DataFrame:
    """``docs`` with every entity and disclosing term in ``text`` replaced by its kind, such
    as ``[email]``. Null texts stay null; all other columns and repeated rows are kept."""
    spans = find_disclosures(docs, key, text, **options).select(
        F.col(key).alias("_key"), F.col("text_hash").alias("_hash"),
        F.concat("personal", "terms").alias("_spans")).where(F.size("_spans") > 0).dropDuplicates(["_key", "_hash"])
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(F.coalesce(F.col(text), F.lit(""))) == F.col("_hash"))
    masked = F.when(F.col("_spans").isNotNull(), mask(F.col(text), F.col("_spans"))).otherwise(F.col(text))
    return docs.join(spans, same, "left").withColumn(text, masked).select(*docs.columns)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the entities' positions
    and the list of all spans, disclosing terms included."""
    found = find_disclosures(spark.read.parquet(f"{folder}/documents.parquet"))
    count = [count_of(F.col("personal"), k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *count, F.sha2(listed(F.col("personal")), 256).alias("base_sha256"),
                        listed(F.concat("personal", "terms")).alias("spans"),
                        F.size("terms").cast("long").alias("n_terms"))
