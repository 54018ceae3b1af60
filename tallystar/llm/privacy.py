"""Removal of personal data and of the terms that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.store import keep, read_texts, texts_of

# A match starts where the characters before it cannot belong to it, and never
# gives back what it took; both find the same matches in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
LEAST_LETTERS = 3
# Words on either side of an entity that count as beside it.
NEAR_WORDS = 8
NEAR_CHARS = 160
# Share of an entity's information content that a term discloses when it is generalised, and when it is removed.
GENERALISE_AT, REMOVE_AT = 0.8, 0.95

SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


# What a text must hold before its matches are worth locating.
HINTS = PATTERNS | {"card": r"[0-9](?:[\x20-]?[0-9]){15,}+"}


def located(text: Column, pattern: str | Column, hint: str | Column) -> Column:
    """Matches with their positions (code points, end exclusive) and the words next to them."""
    # The text between the matches gives their positions.
    gaps, matches = F.split(text, F.lit(pattern), -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    n = F.size(matches)
    steps = F.arrays_zip(matches.alias("value"), F.slice(gaps, 1, n).alias("before"), F.slice(gaps, 2, n).alias("after"))
    add = lambda done, step: F.struct(
        F.array_append(
            done["spans"],
            F.struct(
                (done["at"] + F.length(step["before"])).alias("start"),
                (done["at"] + F.length(step["before"]) + F.length(step["value"])).alias("end"),
                step["value"].alias("value"),
                F.regexp_extract(F.substring(step["before"], -NEAR_CHARS, NEAR_CHARS), rf"(?:\s\S*+){{0,{NEAR_WORDS}}}$", 0).alias("before"),
                F.regexp_extract(F.substring(step["after"], 1, NEAR_CHARS), rf"^(?:\S*+\s){{0,{NEAR_WORDS}}}", 0).alias("after"),
            ),
        ).alias("spans"),
        (done["at"] + F.length(step["before"]) + F.length(step["value"])).alias("at"),
    )
    start = F.struct(F.array().cast(SPAN).alias("spans"), F.lit(0).alias("at"))
    found = F.aggregate(steps, start, add, lambda done: done["spans"])
    return F.when(F.rlike(text, F.lit(hint)), found).otherwise(F.array().cast(SPAN))


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match holds up: parts of an address, digits and checksum of a card, digits of a phone number."""
    if kind == "ip":
        number = lambda part: F.regexp_replace(part, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda part: (F.length(number(part)) <= 3) & (F.coalesce(number(part).try_cast("int"), F.lit(0)) <= 255))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        digit = lambda n: F.substring(digits, -n, 1).cast("int") * F.when(n % 2 == 0, 2).otherwise(1)
        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda done, n: done + digit(n) - F.when(digit(n) > 9, 9).otherwise(0))
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def find_spans(texts: DataFrame) -> DataFrame:
    """Personal data in every text: ``doc_id``, ``version`` (a hash of the text), ``spans`` by kind, then position, and the ``words`` of texts that may have any."""

    def spans_of(kind: str) -> Column:
        valid = F.filter(located(F.col("text"), PATTERNS[kind], HINTS[kind]), lambda span: is_valid(kind, span["value"]))
        return F.transform(valid, lambda span: F.struct(F.lit(kind).alias("kind"), *(span[name].alias(name) for name in ("start", "end", "value", "before", "after"))))

    words = F.when(F.rlike("text", F.lit("[@+0-9]")), F.split(outside_addresses(F.col("text")), r"[^\p{L}\p{N}]+"))
    return texts.select("doc_id", F.xxhash64("text").alias("version"), F.concat(*map(spans_of, PATTERNS)).alias("spans"), words.alias("words"))


def outside_addresses(text: Column) -> Column:
    """The text without e-mail addresses, lower-cased."""
    return F.lower(F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text))


def text_terms(text: Column) -> Column:
    """The different words of a text outside e-mail addresses, lower-cased."""
    return F.filter(F.array_distinct(F.split(outside_addresses(text), r"[^\p{L}]+")), lambda word: F.length(word) >= LEAST_LETTERS)


def same_text(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.version") == F.col(f"{b}.version"))


def revealing_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Terms that disclose an entity in whose documents they occur: ``term`` and the highest ``disclosure``.

    That is the pointwise mutual information of the two over all documents, as
    a share of the entity's own information content: 1 when every document with
    the term has the entity. How many do is estimated from all but one of them,
    as copies of a text count once, and from one more at the rate of all terms
    beside, or further from, entities of the kind. So a pair seen once is judged
    by how well such pairs hold elsewhere.
    """
    documents = max(1, texts.count())
    words_of = lambda column: F.split(F.lower(column), r"[^\p{L}]+")
    span = found.select("doc_id", "version", F.explode("spans").alias("span")).select("doc_id", "version", "span.*")
    entities = span.groupBy("doc_id", "version", "kind", "value").agg(
        F.min(F.xxhash64("before")).alias("before"), F.min(F.xxhash64("after")).alias("after"), F.array_distinct(F.flatten(F.collect_list(words_of(F.concat_ws(" ", "before", "after"))))).alias("beside")
    )
    entities = keep(entities, "entities")
    sizes = entities.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("with_entity")).where(F.col("with_entity") < documents)
    # A term in more documents than this cannot disclose enough, so its pairs need not be made.
    most = F.col("with_entity") * (1 + F.pow(documents / F.col("with_entity"), F.lit(1 - GENERALISE_AT)))
    entities = entities.join(sizes, ["kind", "value"]).withColumn("most", most)
    terms = texts.select(F.explode(text_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    placed = F.transform("words", lambda word, n: F.struct(word.alias("term"), F.get("words", n - 1).alias("previous"), F.get("words", n + 1).alias("next")))
    held = found.where(F.size("spans") > 0).select("doc_id", "version", F.explode(placed).alias("word")).select("doc_id", "version", "word.*")
    held = held.groupBy("doc_id", "version", "term").agg(F.max("previous").alias("previous"), F.max("next").alias("next")).join(terms, "term")
    pairs = held.alias("t").join(entities.alias("e"), same_text("t", "e") & (F.col("with_term") <= F.col("most")))
    pairs = keep(
        pairs.groupBy("kind", "value", "term", "with_term", "with_entity").agg(
            F.count(F.lit(1)).alias("both"),
            # Copies, also edited ones, agree on some side of the entity or of the term.
            (F.greatest(F.lit(1), F.least(*(F.size(F.collect_set(side)) for side in ("before", "after", "previous", "next")))) - 1).alias("again"),
            F.max(F.array_contains("beside", F.col("term"))).alias("near"),
        ),
        "terms-with-entities",
    )
    without = F.col("with_term") - F.col("both")
    usual = pairs.groupBy("kind", "near").agg((F.sum("again") / (F.sum(F.col("again") + without) + 1)).alias("usual"))
    rate = (F.col("again") + F.col("usual")) / (F.col("again") + without + 1)
    disclosure = 1 + F.log(rate) / F.log(documents / F.col("with_entity"))
    judged = pairs.join(F.broadcast(usual), ["kind", "near"]).select("term", disclosure.alias("disclosure"))
    return judged.where(F.col("disclosure") >= GENERALISE_AT).groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data and the terms that give it away, for every row of ``docs``.

    Returns ``doc_id``, ``version`` (a hash of the text), ``spans`` (emails,
    internet addresses, card and phone numbers) and ``terms``, each with
    ``start`` and ``end`` in code points. A term is a word that the corpus shows
    almost only in documents with such a span; it is found wherever it occurs,
    also in other documents. A null text counts as empty and has no spans.
    """
    texts = texts_of(docs)
    found = keep(find_spans(texts), "personal-data")
    revealing = keep(revealing_terms(texts, found), "revealing-terms")
    versions = texts.withColumn("version", F.xxhash64("text"))
    holding = versions.select("doc_id", "version", F.explode(text_terms(F.col("text"))).alias("term")).join(revealing, "term")
    holding = keep(holding.groupBy("doc_id", "version").agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("revealing")), "texts-with-terms")
    any_term = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("revealing"), "|"), F.lit(r")(?!\p{L})"))
    places = F.transform(
        located(F.col("text"), any_term, any_term), lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), F.element_at("revealing", F.lower(w["value"])).alias("disclosure"))
    )
    terms = versions.alias("v").join(holding.alias("h"), same_text("v", "h")).select("v.doc_id", "v.version", places.alias("found_terms")).dropDuplicates(["doc_id", "version"])
    joined = found.alias("f").join(terms.alias("t"), same_text("f", "t"), "left")
    apart = lambda term: ~F.exists("spans", lambda span: (span["start"] < term["end"]) & (term["start"] < span["end"]))
    none = F.array().cast("array<struct<start:int,end:int,disclosure:double>>")
    return joined.select("f.doc_id", "f.version", "spans", F.filter(F.coalesce("found_terms", none), apart).alias("terms"))


def sanitise(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with personal data in ``text`` replaced by its kind in brackets.

    Terms that give it away become ``[TERM]``, or go if they disclose nearly
    all. Overlapping spans are replaced as one. A null text stays null.
    """
    found = personal_data(docs).where("size(spans) > 0 or size(terms) > 0").dropDuplicates(["doc_id", "version"]).alias("found")
    rows = docs.alias("docs")
    joined = rows.join(found, F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64("docs.text") == F.col("found.version")), "left")
    token = lambda start, end, put: F.struct(start.alias("start"), end.alias("end"), put.alias("put"))
    spans = F.transform("found.spans", lambda s: token(s["start"], s["end"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
    terms = F.transform("found.terms", lambda t: token(t["start"], t["end"], F.when(t["disclosure"] >= REMOVE_AT, "").otherwise("[TERM]")))
    text = F.col("docs.text")
    put = lambda done, s: F.struct(
        F.when(s["start"] < done["at"], done["text"]).otherwise(F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), s["put"])).alias("text"),
        F.greatest(done["at"], s["end"]).alias("at"),
    )
    clean = F.aggregate(
        F.sort_array(F.concat(spans, terms)), F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), put, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    )
    return joined.select(*(F.when(F.col("found.version").isNull(), text).otherwise(clean).alias(name) if name == "text" else F.col(f"docs.`{name}`") for name in docs.columns))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    places = lambda spans, kind: F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string")))
    base = places("spans", lambda s: s["kind"])
    terms = places("terms", lambda s: F.lit(TERM))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(read_texts(spark, root)).select(
        "doc_id", *map(count, PATTERNS), F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(base, terms), ",").alias("spans")
    )
