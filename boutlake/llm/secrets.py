"""Secret scans: wide patterns find candidates, a random forest drops the false ones.

Candidates are long runs of key-like characters, values assigned to a
credential's name, passwords in URLs, and private-key blocks.  Most long runs are harmless words,
numbers or paths, so a random forest judges each one by its length, its
changes between character classes, the share of its letters that dictionary
words cover, its likeness to a path, and the words beside it.

The forest learns from labelled findings.  ``label_findings`` labels the clear
cases of the scanned documents themselves: values in a known provider format or
assigned to a credential's name are secrets; plain words, numbers and paths are
not.  It is fitted on all of these, and both labels weigh the same in total.
Every other candidate is then judged; clear secrets always stay
findings, as a forest that learned from long keys would drop short passwords.
The dictionary is counted over the whole of all texts.

Everything runs as DataFrame expressions and MLlib.  Texts are only scanned,
never shuffled, by the search itself.

Defined results: a null or empty text has no findings.  Passwords and other
assigned values have at least six characters.  If one of the labels
has no example, no forest can be fitted: candidates without a label then stay.  Equal values in a document are separate findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.llm.common import boxed, read, staged, words

#: Characters that keys are written in.
KEY_LIKE = r"[A-Za-z0-9+/_\-]"
#: Names under which credentials are stored, with what stands before them in
#: names such as DB_PASSWORD or clientSecret, and the assignment that follows.
ASSIGNED = (
    rf"(?<!{KEY_LIKE}){KEY_LIKE}*(?:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
    r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
)
#: What stands before the password in a URL such as https://user:password@host.
URL_USER = r"://[^\s/?#:@\"'<>]*:"
#: A block of any length, up to the next END line; another BEGIN line ends the
#: search.  Possessive repeats keep the matcher's stack flat.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:[^-]|-(?!----(?:BEGIN|END) ))*+"
    r"-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
)
CANDIDATE = rf"(?i)(?:(?:{ASSIGNED})?{PRIVATE_KEY}|{ASSIGNED}[^\s\"'<>]{{6,}}|{URL_USER}[^\s/?#\"'<>]{{6,}}(?=@)|{KEY_LIKE}{{16,}})"
#: Values that providers issue in a format of their own.
KNOWN_FORMAT = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|-----BEGIN .*)"

TREES = 30
DEPTH = 8
#: Slots that the two neighbouring words are hashed into.
WORD_SLOTS = 16
#: A dictionary word stands at least so many times in the texts.
DICTIONARY_USES = 3
REPLACEMENT = "[SECRET]"


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id``, ``start`` (characters before it),
    ``value``, whether it was ``assigned`` to a credential's name or a URL's
    user, and the text to its ``left`` and ``right``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        "doc_id", F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"), F.split(text, CANDIDATE).alias("between")
    ).filter(F.size("found") > 0)
    between = F.col("between")
    sizes = F.transform("found", lambda v, i: F.length(v) + F.length(F.get(between, i)))
    ends = F.aggregate(
        sizes, F.array().cast("array<int>"), lambda acc, n: F.concat(acc, F.array(n + F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0))))
    )
    found = found.select("doc_id", "found", "between", ends.alias("ends"))
    # Each candidate sees the last characters before it and the first after it.
    one = F.transform(
        "found",
        lambda v, i: F.struct(
            v.alias("match"), F.get("ends", i).alias("end"), F.right(F.get("between", i), F.lit(60)).alias("left"),
            F.left(F.get("between", i + 1), F.lit(60)).alias("right"),
        ),
    )
    rows = found.select("doc_id", F.explode(one).alias("c")).select("doc_id", "c.*")
    value = F.regexp_replace("match", rf"(?i)^(?:{ASSIGNED}|{URL_USER})", "")
    rows = rows.withColumn("value", value).withColumn("assigned", F.length("value") < F.length("match"))
    return rows.select(
        "doc_id", (F.col("end") - F.length("value")).cast("long").alias("start"), "value", "assigned",
        F.when(F.col("assigned"), F.col("match")).otherwise(F.col("left")).alias("left"), "right",
    )


def label_findings(candidates: DataFrame) -> DataFrame:
    """``candidates`` with ``label``: 1 for clear secrets, 0 for clearly
    harmless values, null where neither rule applies."""
    v = F.col("value")
    mixed = v.rlike("[0-9]") & v.rlike("[A-Za-z]")
    secret = v.rlike(KNOWN_FORMAT) | (F.col("assigned") & mixed)
    harmless = ~F.col("assigned") & (~v.rlike("[0-9]") | ~v.rlike("[A-Za-z]") | v.rlike("^/?([a-z_-]+/)+[a-z0-9_-]*$"))
    return candidates.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0))


def dictionary(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Letter runs of the candidates that are words of the language: each stands
    several times as a word of its own in the texts of ``docs``.  Where it stands
    there as the value of a credential, it doesn't count."""
    runs = candidates.select(F.explode(F.array_distinct(_runs(F.col("value")))).alias("word")).distinct()
    plain = docs.select(F.explode(words(F.lower("text"))).alias("word")).filter(F.col("word").rlike("^[a-z]{3,}$"))
    alone = F.col("left").rlike(r"\s[A-Za-z]{3,}$") & F.col("right").rlike(r"^(\s|$)")
    assigned = candidates.filter(F.col("assigned") & alone).select(F.lower("value").alias("word"))
    uses = plain.groupBy("word").agg(F.count(F.lit(1)).alias("n")).union(assigned.groupBy("word").agg(-F.count(F.lit(1))))
    return uses.join(runs, "word", "left_semi").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= DICTIONARY_USES).select("word")


def _runs(value: Column) -> Column:
    return F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), F.lit(0))


def with_features(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """``candidates`` with the vector ``features``; ``known`` is the dictionary."""
    v, n = F.col("value"), F.length("value")
    # Equal values are covered alike, so each is looked up once.
    covered = (
        candidates.select("value").distinct().select("value", F.explode(_runs(v)).alias("word"))
        .join(known.withColumnRenamed("word", "known"), F.col("word") == F.col("known"), "left")
        .groupBy("value").agg(F.sum(F.when(F.col("known").isNotNull(), F.length("word")).otherwise(0)).alias("covered"))
    )
    rows = candidates.join(covered, "value", "left")
    changes = F.size(F.regexp_extract_all(v, F.lit(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"), F.lit(0)))
    before = F.regexp_extract(F.lower("left"), r"([\p{L}_]+)[^\p{L}_]*$", 1)
    after = F.regexp_extract(F.lower("right"), r"^[^\p{L}_]*([\p{L}_]+)", 1)
    slot = lambda word, i: F.when(F.pmod(F.hash(word), F.lit(WORD_SLOTS)) == i, 1.0).otherwise(0.0)
    numbers = [
        n, changes / n, F.length(F.regexp_replace(v, "[^0-9]", "")) / n, F.length(F.regexp_replace(v, "[^A-Z]", "")) / n,
        F.length(F.regexp_replace(F.lower(v), "[^aeiou]", "")) / n, F.coalesce(F.col("covered"), F.lit(0)) / n,
        F.length(F.regexp_replace(v, "[^/]", "")), F.col("left").rlike(r"[/.]$").cast("int"), F.col("right").rlike(r"^[/.]\w").cast("int"),
        F.col("left").rlike(r"[=:][\s\"']*$").cast("int"), F.col("assigned").cast("int"),
    ]
    numbers += [slot(before, i) for i in range(WORD_SLOTS)] + [slot(after, i) for i in range(WORD_SLOTS)]
    return rows.withColumn("features", array_to_vector(F.array(*[x.cast("double") for x in numbers]))).drop("covered")


def fit(findings: DataFrame) -> RandomForestClassificationModel | None:
    """Random forest on all labelled findings (``features``, ``label``); None if
    one of the labels has no example."""
    known = findings.filter("label IS NOT NULL")
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None
    weight = F.when(F.col("label") == 1, 1.0).otherwise(sizes[1.0] / sizes[0.0])
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, weightCol="weight").fit(known.select("features", "label", weight.alias("weight")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``value`` and ``score`` of every secret."""
    candidates = staged(label_findings(find_candidates(docs)), "secret_candidates")
    judged = staged(with_features(candidates, dictionary(docs, candidates)), "secret_features")
    model = fit(judged)
    if model is None:
        judged = judged.withColumn("score", F.coalesce("label", F.lit(0.5)))
    else:
        score = F.when(F.col("label") == 1, 1.0).otherwise(vector_to_array("probability")[1])
        judged = model.transform(judged).withColumn("score", score)
    return judged.filter("score >= 0.5").select("doc_id", "start", "value", "score")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced where it was found; other
    columns and all rows stay as they are.  Ids may repeat or be null, so rows are
    written with a key of their own first."""
    rows = staged(boxed(docs, F.monotonically_increasing_id().alias("key")), "scanned_documents")
    found = find_secrets(rows.select(F.col("key").alias("doc_id"), "row.text"))
    place = F.struct("start", F.length("value").cast("long").alias("length"))
    places = found.groupBy(F.col("doc_id").alias("found_in")).agg(F.sort_array(F.collect_list(place)).alias("places"))
    # The text between two secrets starts where the first one ends.
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("places", lambda p: p["start"] + p["length"]))
    starts = F.concat(F.transform("places", lambda p: p["start"]), F.array(F.length("row.text").cast("long")))
    kept = F.zip_with(ends, starts, lambda a, b: F.substring(F.col("row.text"), (a + 1).cast("int"), (b - a).cast("int")))
    clean = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(F.array_join(kept, REPLACEMENT))
    joined = rows.join(staged(places, "secret_places"), F.col("key") == F.col("found_in"), "left")
    return joined.select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and score of every secret in the documents."""
    found = find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "start", F.length("value").cast("long").alias("length"), "score")
