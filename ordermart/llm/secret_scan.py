"""Find leaked credentials in texts, with a random forest to tell them from lookalikes.

Any long run of key-like characters is a candidate: tokens, but also card numbers,
checksums and e-mail addresses. Shorter runs are candidates where a value is expected:
after an assignment or a word such as "password". A forest trained on labelled
findings sorts them by the candidate's length, how often its characters change kind,
how much of it are dictionary words, the path it was found under, and the words
around it.

The scan is made of DataFrame expressions and Spark ML, with no Python on executors.
The dictionary is the corpus itself: words that make up a millionth of it or more, so
there are a million of them at most.

Where no reviewed findings exist, ``made_up_findings`` writes credentials of several
public formats, and things that look like them, into texts of the corpus. Their labels
come from how they were made, not from what they look like.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored

CANDIDATE = r"[A-Za-z0-9+/_=.@-]{16,}"
#: A value after an assignment in the same word, and one that is the whole word but for quotes and stops.
ASSIGNED_VALUE = r"[=:][\x22\x27\x60]*([^\s\x22\x27\x60,;=:/<>(){}\[\]][^\s\x22\x27\x60,;<>(){}\[\]]{3,})"
WHOLE_VALUE = r"^[\x22\x27\x60(]*([^\s\x22\x27\x60,;<>(){}\[\]]{4,}?)[\x22\x27\x60),;.]*$"
ANNOUNCES = r"(?i)([=:]|(password|passwd|passphrase|passcode|pwd|secret|token|credentials?|key)[\x22\x27\x60]?)$"
TEST_PATH = r"(?i)(^|[/_.-])(tests?|examples?|samples?|mocks?|fixtures?|docs?|vendor|node_modules)([/_.-]|$)"
NEIGHBOURS = 3
NUMERIC = ("length", "changes", "digits", "capitals", "distinct", "dictionary", "depth", "test_path", "quoted", "assigned")


def find_candidates(docs: DataFrame, id_column: str, text_column: str, path_column: str | None) -> DataFrame:
    """Candidates with their context: ``id, at`` (word number), ``candidate, path, before, after, token``."""
    path = F.col(path_column).cast("string") if path_column else F.lit(None).cast("string")
    words = docs.select(F.col(id_column).alias("id"), path.alias("path"), F.split(text_column, r"\s+").alias("words"))
    # "is" or "was" may stand between the name and its value
    hits = F.expr(
        "filter(transform(words, (w, i) -> named_struct('at', i, 'token', w, 'announced', length(w) >= 4 AND i > 0 AND ("
        f"words[i - 1] rlike r'{ANNOUNCES}' OR (words[i - 1] IN ('is', 'was') AND i > 1 AND get(words, i - 2) rlike r'{ANNOUNCES}')))),"
        f" x -> x.announced OR (length(x.token) >= 16 AND x.token rlike r'{CANDIDATE}') OR x.token rlike r'{ASSIGNED_VALUE}')")
    found = words.select("id", "path", "words", F.explode(hits).alias("hit"))
    around = found.select(
        "id", "path", F.col("hit.at").alias("at"), F.col("hit.token").alias("token"), F.col("hit.announced").alias("announced"),
        F.expr(f"slice(words, greatest(hit.at - {NEIGHBOURS}, 0) + 1, least(hit.at, {NEIGHBOURS}))").alias("before"),
        F.expr(f"slice(words, hit.at + 2, {NEIGHBOURS})").alias("after"))
    runs = around.withColumn("long", F.regexp_extract_all("token", F.lit(f"({CANDIDATE})"))).withColumn("short", F.concat(
        F.regexp_extract_all("token", F.lit(ASSIGNED_VALUE)),
        F.when(F.col("announced"), F.regexp_extract_all("token", F.lit(WHOLE_VALUE))).otherwise(F.array().cast("array<string>"))))
    each = runs.withColumn("candidate", F.explode(F.array_distinct(F.expr(
        "concat(long, filter(short, s -> NOT exists(long, l -> contains(l, s) OR contains(s, l))))")))).drop("announced", "long", "short")
    return each.where(F.col("candidate").rlike("[A-Za-z0-9]"))


def _share(pattern: str) -> Column:
    return F.length(F.regexp_replace("candidate", pattern, "")) / F.length("candidate")


def corpus_dictionary(docs: DataFrame, text_column: str = "text", min_share: float = 1e-6) -> DataFrame:
    """The lower-case words that occur twice or more and make up ``min_share`` of all words, at most
    1 / ``min_share`` of them."""
    words = docs.select(F.explode(F.split(F.lower(text_column), r"[^\p{L}\p{N}]+")).alias("word")).where("length(word) >= 3")
    counted = stored(words.groupBy("word").count(), "word-counts")
    total = counted.agg(F.sum("count")).first()[0] or 0
    return stored(counted.where((F.col("count") >= 2) & (F.col("count") >= min_share * total)).select("word"), "dictionary")


def with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's inputs to candidates."""
    numbered = stored(candidates.withColumn("_row", F.monotonically_increasing_id()), "numbered-candidates")
    parts = numbered.select("_row", *candidates.columns, F.explode_outer(F.expr(
        "regexp_extract_all(lower(candidate), '([a-z]{3,})')")).alias("word"))
    covered = F.sum(F.when(F.col("_known"), F.length("word")).otherwise(0)).alias("_covered")
    known = F.broadcast(dictionary.withColumn("_known", F.lit(True)))  # its size is bounded by its share
    frame = parts.join(known, "word", "left").groupBy("_row", *candidates.columns).agg(covered)
    kinds = F.translate("candidate", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "a" * 26 + "A" * 26 + "0" * 10)
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    path = F.coalesce("path", F.lit(""))
    columns = {
        "length": F.length("candidate"),
        "changes": (runs - 1) / F.length("candidate"),
        "digits": _share("[^0-9]"),
        "capitals": _share("[^A-Z]"),
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate"),
        "dictionary": F.col("_covered") / F.length("candidate"),
        "depth": F.size(F.split(path, "/")),
        "test_path": path.rlike(TEST_PATH).cast("int"),
        "quoted": F.col("token").rlike("[\"'`]").cast("int"),
        "assigned": (F.coalesce(F.get(F.reverse("before"), F.lit(0)), F.lit("")).rlike("[=:]$")
                     | F.col("token").rlike("[=:][\"'`]?[A-Za-z0-9]")).cast("int"),
    }
    frame = frame.select(*candidates.columns, *[v.cast("double").alias(k) for k, v in columns.items()])
    clean = "filter(transform({0}, w -> concat('{0}:', regexp_replace(lower(w), '[^a-z]', ''))), w -> length(w) > length('{0}:'))"
    return frame.withColumn("neighbours", F.concat(F.expr(clean.format("before")), F.expr(clean.format("after"))))


#: Sentences with a made-up value: whether it is a credential, the words before it, the value, what follows.
#: ``h`` is a text of 64 random hexadecimal digits, ``m`` one of random letters and digits, ``w`` and ``v`` are words of the text.
EXAMPLES = (
    (1, 'token = "', "substring(h, 1, 40)", '"'),
    (1, "api_key=", "substring(m, 1, 32)", ""),
    (1, 'secret = "', "substring(h, 1, 32)", '"'),
    (1, "key '", "h", "'"),
    (1, "the secret is ", "concat('sk_', substring(m, 1, 24))", "."),
    (1, "aws key ", "concat('AK', upper(translate(substring(h, 1, 18), '0123456789', 'ghijklmnop')))", ""),
    (1, "password: ", "concat(substring(m, 1, 6), '!', substring(m, 7, 4))", ""),
    (1, "with credentials '", "base64(unhex(h))", "'"),
    (1, "passwd = ", "concat(initcap(w), substring(m, 1, 3), '#')", ";"),
    (0, "card ", "translate(substring(h, 1, 16), 'abcdef', '123456')", ""),
    (0, "write to ", "concat(w, '.', v, '@', v, 'mail.example.org')", " soon"),
    (0, "see https://", "concat('www.', w, '.org/', v, '/', w)", "."),
    (0, "the file sum is ", "substring(h, 1, 40)", " as listed"),
    (0, "commit ", "substring(h, 1, 40)", " by"),
    (0, "the ", "concat(initcap(w), v, w)", ""),
    (0, "and ", "concat(v, w, v, w)", "."),
    (0, "password ", "w", " and"),
    (0, "name = ", "w", ","),
    (0, "total: ", "concat(translate(substring(h, 1, 4), 'abcdef', '123456'), '.50')", ""),
    (0, "call ", "concat('+49-', translate(substring(h, 1, 4), 'abcdef', '123456'), '-', translate(substring(h, 5, 8), 'abcdef', '123456'))", ""),
)


def made_up_findings(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str | None = None,
    examples: tuple = EXAMPLES, max_texts: int = 8_000,
) -> DataFrame:
    """Labelled findings for training, one or more in each of up to ``max_texts`` texts, chosen by hash.

    Every chosen text gives one of the ``examples``, between its own last and first words. Texts without two words are not used.
    """
    # about twice as many texts as needed, by hash, so that no task has to sort more than that
    share = min(1.0, 2 * max_texts / max(docs.count(), 1))
    picked = docs.where(F.pmod(F.xxhash64(F.lit("finding"), id_column), F.lit(1 << 30)) < int(share * (1 << 30)))
    path = F.col(path_column).cast("string") if path_column else F.lit(None).cast("string")
    usable = picked.select(F.col(id_column).alias("id"), path.alias("path"), F.expr(
        f"regexp_extract_all({text_column}, '(\\\\p{{L}}{{4,}})')").alias("words")).where("id IS NOT NULL AND size(words) >= 2")
    chosen = usable.select(
        "id", "path", F.sha2(F.concat(F.lit("finding "), F.col("id").cast("string")), 256).alias("h"),
        F.lower(F.element_at("words", 1)).alias("w"), F.lower(F.element_at("words", -1)).alias("v"),
        F.array_join(F.expr("slice(words, greatest(size(words) - 4, 1), 5)"), " ").alias("last"),
        F.array_join(F.slice("words", 1, 3), " ").alias("first"),
    ).orderBy("h").limit(max_texts)
    parts = chosen.withColumn("m", F.translate(F.base64(F.unhex("h")), "+/=", ""))
    kinds = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(before).alias("lead"), F.expr(value).alias("value"), F.lit(after).alias("tail"))
                      for label, before, value, after in examples])
    written = parts.withColumn("made", F.element_at(kinds, (F.pmod(F.xxhash64("h"), F.lit(len(examples))) + 1).cast("int")))
    texts = stored(written.select("id", "path", "made.label", "made.value", F.concat(
        "last", F.lit(" "), "made.lead", "made.value", "made.tail", F.lit(" "), "first").alias("text")), "made-up-findings")
    found = find_candidates(texts, "id", "text", "path")
    labels = texts.select("id", "label", "value")
    return found.join(labels, "id").where("contains(value, candidate) OR contains(candidate, value)").drop("value")


def fit_forest(
    labelled: DataFrame, label_column: str = "label", max_findings: int = 20_000, trees: int = 40, seed: int = 7,
) -> PipelineModel | None:
    """Train on labelled candidates that carry features; at most ``max_findings`` of
    them, chosen by hash. Labels are 1 for a real credential, 0 for a false alarm.
    Without findings of both kinds there is no model."""
    rows = labelled.where(F.col(label_column).isin(0, 1)).withColumn("label", F.col(label_column).cast("double"))
    sample = stored(rows.orderBy(F.xxhash64("candidate", "id", "at")).limit(max_findings).select("label", "neighbours", *NUMERIC), "findings")
    if sample.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="neighbours", outputCol="words", numFeatures=256, binary=True),
        VectorAssembler(inputCols=[*NUMERIC, "words"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, featureSubsetStrategy="onethird"),
    ]).fit(sample)


def scan_secrets(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Every candidate in ``docs`` with its probability of being a credential.

    ``labelled`` holds reviewed findings as ``find_candidates`` returns them, with a
    ``label``; without it, made-up ones are used. Columns: ``id, at, candidate, score,
    is_secret``; ``at`` is the number of the word. Null and empty texts have no
    candidates, repeated rows are scanned once each, and a null path counts as an
    unknown one. If the labels are all of one kind, or there are none, nothing can be
    ruled out: every candidate counts as a secret and its score is null.
    """
    dictionary = corpus_dictionary(docs, text_column)
    if labelled is None:
        labelled = made_up_findings(docs, id_column, text_column, path_column)
    model = fit_forest(with_features(labelled, dictionary))
    found = find_candidates(docs, id_column, text_column, path_column)
    if model is None:
        return found.select("id", "at", "candidate", F.lit(None).cast("double").alias("score"), F.lit(True).alias("is_secret"))
    scored = model.transform(with_features(found, dictionary))
    score = vector_to_array("probability")[1]
    return scored.select("id", "at", "candidate", score.alias("score"), (score >= threshold).alias("is_secret"))
