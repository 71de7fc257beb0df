"""Find passwords, tokens and keys in texts, with a random forest that removes false finds.

Long runs of letters and digits that are no ordinary words are candidates, as many as a word has,
and so is whatever follows a credential's name, short or long. Rules that seldom err label some of them: known
key formats and values assigned to a credential's name are secrets; numbers, addresses and
words are not. A forest trained on a bounded sample of these findings
then judges every candidate by its length, its character transitions, how much of it a dictionary covers, the path it
stands in and the words beside it. Everything runs as Spark expressions and Spark ML.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.shared import settled, table

FINDINGS = 20_000  # labelled findings to train on, at most
DICTIONARY = 300  # frequent parts of words
SURE = 0.5
MASK = "[secret]"

# A name in front of its value is no value itself.
NAME = r"""(?![A-Za-z_\-]+\d{0,2}\\?["']?[=:](?=["']?[^\s"'=,;&)}\]]))"""
WEB_TOKEN = r"eyJ[A-Za-z0-9_\-]{8,}(?:\.[A-Za-z0-9_\-]+){2,4}"
VALUE = rf"(?<![A-Za-z0-9+/_\-])(?:{WEB_TOKEN}|{NAME}[A-Za-z0-9+/_\-]{{12,}}={{0,2}})"
CREDENTIAL = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|private.?key|credential|bearer|auth)"
# At the end of the text before a value; such a value may have slashes and is still no path.
ASSIGNED = CREDENTIAL + r"""[\w.\-]*\\?["']?\s*[=:]+>?\s*\\?["']?$"""
PATH = r"^[~.]*/|://|\.[A-Za-z]{2,4}$|^www"
# A credential's name and what may stand between it and its value: a sign, or blanks as in "--password value".
NAMED = (
    r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token(?!s)|api.?key|access.?key|private.?key|credential|bearer|(?:pass|auth)(?![a-z]))"
    r"""[\w.\-]{0,40}+\\?["']?(?:\s{0,9}[=:]{1,3}>?\s{0,9}(?:(?i:bearer|basic)\s+)?|\s{1,9}(?:is\s+)?(?![\w.\-]+\\?["']?\s?[=:]))\\?["']?"""
)
# Up to the closing quote; without quotes up to a blank, less the marks of the text around it, or up to the next name.
GIVEN = (
    r"""(?:(?<=")[^\s"]{4,}(?=")|(?<=')[^\s']{4,}(?=')|[^\s"'<>]{4,}?"""
    r"""(?=[,;.)\]}\\]*(?:[\s"'<>]|$)|&[\w.\-]+=|[,;]\\?["']?[\w.\-]+\\?["']?[=:]))"""
)
DIGEST = r"(?i)(sha-?\d*|md5|digest|checksum|commit|revision|uuid|etag)"
# Formats that providers give their keys.
KEY_FORMATS = rf"^({WEB_TOKEN}|AKIA[0-9A-Z]{{16}}|ASIA[0-9A-Z]{{16}}|gh[opsu]_[A-Za-z0-9]{{36}}|xox[abp]-[0-9A-Za-z-]{{20,}}|sk_live_[0-9A-Za-z]{{20,}}|AIza[0-9A-Za-z_-]{{35}})$"

FEATURES = ("length", "digits", "capitals", "changes", "usual", "covered", "path", "named", "digest", "hex")


def candidates(documents: DataFrame) -> DataFrame:
    """(doc_id, word, value, before, after) of each value that is not plainly an ordinary word.

    ``word`` is the value with what touches it, ``before`` ends in the text before the value, ``after`` is the next word.
    """
    # Marks enclose each value; cut at the first one, each part begins with a value and ends with the text before the next.
    parts = F.split(F.regexp_replace("text", f"({NAMED})({GIVEN})|({VALUE})", "$1\x01$2$3\x02"), "\x01")
    told = documents.select("doc_id", F.transform(parts, lambda part: F.struct(
        F.regexp_extract(part, "^([^\x02]+)\x02", 1).alias("value"), F.regexp_extract(part, r"^[^\x02]+\x02(\S{0,64})", 1).alias("behind"),
        F.regexp_extract(part, r"^[^\x02]+\x02\S*\s+(\S{1,64})", 1).alias("after"),
        F.translate(F.substring(part, -160, 160), "\x02", "").alias("end"))).alias("parts"))
    pairs = told.select("doc_id", F.explode(F.arrays_zip(
        F.expr("slice(parts, 2, size(parts))").alias("at"),
        F.expr("slice(parts, 1, size(parts) - 1)").alias("previous"))).alias("pair"))
    found = pairs.select("doc_id", F.concat(F.regexp_extract("pair.previous.end", r"\S*$", 0), "pair.at.value", "pair.at.behind").alias("word"),
                         "pair.at.value", F.substring("pair.previous.end", -48, 48).alias("before"), "pair.at.after")
    return found.where((F.col("value") != "") & ~F.col("value").rlike("^[A-Za-z]?[a-z]+$"))


def share(value: Column, pattern: str) -> Column:
    """The part of a value's characters that the pattern matches."""
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.greatest(F.length(value), F.lit(1))


def overlapping(text: Column | str, size: int) -> Column:
    """All stretches of ``size`` characters, in one pass over the text."""
    return F.regexp_extract_all(text, F.lit(f"(?=({'.' * size}))"), F.lit(1))


def with_features(found: DataFrame, parts: list[str], pairs: dict[str, float]) -> DataFrame:
    """Add what the forest judges by. ``parts`` are frequent parts of words, ``pairs`` frequent neighbouring letters."""
    value, lower = F.col("value"), F.lower("value")
    # Within a word, marks part a value from the names of others.
    near = F.regexp_replace(F.substring("before", -24, 24), r"(?s)^.*[,;&{](?=\S)", "")
    assigned = F.col("before").rlike(ASSIGNED)
    usual = F.create_map(*(F.lit(x) for item in (pairs or {"th": 1.0}).items() for x in item))
    letters = F.transform(overlapping(lower, 2), lambda pair: F.coalesce(usual[pair], F.lit(0.0)))
    return found.withColumns({
        "length": F.length(value).cast("double"),
        "digits": share(value, "[0-9]"),
        "capitals": share(value, "[A-Z]"),
        "changes": F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / F.length(value),
        "usual": F.aggregate(letters, F.lit(0.0), lambda total, x: total + x) / F.length(value),
        "covered": share(lower, "|".join(parts) or "the"),
        "path": F.when(assigned, value.rlike(PATH)).otherwise(F.col("word").rlike(r"[/\\@]|\.\w{2,4}$|^www")).cast("double"),
        "named": (assigned | near.rlike(CREDENTIAL)).cast("double"),
        "digest": F.concat_ws(" ", near, "after").rlike(DIGEST).cast("double"),
        "hex": value.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
    })


def rule_label() -> Column:
    """1 or 0 where a rule is sure of a finding, else null."""
    value, random = F.col("value"), (F.col("digits") > 0.1) & (F.col("digits") < 1)
    return (
        F.when(value.rlike(KEY_FORMATS), 1.0)
        .when((F.col("named") == 1) & random & (F.col("digest") == 0) & (F.col("path") == 0), 1.0)
        .when((F.col("digits") == 1) | F.col("word").rlike(r"@|://") | (F.col("digits") == 0), 0.0)
        .when(F.col("digest") == 1, 0.0)
    )


def frequent_letters(documents: DataFrame) -> tuple[list[str], dict[str, float]]:
    """The most frequent four-letter parts and letter pairs of the words of all documents."""
    words = documents.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    words = settled(words.groupBy("word").agg(F.count("*").alias("times")))

    def counted(size: int, many: int) -> list:
        parts = words.select(F.explode(overlapping("word", size)).alias("part"), "times")
        return parts.groupBy("part").agg(F.sum("times").alias("many")).orderBy(F.desc("many"), "part").limit(many).collect()

    pairs = counted(2, 200)
    return [r["part"] for r in counted(4, DICTIONARY)], {r["part"]: (r["many"] / pairs[0]["many"]) ** 0.5 for r in pairs}


def train(findings: DataFrame) -> RandomForestClassificationModel | None:
    """A forest from labelled findings: ``FEATURES`` and ``label`` (0 or 1). None unless both labels occur."""
    if len({r["label"] for r in findings.groupBy("label").count().collect()}) < 2:
        return None
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=20, maxDepth=6, seed=7)
    return forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(findings))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every whole text: (doc_id, value, probability), one row for each place.

    Reads doc_id and text. Null and blank texts hold none; repeated rows give their findings each. If the
    rules find no secret, or nothing else, to learn from, their own labels decide.
    """
    documents = documents.select("doc_id", "text")
    found = with_features(candidates(documents), *frequent_letters(documents))
    found = settled(found.withColumn("label", rule_label()).drop("before", "after"))
    labelled = found.where("label IS NOT NULL")
    # As many of either kind, so that the rare secrets shape the forest too.
    kinds = [labelled.where(F.col("label") == kind).orderBy(F.xxhash64("value", "doc_id")).limit(FINDINGS // 2) for kind in (0, 1)]
    forest = train(settled(reduce(DataFrame.union, kinds).select("label", *FEATURES)))
    if forest is None:
        judged = found.withColumn("probability", F.coalesce("label", F.lit(0.0)))
    else:
        judged = forest.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found))
        judged = judged.withColumn("probability", vector_to_array("probability")[1])
    return judged.where(F.col("probability") >= SURE).select("doc_id", "value", "probability")


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with each secret replaced by ``MASK``; all rows and columns stay."""
    text, columns = F.col("text"), documents.columns
    hidden = find_secrets(documents).groupBy(F.col("doc_id").alias("secrets_of")).agg(F.collect_set("value").alias("secrets_found"))
    # Longer ones first, as one may be part of another.
    longest = F.reverse(F.array_sort(F.transform("secrets_found", lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    masked = F.aggregate(longest, text, lambda rest, secret: F.replace(rest, secret["v"], F.lit(MASK)))
    joined = documents.join(hidden, F.col("doc_id").eqNullSafe(F.col("secrets_of")), "left")
    return joined.withColumn("text", F.when(F.col("secrets_found").isNull(), text).otherwise(masked)).select(*columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, as digests, so that the report reveals none."""
    found = find_secrets(table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability")
