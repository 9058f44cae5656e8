"""Credentials in texts: pattern candidates, cleared of false positives by a random forest.

Any long run of characters with digits in it is a candidate, and so is any value
assigned to a name such as "password", whatever its form. Most are harmless:
addresses, numbers, file names, checksums. A random forest tells them apart by
the candidate's length, how often its characters change kind, how much of it is
dictionary words, the path of the file, and the words before it. It is trained
on labelled findings. Where none are given, findings whose kind is plain from
their form are labelled by rule, and the forest decides the rest.

All work is done by DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import run_dir

# What stands in front of a value that is assigned to a credential: its name, perhaps a type, the sign, perhaps a scheme.
NAME = (
    r"(?i:token|secret(?!ar)|passw(?:or)?d|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential"
    r"|auth(?!or(?!i[sz])|entic)|bearer)[A-Za-z0-9_.-]{0,32}")
SCHEME = r"(?i:bearer|basic|token)[ \t]{1,4}"
ASSIGNED = (
    NAME + r"""\\?["'`]?[\])]?[ \t]{0,32}(?::[ \t]{0,4}[A-Za-z][\w.\[\]]{0,31}[ \t]{1,4}(?==))?(?::=|={1,3}>?|:)[ \t]{0,32}"""
    rf"(?:{SCHEME})?")
# Nearly every place fails this short look back, which spares the long one.
SIGN = rf"(?<=[=:>][ \t]{{0,32}}(?:{SCHEME})?\\?[\"'`]?)"
# A quoted value reaches to the same quote on its line.
QUOTED = rf"""(?<=[=:> \t](\\?["'`])){SIGN}(?<={ASSIGNED}\\?["'`])(?:(?!\1)(?:\\.|[^\\\n]))++(?=\1)"""
# Any other ends at white space, at closing punctuation, and where a next name is assigned.
UNQUOTED = (
    rf"""(?<=[=:> \t"'`])(?![ \t]){SIGN}(?<={ASSIGNED}\\?["'`]?)(?![=>]|(?<=:):|\\?["'`]|{SCHEME}|[A-Za-z][\w.\[\]]{{0,31}}[ \t]{{1,4}}=[ \t])"""
    r"""(?:[^\s"'`,;&)}\]\\]|["'`,;&)}\]\\](?![\s"'`,;&)}\]\\]|\z|[A-Za-z_][\w.-]{0,31}[=:]))++""")
# Runs of 16 or more characters that credentials are made of, with a digit among the first 64.
RUN_START = r"(?<![A-Za-z0-9_+/=.@%~-])(?=[A-Za-z_+/=.@%~-]{0,64}[0-9])(?=[A-Za-z0-9_+/=.@%~-]{16})"
# A name that a run begins with is no part of the value; without a known word it must not look like a credential itself.
LEADING_NAME = (
    rf"(?:[A-Za-z0-9_.-]{{1,15}}|[A-Za-z_.-]{{16,64}}|[A-Za-z0-9_.-]{{0,64}}{NAME})=(?=[A-Za-z0-9_+/.@%~-])")
LONG_RUN = (
    rf"(?:{RUN_START}(?!{LEADING_NAME})|(?<==)(?<={RUN_START}{LEADING_NAME}))"
    rf"(?:[A-Za-z0-9_+/.@%~-]++|=(?![A-Za-z0-9_+/.@%~-])|=(?<!{NAME}=))++")
CANDIDATE = f"{QUOTED}|{UNQUOTED}|{LONG_RUN}"
BEFORE_CHARACTERS = 48
FOREST_TREES, FOREST_DEPTH = 40, 8
LABELLED_MOST = 50_000
MASK = "<credential>"

CREDENTIAL_WORDS = "token|secret|passw(or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth|bearer"
DIGEST_WORDS = "sha1|sha256|sha512|md5|checksum|digest|commit|etag|uuid|revision|version"
SAMPLE_PATHS = "test|example|sample|fixture|mock|docs?/"
# Common words of identifiers, addresses and file names.
DICTIONARY = (
    "about access account admin alpha api app archive auth base beta build cache class client cloud code com common "
    "config content core data date default demo dev docs download email error example file files final first foo func "
    "get git hash home host html http https image img index info input item job json key lib link list local log login "
    "mail main map master mock model module name net new node number object old org output page password path port post "
    "private prod product project public query read release report request response root sample script search secret "
    "section server service session set site source src stage start static status store string style system table tag "
    "temp test text time title token type update upload url user users util value version view web www xml your"
).split()

FEATURES = [
    "length", "changes", "digit_share", "distinct_share", "dictionary_share", "sample_path", "credential_before",
    "digest_before", "assigned",
]


def find_candidates(df: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Every candidate of every whole text, as (key, ordinal, start, value, before, path).

    ordinal counts a text's candidates from 0, start is the candidate's place
    in characters from 0, before is the text in front of it, and path is that
    of the file, if the table has one. Texts without a candidate and null texts
    give no row.
    """
    found = df.select(
        df[key].alias("key"), df[text].alias("body"),
        (df[path].cast("string") if path else F.lit(None).cast("string")).alias("path"),
    ).where(F.col("body").rlike(CANDIDATE))
    parts = found.select(
        "key", "path", F.regexp_extract_all("body", F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.split("body", CANDIDATE, -1).alias("between"))
    # Candidates and the stretches between them follow each other, which gives each its place.
    each = parts.select(
        "key", "path", "values", "between",
        F.aggregate(
            F.arrays_zip("values", "between"), F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda seen, x: F.struct(
                (seen["at"] + F.length(x["between"]) + F.coalesce(F.length(x["values"]), F.lit(0))).alias("at"),
                F.concat(seen["starts"], F.array(seen["at"] + F.length(x["between"]))).alias("starts")),
        )["starts"].alias("starts"))
    rows = each.select("key", "path", F.posexplode(F.arrays_zip(
        "values", "between", "starts", F.concat(F.array(F.lit("")), "values").alias("last"))).alias("ordinal", "x"))
    # A name at the end of a path belongs to the candidate before; it still counts as what precedes its value.
    before = F.concat(F.when(F.startswith("x.between", F.lit("=")), F.col("x.last")).otherwise(""), F.col("x.between"))
    return rows.where("x.values is not null").select(
        F.col("key").alias(key), "ordinal", F.col("x.starts").alias("start"), F.col("x.values").alias("value"),
        F.right(before, F.lit(BEFORE_CHARACTERS)).alias("before"), "path")


def with_features(candidates: DataFrame) -> DataFrame:
    """Add the FEATURES of each candidate."""
    kinds = F.translate("value", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A" * 26)
    kinds = F.translate(kinds, "abcdefghijklmnopqrstuvwxyz", "a" * 26)
    kinds = F.translate(kinds, "0123456789", "0" * 10)
    length = F.length("value")
    words = F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))
    known = F.aggregate(
        F.filter(words, lambda w: w.isin(DICTIONARY)), F.lit(0), lambda total, w: total + F.length(w))
    return candidates.withColumns({
        "length": length,
        # Runs of one kind of character, over the length.
        "changes": F.length(F.regexp_replace(kinds, r"(.)\1*", "x")) / length,
        "digit_share": F.length(F.regexp_replace("value", "[^0-9]", "")) / length,
        "distinct_share": F.size(F.array_distinct(F.split("value", ""))) / length,
        "dictionary_share": known / length,
        "sample_path": F.coalesce(F.lower("path").rlike(SAMPLE_PATHS), F.lit(False)).cast("int"),
        "credential_before": F.lower("before").rlike(CREDENTIAL_WORDS).cast("int"),
        "digest_before": F.lower("before").rlike(DIGEST_WORDS).cast("int"),
        "assigned": F.col("before").rlike(rf"""[=:]>?\s*(?:{SCHEME})?\\?["'`]?$""").cast("int"),
    })


def plain_labels(featured: DataFrame) -> DataFrame:
    """Add `label` to the findings whose kind is plain from their form: 1 credential, 0 none, null undecided."""
    value, before = F.col("value"), F.col("before")
    named = (F.col("credential_before") == 1) & (F.col("assigned") == 1) & (F.col("sample_path") == 0)
    # A sign or quote right in front marks a literal; after ": " a short word is as likely to be prose.
    literal = before.rlike(r"""[="'`]$""") & ~value.rlike(r"\s")
    prose = ~literal & value.rlike(r"^\p{L}{1,11}[.!?]*$") & ~F.lower(before).rlike(r"(passw(or)?d|passphrase|pwd|key)\W*$")
    number = value.rlike(r"^[0-9.+/-]+$")
    address = value.rlike(r"^[^@]+@[^@]+\.[a-z]+$|^(https?:)?//|^[a-z_/-]+\.[a-z]{2,4}[0-9]?$")
    placeholder = value.rlike(r"^\$?\{.*\}$|^<.*>?$|^[A-Za-z_.]+\(|^(?i:true|false|null|none|nil|yes|no)$")
    worded = (F.col("dictionary_share") > 0.5) | (F.col("distinct_share") * F.col("length") < 10) & (F.col("distinct_share") < 0.2)
    digest = (F.col("digest_before") == 1) & (F.col("credential_before") == 0)
    mixed = (F.col("changes") > 0.2) & (F.col("digit_share") > 0.1)
    return featured.withColumn(
        "label", F.when(address | number & ~(named & literal) | placeholder | prose | worded | digest, 0.0)
        .when(named & ~number & (mixed | literal), 1.0))


def train_forest(findings: DataFrame, seed: int = 1) -> RandomForestClassificationModel | None:
    """Fit the forest on labelled findings with FEATURES; None unless both labels occur.

    At most about LABELLED_MOST findings of each label are used, drawn by hash.
    """
    labelled = findings.where("label is not null")
    counts = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    unit = F.shiftrightunsigned(F.xxhash64("value", "before"), 11) / F.lit(float(1 << 53))
    drawn = labelled.where(unit < F.when(F.col("label") == 1, LABELLED_MOST / counts[1.0]).otherwise(
        LABELLED_MOST / counts[0.0]))
    # Rare credentials weigh as much as the many harmless findings.
    weighted = drawn.withColumn("weight", F.when(F.col("label") == 1, 1.0 / min(counts[1.0], LABELLED_MOST)).otherwise(
        1.0 / min(counts[0.0], LABELLED_MOST)))
    forest = RandomForestClassifier(
        numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, weightCol="weight", seed=seed, featureSubsetStrategy="sqrt")
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(weighted))


def scan_credentials(
    df: DataFrame, labelled: DataFrame | None = None, key: str = "doc_id", text: str = "text", path: str | None = None
) -> DataFrame:
    """Every candidate with the forest's probability that it is a credential, and the verdict.

    labelled: (value, before, path, label 0 or 1) of reviewed findings; without
    it, findings plain from their form serve. Returns the columns of
    find_candidates with score and is_credential. Without reviewed findings,
    those that are plainly credentials have score 1. If only one label occurs,
    there is nothing to learn: undecided findings that name a credential have
    score 1, others 0. Repeated rows give repeated findings; null keys are kept.
    """
    spark = df.sparkSession
    where = f"{run_dir(spark, 'credentials')}/candidates"
    plain_labels(with_features(find_candidates(df, key, text, path))).write.parquet(where)
    findings = spark.read.parquet(where)
    known = with_features(labelled).withColumn("label", F.col("label").cast("double")) if labelled is not None else findings
    forest = train_forest(known)
    if forest is None:
        scored = findings.withColumn("score", F.coalesce("label", F.col("credential_before").cast("double")))
    else:
        scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(findings)) \
            .withColumn("score", vector_to_array("probability")[1])
        if labelled is None:  # rare forms are not left to a forest that has hardly seen them
            scored = scored.withColumn("score", F.when(F.col("label") == 1, 1.0).otherwise(F.col("score")))
    return scored.select(
        key, "ordinal", "start", "value", "before", "path", "score", (F.col("score") >= 0.5).alias("is_credential"))


def mask_credentials(df: DataFrame, findings: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The table with every credential of a text replaced by MASK; other texts and all columns stay as they are.

    findings: the result of scan_credentials over the same table. Only texts
    with a candidate are joined with them. Values that cannot be ordinary words
    are replaced wherever they occur in the text, others only where they were
    found as candidates.
    """
    secrets = findings.where("is_credential").groupBy(F.col(key).alias("found_in")).agg(F.collect_set("value").alias("found"))
    suspect = F.coalesce(df[text].rlike(CANDIDATE), F.lit(False))
    joined = df.where(suspect).join(secrets, df[key].eqNullSafe(secrets["found_in"]), "left")
    # Longer values first, so that one that contains another goes as a whole.
    ordered = F.array_sort(
        F.filter(secrets["found"], lambda v: (F.length(v) >= 8) & v.rlike("[0-9]") & v.rlike("[^0-9]")),
        lambda a, b: F.length(b) - F.length(a))
    pieces = F.zip_with(
        F.split(df[text], CANDIDATE, -1), F.regexp_extract_all(df[text], F.lit(CANDIDATE), F.lit(0)),
        lambda between, value: F.concat(between, F.when(
            F.array_contains(secrets["found"], value), F.lit(MASK)).otherwise(F.coalesce(value, F.lit("")))))
    masked = F.when(secrets["found"].isNull(), df[text]).otherwise(
        F.aggregate(ordered, F.array_join(pieces, ""), lambda body, value: F.replace(body, value, F.lit(MASK))))
    return df.where(~suspect).unionByName(joined.select(*[masked.alias(c) if c == text else df[c] for c in df.columns]))
