"""Secret scanning with a random forest that removes false findings.

Every long run of letters and digits is a candidate, and so are any value assigned
to a name with a secret word in it and any password in a URL, whatever their length
and characters. The forest judges each occurrence by its length, changes between
kinds of characters, how much of it is dictionary words, whether it stands in a
path or opens like a provider's keys, and the words on either side; the string
counts as what its most suspicious occurrence is.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.shared import saved
from riskflow.sources.landed import read_table

#: Characters before and after a candidate that its neighbouring words are read from.
NEAR = 40
#: Groups of a candidate's pattern: the text before it, the candidate and the text after it.
GROUPS = ["before", "finding", "after"]
BEFORE, AFTER = rf"(?<=(\A.{{0,{NEAR - 1}}}|.{{{NEAR}}}))", rf"(?=(.{{0,{NEAR}}}))"
CANDIDATE = rf"(?s)(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/_.-]{{16}}){BEFORE}([A-Za-z0-9+/_.-]{{16,}}+={{0,2}}){AFTER}"
#: Candidates that the forest is trained on at most, each in several contexts.
FIT_FINDINGS = 2_000
SECRET_SCORE = 0.5
MASK = "[SECRET]"
DICTIONARY = ["test", "example", "sample", "user", "data", "file", "image", "page", "index", "name", "value", "none", "true", "false",
              "http", "www", "com", "org", "html", "json", "version", "release", "build", "src", "main", "lib", "the", "and", "for", "with"]
SECRET_WORDS = "token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer|signature"
PUBLIC_WORDS = "commit|checksum|digest|sha|md5|hash|uuid|guid|etag|revision|version|trace|card|phone|isbn|order"
#: A name with a secret word in it and = or :, then the value up to its closing quote or else to the next space, without closing punctuation.
ASSIGNED = (rf"(?is)(?<![\w.-])((?>[\w.-]*?(?=[tspacb])(?:{SECRET_WORDS}))[\w.-]*+[\"']?\s{{0,3}}(?:=>|:=|=|:)\s{{0,3}}[\"']?)"
            rf"((?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|[^\s\"']*[^\s\"'.,;:!?)\]}}>])(?=(.{{0,{NEAR}}}))")
#: The password of a URL with a user.
IN_URL = rf"(?s)(://[^\s/:@]*+:)([^\s/@]++)(?=(@.{{0,{NEAR}}}))"
#: How keys of well-known providers open: cloud access keys, code hosts, chat, payment, mail and signed tokens.
PROVIDER = r"^(AKIA|ASIA|AIza|ya29\.|gh[opsu]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(live|test)_|sk-|SG\.|npm_|eyJ)"
#: Values that stand for no value, for a switch or for something to be filled in.
CONSTANT = r"(?i)^(none|null|nil|undefined|true|false|yes|no|on|off|required|optional|empty)$|^[$%<{].*[%>}]?$|^[*xX.]+$"
#: Ends of the text before a value that is plainly assigned, not part of a sentence.
PLAINLY = r"=\s*[\"']?$|[\"']$"
#: Values that also occur as ordinary words or numbers.
ORDINARY = r"^([A-Za-z]?[a-z]*|[A-Z]+|[0-9.,]+)$"
KEY = ["doc_id", "text_hash"]


def candidates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``finding`` and the text ``before`` and ``after`` it, one row per occurrence."""
    def found(pattern: str, possible: Column = F.lit(True)) -> DataFrame:
        parts = [F.regexp_extract_all("text", F.lit(pattern), F.lit(k)).alias(name) for k, name in enumerate(GROUPS, 1)]
        return documents.where(possible).select("doc_id", F.xxhash64("text").alias("text_hash"), *parts).select(*KEY, F.inline(F.arrays_zip(*GROUPS)))

    return found(CANDIDATE).union(found(ASSIGNED)).union(found(IN_URL, F.col("text").contains("://")))


def features(finding: Column, before: Column, after: Column) -> Column:
    """The forest's input as a vector."""
    size = F.length(finding).cast("double")

    def share(pattern: str) -> Column:
        return (size - F.length(F.regexp_replace(F.lower(finding), pattern, ""))) / size

    changes = F.regexp_count(finding, F.lit("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])")) / size
    near, behind = F.lower(before), F.lower(after)
    in_url = before.rlike(r"://[^\s/@]*:$") & after.startswith("@")
    return array_to_vector(F.array(
        size, changes.cast("double"), share("[0-9]"), share("[a-f0-9]"), share("[^a-z0-9]"), share("|".join(DICTIONARY)),
        (~in_url & (before.rlike(r"(://|/|\\)\S*$") | finding.rlike("/.*/"))).cast("double"),
        near.rlike(rf"({SECRET_WORDS})\S*\W{{0,5}}$").cast("double"), near.rlike(rf"({PUBLIC_WORDS})\S*\W{{0,5}}$").cast("double"),
        finding.rlike(PROVIDER).cast("double"), finding.rlike(CONSTANT).cast("double"),
        in_url.cast("double"),
        before.rlike(r"[=:]\s*[\"']?$").cast("double"), before.rlike(PLAINLY).cast("double"), finding.rlike(ORDINARY).cast("double"),
        behind.rlike(rf"^\W{{0,3}}(is|as|for)\W(\w+\W){{0,2}}\w*({SECRET_WORDS})").cast("double"),
        behind.rlike(rf"^\W{{0,3}}(is|as|for)\W(\w+\W){{0,2}}\w*({PUBLIC_WORDS})").cast("double")))


def labelled_findings(found: DataFrame) -> DataFrame:
    """Labelled examples of many kinds, made from at most ``FIT_FINDINGS`` candidates of the corpus itself.

    Each string is shown where a secret stands and where an identifier does, so
    the forest has to learn the context. Ordinary words and numbers are secrets
    only where they are plainly assigned; words joined by punctuation never are.
    From each string's digest, keys of a few providers are made, which are secrets
    in any context, and passwords in URLs. Constants are no secrets anywhere.
    """
    picked = found.select("finding").distinct().orderBy(F.xxhash64("finding")).limit(FIT_FINDINGS)
    contexts = [(1, 'token = "', '"'), (1, "api_key: ", ""), (1, "password=", ""), (1, "Authorization: Bearer ", ""), (1, "client secret '", "'"),
                (1, "use ", " as the password"), (1, "and ", " is my token"),
                (0, "commit ", ""), (0, "checksum: ", ""), (0, "sha256=", ""), (0, "https://host.example/files/", ""), (0, "uuid = \"", '"'),
                (0, "order number ", ""), (0, "of the ", ""), (0, "and ", " is the checksum"), (0, "see /srv/files/", ""), (0, "took ", " of the list")]
    digest, pick = F.sha2("finding", 256), F.pmod(F.xxhash64("finding"), F.lit(6)) + 1
    letters = F.translate(F.base64(F.unhex(digest)), "+/=", "")
    somewhere = F.element_at(F.array(*map(F.lit, ["of the ", "my login is ", "and ", "", "see ", "export X="])), pick.cast("int"))

    def constant(*values: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), pick.cast("int"))

    made = [(1, F.concat(F.lit("AKIA"), F.upper(F.substring(digest, 1, 16))), somewhere, ""), (1, F.concat(F.lit("ghp_"), F.substring(letters, 1, 36)), somewhere, ""),
            (1, F.concat(F.lit("sk_live_"), F.substring(letters, 1, 24)), somewhere, ""), (1, F.substring(letters, 1, 9), "://user:", "@db.example/main"),
            (1, F.col("finding"), "://admin:", "@host"), (0, F.concat(F.lit("//host.example/files/"), F.substring(digest, 1, 40)), "see https:", ""), (0, constant("None", "null", "true", "false", "undefined", "no"), "auth = ", ""),
            (0, constant("<token>", "${VALUE", "$TOKEN", "{{ secrets.key", "%PASSWORD%", "xxxxxxxx"), "secret=", ""),
            (0, constant("${SERVICE_ACCOUNT_KEY", "true", "<put-your-own-here", "null", "$(cat", "************"), "token: ", "")]

    def shown(label: int, finding: Column, before: Column | str, after: str) -> Column:
        before = F.lit(before) if isinstance(before, str) else before
        shapeless = finding.rlike(r"^[0-9.+_=/-]*[.+_=/-][0-9.+_=/-]*$|^[a-z]+([./_-][a-z]+)+[0-9]*$") | (finding.rlike(ORDINARY) & ~before.rlike(PLAINLY))
        return F.struct(finding.alias("finding"), before.alias("before"), F.lit(after).alias("after"),
                        F.when(shapeless & ~before.startswith("://"), 0).otherwise(label).alias("label"))

    return picked.select(F.inline(F.array(*(shown(label, F.col("finding"), before, after) for label, before, after in contexts), *(shown(*example) for example in made))))


def fit(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """Train on ``finding``, ``before``, ``after`` (may be left out) and ``label`` (1: a secret); None unless both labels occur."""
    after = F.coalesce("after", F.lit("")) if "after" in labelled.columns else F.lit("")
    rows = labelled.where("finding is not null and label in (0, 1)").select(
        features(F.col("finding"), F.coalesce("before", F.lit("")), after).alias("features"), F.col("label").cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=30, maxDepth=7, seed=1, featureSubsetStrategy="0.5").fit(rows)


def scan(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``text_hash``, ``finding`` and ``score`` of every candidate, the highest of its occurrences in the document.

    Without ``labelled`` findings the forest is trained on ``labelled_findings``.
    If it can't be trained, every candidate keeps the score 1. Null and empty
    texts have no candidates; equal rows give equal findings once each.
    """
    found = saved(candidates(documents), "candidates")
    forest = fit(saved(labelled_findings(found) if labelled is None else labelled, "labelled"))
    if forest is None:
        return found.select(*KEY, "finding", F.lit(1.0).alias("score")).distinct()
    judged = forest.transform(found.withColumn("features", features(*map(F.col, ["finding", "before", "after"]))))
    return judged.groupBy(*KEY, "finding").agg(F.max(vector_to_array("probability")[1]).alias("score"))


def by_document(findings: DataFrame) -> DataFrame:
    """Secrets of each document, longest first, so that one inside another is replaced after it."""
    secret = F.when(F.col("score") >= SECRET_SCORE, F.struct((-F.length("finding")).alias("order"), "finding", "score"))
    return findings.groupBy(*KEY).agg(F.countDistinct("finding").alias("n_candidates"), F.array_sort(F.collect_set(secret)).alias("secrets")).select(
        F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_hash"), "n_candidates", "secrets")


def with_findings(documents: DataFrame, findings: DataFrame, text_hash: Column) -> DataFrame:
    return documents.join(by_document(findings), F.col("doc_id").eqNullSafe(F.col("in_doc")) & (text_hash == F.col("in_hash")), "left")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates and secrets in every stored document.

    ``secrets`` lists each one by its SHA-256, length and score, not in the clear.
    """
    documents = read_table(spark, folder, "documents")
    keys = documents.select("doc_id", F.xxhash64("text").alias("text_hash"))
    listed = F.transform(F.coalesce("secrets", F.array()), lambda s: F.struct(
        F.sha2(s.finding, 256).alias("sha256"), F.length(s.finding).alias("length"), s.score.alias("score")))
    return with_findings(keys, scan(documents), F.col("text_hash")).select(
        "doc_id", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), F.size(listed).alias("n_secrets"), listed.alias("secrets"))


def without(text: Column, secret: Column) -> Column:
    """``text`` with ``MASK`` for a secret: a long one anywhere, a short one as a whole word, an ordinary word or number only where it is assigned."""
    quoted = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    return F.when(F.length(secret) >= 16, F.replace(text, secret, F.lit(MASK))).when(
        secret.rlike(ORDINARY), F.regexp_replace(text, F.concat(F.lit(r"(?<=[=:\"']\s{0,3})"), quoted), F.lit(MASK))).otherwise(
        F.regexp_replace(text, quoted, F.lit(MASK)))


def redacted(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents, all rows and columns kept, with each secret in ``text`` replaced by ``MASK``."""
    masked = F.aggregate(F.coalesce("secrets", F.array()), F.col("text"), lambda text, s: without(text, s.finding))
    found = with_findings(documents.select(F.struct("*").alias("row"), "doc_id", "text"), scan(documents, labelled), F.xxhash64("text"))
    return found.select("row", masked.alias("masked")).select(
        *(F.col("masked").alias(c) if c == "text" else F.col(f"row.{c}").alias(c) for c in documents.columns))
