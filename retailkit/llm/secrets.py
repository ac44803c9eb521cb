"""Secret scanning: candidate strings judged by a random forest.

Patterns alone report many strings that only look like credentials: checksums,
ids, parts of addresses, long words.  A forest trained on labelled findings
removes those, from the candidate's length, its character transitions, how much
of it is made of dictionary words, where it was found and the words beside it.
Candidates, features and forest all run as Spark expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.secret_examples import ISSUED, examples
from retailkit.session import checkpoint_root

# The end of an assignment to a credential's name: password = ", "api_key": ", <token>.
# Its first two conditions only save the search for a name at most places.
_ASSIGNED = (
    r"(?<=[=:>\s\"'`])(?<=[=:>][ \t]{0,20}(?:(?i:bearer|basic)[ \t])?[\"'`]?)"
    r"(?<=(?i:secret|token|passw|passphrase|pwd|credential|auth|private|key)[\w.\-]{0,100}\\?[\"'`]?\]?"
    r"[ \t]{0,20}[=:>]{1,3}[ \t]{0,20}(?:(?i:bearer|basic)[ \t])?\\?[\"'`]?)(?!(?i:bearer|basic)[ \t])"
)
# What is assigned there, however short: up to the closing quote, else up to a blank or separator.
_VALUE = (
    r"(?:(?<=\")[^\"\r\n]+?(?=\\?\")|(?<=')[^'\r\n]+?(?=\\?')|(?<=`)[^`\r\n]+?(?=`)"
    r"|(?<![\"'`])[^\s\"'`,;&<>=:\\][^\s\"'`,;&<>]*+)"
)
# The password of a login in an address: postgres://user:password@host.
_LOGIN = r"(?<=:)(?<=://[^\s:/@]{0,100}:)[^\s/@]++(?=@)"
# Elsewhere 16 or more characters of the alphabets that keys, hashes and tokens are written in.
# "=" only pads the end, so that in name=value the name stands before the value.
_RUN = r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=\-]))?"
_CANDIDATE = f"{_LOGIN}|{_ASSIGNED}{_VALUE}|{_RUN}"
# Characters on either side of a candidate that are looked at: the neighbouring words.
_BEFORE, _AFTER = 40, 20

# Words that often make up placeholders, names and paths rather than keys.
_DICTIONARY = [
    "about", "access", "account", "admin", "after", "before", "build", "change", "check", "class",
    "client", "commit", "config", "content", "count", "create", "data", "date", "default", "demo",
    "document", "dummy", "error", "example", "false", "field", "file", "first", "format", "from",
    "function", "group", "handler", "header", "http", "image", "import", "index", "input", "insert",
    "item", "last", "length", "library", "license", "list", "local", "login", "main", "manager",
    "message", "method", "model", "module", "name", "number", "object", "option", "other", "output",
    "page", "parameter", "password", "path", "placeholder", "public", "query", "record", "request",
    "response", "result", "sample", "secret", "select", "server", "service", "session", "size",
    "source", "state", "status", "string", "system", "table", "test", "text", "that", "their",
    "this", "time", "title", "token", "true", "type", "update", "user", "value", "version", "view",
    "which", "with", "word", "your",
]

# Words beside a candidate that speak for a credential, and against one.
_FOR = "secret|token|passw|passphrase|pwd|credential|auth|bearer|private|api.?key|access.?key|key"
_AGAINST = "sha|md5|checksum|digest|commit|hash|revision|etag|uuid|guid|build|version|example|sample|dummy"

FEATURES = [
    "length", "digits", "uppers", "marks", "class_changes", "letter_pairs", "vowel_share",
    "different", "dictionary", "path_test", "path_code", "before_for", "before_against",
    "after_for", "after_against", "assigned", "quoted", "login", "issued",
]


def _share(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.length(value)


def add_features(findings: DataFrame) -> DataFrame:
    """Add the columns ``FEATURES`` to ``findings(candidate, before, after, path)``; null is empty."""
    before, after, path = (F.lower(F.coalesce(c, F.lit(""))) for c in ("before", "after", "path"))
    value = F.col("candidate")
    words = "(?i)" + "|".join(_DICTIONARY)
    # A class change: letter to digit or back, or lower case to upper.
    change = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"
    columns = {
        "length": F.length(value),
        "digits": _share(value, "[0-9]"),
        "uppers": _share(value, "[A-Z]"),
        "marks": _share(value, "[^A-Za-z0-9]"),
        "class_changes": _share(value, change),
        # Consonant and vowel taking turns, as in words that can be spoken.
        "letter_pairs": _share(value, "(?i)[b-df-hj-np-tv-z][aeiou]"),
        "vowel_share": _share(value, "(?i)[aeiou]"),
        "different": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "dictionary": 1 - F.length(F.regexp_replace(value, words, "")) / F.length(value),
        "path_test": path.rlike("test|example|sample|demo|fixture|doc"),
        "path_code": path.rlike(r"conf|env|\.ya?ml|\.json|\.py|\.js|src"),
        "before_for": before.rlike(_FOR),
        "before_against": before.rlike(_AGAINST),
        "after_for": after.rlike(_FOR),
        "after_against": after.rlike(_AGAINST),
        "assigned": before.rlike(r"[=:]\W*$"),
        "quoted": before.rlike("[\"'`]$") & after.rlike("^[\"'`]"),
        "login": before.rlike(r"://[^\s/@]*:$") & after.startswith("@"),
        # Begins as the keys of a known issuer do.
        "issued": value.rlike(f"^(?:{'|'.join(start for start, _, _ in ISSUED)})"),
    }
    return findings.withColumns({name: column.cast("double") for name, column in columns.items()})


def find_candidates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """Every string that may be a credential: ``id, path, candidate, before, after``.

    These are all long runs of key characters, and values of any length that
    are assigned to a credential's name (which may go on for 100 characters after
    words such as "key") or stand as the password in an address.
    """
    text = F.col(f"`{text_col}`").cast("string")
    # The parts between candidates hold the words before and after each of them.
    parts = docs.where(text.rlike(_CANDIDATE)).select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{path_col}`").cast("string").alias("path"),
        F.regexp_extract_all(text, F.lit(_CANDIDATE), F.lit(0)).alias("candidate"),
        F.split(text, _CANDIDATE, -1).alias("parts"),
    )
    # Each candidate takes only its own neighbours along, however many a text has:
    # the part beside it and, where that is short, the next candidate and part.
    def before(part: Column, k: Column) -> Column:
        near = [F.get("parts", k - 1), F.get("candidate", k - 1), part]
        return F.right(F.concat_ws("", *[F.right(n, F.lit(_BEFORE)) for n in near]), F.lit(_BEFORE))

    def after(part: Column, k: Column) -> Column:
        near = [part, F.get("candidate", k + 1), F.get("parts", k + 2)]
        return F.left(F.concat_ws("", *[F.left(n, F.lit(_AFTER)) for n in near]), F.lit(_AFTER))

    # Every text left has one, so the outer form changes nothing but saves a second search.
    return parts.select(
        "id",
        "path",
        F.inline_outer(
            F.arrays_zip(
                "candidate",
                F.transform(F.slice("parts", 1, F.size("candidate")), before).alias("before"),
                F.transform(F.slice("parts", 2, F.size("candidate")), after).alias("after"),
            )
        ),
    )


def fit_forest(
    findings: DataFrame, trees: int = 40, depth: int = 8, max_findings: int = 100_000, seed: int = 0
) -> PipelineModel:
    """Train on ``findings(candidate, before, after, path, secret)``.

    ``secret`` is 1 for a real credential and 0 for a false alarm.  At most
    about ``max_findings`` labelled rows are used, chosen by hash so that a
    rerun takes the same; rows without a candidate or label are left out.
    """
    checkpoint_root(findings.sparkSession)
    rows = findings.where("length(candidate) > 0 and secret is not null")
    total = rows.count()
    if not total:
        raise ValueError("no labelled findings")
    chosen = F.pmod(F.xxhash64(F.lit(seed), "candidate", "before", "after"), F.lit(total)) < max_findings
    featured = add_features(rows.where(chosen)).select(
        *FEATURES, F.col("secret").cast("double").alias("label")
    ).checkpoint()  # training reads them once per level of the trees
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]
    return Pipeline(stages=stages).fit(featured)


def known_findings(spark: SparkSession, rounds: int = 12, seed: int = 0) -> DataFrame:
    """The library's labelled findings, as the scan itself finds them in their texts.

    They are the same whatever is scanned.  Anything else found in those texts,
    such as a long name, is no secret.
    """
    texts = spark.createDataFrame(examples(rounds, seed), "text string, value string, path string, secret int")
    labelled = texts.select(F.struct("value", "secret").alias("label"), "text", "path")
    part = F.length("candidate") >= 12
    same = (F.col("candidate") == F.col("id.value")) | (part & F.contains("id.value", "candidate"))
    return find_candidates(labelled, "label", path_col="path").select(
        "candidate", "before", "after", "path", F.when(same, F.col("id.secret")).otherwise(0).alias("secret")
    )


def scan_secrets(
    docs: DataFrame,
    forest: PipelineModel,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Every candidate in ``docs`` with the forest's judgement.

    Returns ``id, path, candidate, before, after, chance, is_secret``, one row
    per place.  Null, empty and candidate-free texts give no row, a null path
    counts as empty, and repeated rows report their findings again.
    """
    featured = add_features(find_candidates(docs, id_col, text_col, path_col))
    chance = F.element_at(vector_to_array("probability"), -1)
    return forest.transform(featured).select(
        "id", "path", "candidate", "before", "after", chance.alias("chance"),
        (chance >= threshold).alias("is_secret"),
    )
