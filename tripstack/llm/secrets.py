"""Search for secrets in texts, with a random forest that removes false positives.

Everything here is made of DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK, _START = "\x01", "\x02"
#: Characters of context kept on either side.
CONTEXT = 48
#: Words after which a secret often stands, and words that often name something harmless.
SECRET_WORDS = r"(?i)(token|secret|pass(?:w|phrase|code|e?(?![a-z]))|pwd|key(?!board|word|note)|kennwort|contrase|auth|bearer|credential|private)"
HARMLESS_WORDS = r"(?i)(commit|revision|sha-?1|sha-?256|md5|checksum|digest|uuid|build|order|card|isbn|invoice|version)"
FEATURES = [
    "length", "digit_share", "upper_share", "kind_changes", "vowel_changes", "dictionary_share",
    "slashes", "in_path", "assigned", "quoted", "secret_word", "harmless_word", "words_around",
]
_NAME = r"[\p{L}\p{N}_\-]"
#: A name that holds a secret word, and what leads from it to its value: a sign, or a space if the value has a digit.
NAMED = (
    rf"(?i)(?<!{_NAME})(?={_NAME}*?{SECRET_WORDS}){_NAME}*+"
    r"(?:[\"'`\])}]*+\s*+(?:[=:]+>?|[>(]|is\b)\s*+(?:(?:bearer|basic)\s++)?[\"'`]*+|\s++(?=\S*[0-9]))"
)
_KEY = r"[A-Za-z0-9+/_\-]"
#: Beginnings by which issuers mark their keys.
KEY_PREFIXES = r"(?:AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[a-z]-|[sprw]k[_\-]|whsec_|npm_|hf_|ya29|eyJ)"
#: What may be a secret, in a text with _START before the value of every such name.
CANDIDATE = "|".join([
    # The whole of a quoted value; one of several words only if no key stands among them.
    *(rf"(?<={q}{_START})(?:[^{q}\s{_START}]++|(?![^{q}\r\n]*?{_KEY}{{16}})[^{q}\r\n{_START}]++)(?={q})" for q in "\"'"),
    # Any other value, up to a space, a quote, a tag, the next name or the end of the sentence.
    rf"(?<={_START})(?:(?![,;&][\w.\-]*+[=:]|[.,;:)\]}}](?:\s|$))[^\s\"'`<>{_START}])++",
    # Wherever they stand: runs of 16 or more characters of keys, hashes and base-64 text that hold a digit, and known keys.
    rf"(?<!{_KEY})(?=[A-Za-z+/_\-]*+[0-9]){_KEY}{{16,}}",
    rf"(?<![A-Za-z0-9]){KEY_PREFIXES}{_KEY}{{8,}}",
])


def candidates(docs: DataFrame) -> DataFrame:
    """`doc_id`, `number`, `candidate`, `before` and `after` for every candidate in the whole texts.

    A candidate is the value, of any length and form, that follows a name such as
    `password=` or `api_key:`, a key with a known beginning, or any other run of at
    least 16 characters of keys, hashes and base-64 text that holds a digit.
    """
    named = F.regexp_replace(F.translate("text", _MARK + _START, "  "), NAMED, f"$0{_START}")
    marked = F.translate(F.regexp_replace(named, CANDIDATE, f"{_MARK}$0{_MARK}"), _START, "")
    parts = docs.select("doc_id", F.split(marked, _MARK).alias("parts")).where(F.size("parts") > 1)
    found = F.transform(
        F.sequence(F.lit(1), F.size("parts") - 1, F.lit(2)),
        lambda i: F.struct(
            ((i + 1) / 2).cast("int").alias("number"),
            F.get("parts", i).alias("candidate"),
            # The name of a value can be a candidate itself, so the context reaches over the previous one.
            F.right(F.concat(*[F.right(F.coalesce(F.get("parts", i - back), F.lit("")), F.lit(CONTEXT)) for back in (3, 2, 1)]), F.lit(CONTEXT)).alias("before"),
            F.left(F.coalesce(F.get("parts", i + 1), F.lit("")), F.lit(CONTEXT)).alias("after"),
        ),
    )
    return parts.select("doc_id", F.inline(found))


def last_words(before: Column) -> Column:
    """The last two or three words before a candidate."""
    return F.regexp_extract(before, r"((?:\S+\s+){0,2}\S*\s*)$", 1)


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features to rows with `candidate`, `before` and `after`; null counts as empty."""
    text, before, after = (F.coalesce(F.col(x), F.lit("")) for x in ("candidate", "before", "after"))
    count = lambda of, pattern: F.regexp_count(of, F.lit(pattern)).cast("double")
    length = F.length(text).cast("double")
    known = "|".join(map(re.escape, sorted(dictionary, key=lambda x: (-len(x), x)))) or r"(?!)"
    return found.withColumns({
        "length": length,
        "digit_share": _share(count(text, "[0-9]"), length),
        "upper_share": _share(count(text, "[A-Z]"), length),
        "kind_changes": _share(count(text, "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"), length),
        "vowel_changes": _share(count(F.lower(text), "[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"), length),
        "dictionary_share": 1 - _share(F.length(F.regexp_replace(F.lower(text), known, "")), length),
        "slashes": count(text, "/"),
        "in_path": (before.rlike(r"[./\\:][\w.\-]*$") & ~before.rlike(r"[=:]\s*[\"']?$")).cast("double") + after.rlike(r"^(\.[a-z]{1,5}\b|/)").cast("double"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": before.rlike("[\"']$").cast("double"),
        "secret_word": last_words(before).rlike(SECRET_WORDS).cast("double"),
        "harmless_word": last_words(before).rlike(HARMLESS_WORDS).cast("double"),
        "words_around": count(before, r"\p{L}{3,}") + count(after, r"\p{L}{3,}"),
    })


class SecretFilter:
    """A forest trained on labelled findings, and the dictionary that it was trained with."""

    def __init__(self, model: PipelineModel, dictionary: list[str]):
        self.model, self.dictionary = model, dictionary

    @classmethod
    def train(cls, findings: DataFrame, dictionary_words: int = 500, trees: int = 30, depth: int = 6, seed: int = 3) -> SecretFilter:
        """Train on `candidate`, `before`, `after` and `label` (1: a secret, 0: a false positive).

        The dictionary is made of the words of at least four letters that most findings
        have around them, up to `dictionary_words`.
        """
        around = findings.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
        common = around.groupBy("word").count().orderBy(F.desc("count"), "word").limit(dictionary_words)
        dictionary = [x["word"] for x in common.collect()]
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="_features", labelCol="label", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction")
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
        rows = with_features(findings.where("label is not null"), dictionary).withColumn("label", F.col("label").cast("double"))
        return cls(PipelineModel([assembler, forest.fit(assembler.transform(rows))]), dictionary)

    def scored(self, found: DataFrame) -> DataFrame:
        """Add `probability`, that of a secret."""
        out = self.model.transform(with_features(found, self.dictionary))
        return out.select(*found.columns, vector_to_array("_probability")[1].alias("probability"))


def scan(docs: DataFrame, secrets: SecretFilter, threshold: float = 0.5) -> DataFrame:
    """Every candidate in the documents, and whether the forest takes it for a secret.

    Takes `doc_id` and `text`, ignoring other columns.  Returns `doc_id`, `number` (the
    candidate's place among those of its text), `candidate`, `before`, `after`,
    `probability` and `is_secret`.  Null and empty texts have no candidate; repeated
    rows give theirs each.
    """
    return secrets.scored(candidates(docs)).withColumn("is_secret", F.col("probability") >= threshold)
