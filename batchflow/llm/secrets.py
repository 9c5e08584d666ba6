"""Secret scanning with a random forest against false positives.

Patterns propose candidates: values assigned to names such as ``password`` or
``token``, and long strings with digits.  Most are harmless, so a random forest
trained on labelled findings decides by the candidate's length and character
transitions, how much of it dictionary words cover, the path it was found under
and the words around it.  Everything runs as SQL expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A value assigned to a telling name, and a string of 12 characters or more that
#: holds a digit.
ASSIGNED = r"""(?i)(?:passw(?:or)?d|secret|token|key)["']?\s*[=:]\s*["']?([^\s"']{6,})"""
LONG = r"(?<![\w+/.@-])((?=[A-Za-z+/_-]{0,200}[0-9])[A-Za-z0-9+/_-]{12,})"

#: Characters of text that are kept on either side of a candidate.
CONTEXT = 40

#: Words that can go into the dictionary, by frequency around labelled findings.
DICTIONARY_WORDS = 500

NUMBERS = ["length", "digits", "capitals", "to_digit", "to_letter", "to_capital", "signs", "vowels", "covered"]
WORDS = ["path", "before", "after"]


def find_candidates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``id, path, candidate, left, right``: each distinct candidate of each text,
    with the text around its first place.

    Null and empty texts have none.  Rows with the same id are searched apart.
    """
    text = F.col("text")
    found = F.concat(F.regexp_extract_all(text, F.lit(ASSIGNED), 1), F.regexp_extract_all(text, F.lit(LONG), 1))
    place = F.expr("instr(text, candidate)")
    return (
        docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{path_col}`").cast("string").alias("path"), F.col(f"`{text_col}`").alias("text"))
        .withColumn("candidate", F.explode(F.array_distinct(found)))
        .select(
            "id",
            "path",
            "candidate",
            F.expr(f"substring(text, greatest(1, instr(text, candidate) - {CONTEXT}), least({CONTEXT}, instr(text, candidate) - 1))").alias("left"),
            text.substr(place + F.length("candidate"), F.lit(CONTEXT)).alias("right"),
        )
    )


def _described(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with the features of the forest."""
    candidate, length = F.col("candidate"), F.length("candidate")

    def share(pattern: str):
        return F.regexp_count(candidate, F.lit(pattern)) / length

    words = F.lit("|".join(dictionary)) if dictionary else F.lit("(?!)")
    return findings.select(
        "*",
        length.cast("double").alias("length"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        share("(?<=[A-Za-z])[0-9]").alias("to_digit"),
        share("(?<=[0-9])[A-Za-z]").alias("to_letter"),
        share("(?<=[a-z])[A-Z]").alias("to_capital"),
        share("[^A-Za-z0-9]").alias("signs"),
        share("[AEIOUaeiou]").alias("vowels"),
        (1 - F.length(F.regexp_replace(F.lower(candidate), words, F.lit(""))) / length).alias("covered"),
        F.lower(F.regexp_extract("left", r"(\w+)\W*$", 1)).alias("before"),
        F.lower(F.regexp_extract("right", r"^\W*(\w+)", 1)).alias("after"),
    ).na.fill("", WORDS)


@dataclass
class SecretFilter:
    dictionary: list[str]
    model: PipelineModel

    def classify(self, findings: DataFrame) -> DataFrame:
        """``findings`` with ``probability`` and ``is_secret`` (0.5 or more)."""
        scored = self.model.transform(_described(findings, self.dictionary))
        chance = vector_to_array("probability")[1]
        return scored.select(*findings.columns, chance.alias("probability"), (chance >= 0.5).alias("is_secret"))


def train(labelled: DataFrame, *, trees: int = 30, depth: int = 8, seed: int = 0) -> SecretFilter:
    """A filter from labelled findings: the columns of :func:`find_candidates` and
    ``is_secret``.  Rows without a label are left out; one row at least must stay."""
    labelled = labelled.where("is_secret IS NOT NULL AND candidate IS NOT NULL")
    around = F.explode(F.split(F.lower(F.concat_ws(" ", "left", "right")), r"[^\p{L}]+"))
    common = labelled.select(around.alias("word")).where("length(word) >= 3").groupBy("word").count()
    top = common.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    dictionary = sorted((row["word"] for row in top), key=lambda word: (-len(word), word))
    hasher = FeatureHasher(numFeatures=512, inputCols=[*NUMBERS, *WORDS], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label")
    rows = hasher.transform(_described(labelled, dictionary).withColumn("label", F.col("is_secret").cast("double")))
    return SecretFilter(dictionary, PipelineModel([hasher, forest.fit(rows)]))
