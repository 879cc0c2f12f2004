"""Detect credentials in text with high-recall regexes and a random forest to filter false positives.

The scan uses DataFrame functions only. The forest is fitted by Spark ML and then compiled into
CASE expressions, so scoring is one more projection.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from barsmith.llm.frames import KEY, document_key
from barsmith.session import materialize_with_count
from barsmith.sources import files

# A value of 8 characters or more after "=" or ":", or any long run of characters common in keys.
ASSIGNED_VALUE_PATTERN = r"""(?<=[=:] ?["']?)[^\s"'=:,;/][^\s"',;]{7,}+"""
LONG_TOKEN_PATTERN = r"[\w+/-]{20,}+={0,2}"
CANDIDATE_PATTERN = (
    rf"(?<![\w+/-])(?:{ASSIGNED_VALUE_PATTERN}|{LONG_TOKEN_PATTERN}(?![\w=]))"
)
CONTEXT_CHARS = 40

# Context keywords that indicate a credential, a benign identifier, or an example value.
SECRET_KEYWORDS = "token secret password passwd pwd key credential auth bearer".split()
BENIGN_KEYWORDS = (
    "commit sha hash checksum digest integrity uuid _id etag version".split()
)
EXAMPLE_KEYWORDS = "example sample dummy fake placeholder replace".split()
# Keywords for paths that are likely, or unlikely, to contain real configuration.
CONFIG_PATH_KEYWORDS = "env config settings secret credential deploy".split()
BENIGN_PATH_KEYWORDS = "test example doc readme fixture lock vendor".split()
# Words common in placeholders and identifiers, always included in the dictionary.
CODE_WORDS = """
    access account admin api auth change client config data default dummy env environ example false
    file get here insert key name none null password path placeholder private public replace
    request sample secret service set settings string test todo token true user value xxx your
""".split()

DICTIONARY_WORDS = 1000
MAX_TRAINING_ROWS = 50_000
N_TREES, MAX_DEPTH = 25, 9


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as one SQL expression per tree, plus the dictionary for its features."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = (),
        max_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
    ) -> "SecretForest":
        """Train on labeled findings: ``candidate``, ``before``, ``after``, ``path``, ``label``.

        Label 1 is a real secret. At most ``max_rows`` distinct findings are used, sampled by hash.
        Rows with a null candidate or a label other than 0 or 1 are ignored. If no rows remain,
        the model classifies every candidate as a secret.
        """
        columns = ["candidate", "before", "after", "path", "label"]
        valid_findings = findings.where(
            col("candidate").isNotNull() & col("label").isin(0, 1)
        )
        sampled = (
            valid_findings.select(columns)
            .distinct()
            .orderBy(xxhash64(*columns))
            .limit(max_rows)
        )
        feature_columns = features(dictionary)
        training_data, n_rows = materialize_with_count(
            sampled.withColumns(feature_columns)
        )
        if not n_rows:
            return cls(("1",), tuple(dictionary))
        vectors = VectorAssembler(
            inputCols=list(feature_columns), outputCol="features"
        ).transform(training_data)
        forest = RandomForestClassifier(numTrees=N_TREES, maxDepth=MAX_DEPTH, seed=seed)
        tree_dumps = (
            iter(tree.toDebugString.splitlines()[1:])
            for tree in forest.fit(vectors).trees
        )
        return cls(
            tuple(
                _subtree_to_sql(lines, list(feature_columns)) for lines in tree_dumps
            ),
            tuple(dictionary),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretForest":
        """Load a model written by ``save``. Its trees run as SQL, so load only trusted files."""
        model_data = files.read_json(spark, files.require_exists(spark, path))
        return cls(tuple(model_data["trees"]), tuple(model_data["dictionary"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        files.write_json(spark, path, asdict(self))

    def judge(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the fraction of trees that predict a secret, and an ``is_secret`` flag."""
        feature_columns = features(self.dictionary)
        unscored = findings.drop("score", "is_secret")
        # A generator computes each feature once, however many splits and filters read it.
        packed_features = array(
            struct(*[column.alias(name) for name, column in feature_columns.items()])
        )
        score = expr(" + ".join(self.trees)) / len(self.trees)
        return (
            unscored.select(struct("*").alias("row"), inline(packed_features))
            .select("row.*", score.alias("score"))
            .withColumn("is_secret", col("score") >= threshold)
        )

    def scan(self, docs: DataFrame, path_column: str = "source") -> DataFrame:
        """Extract candidates with ``find_candidates`` and classify each one."""
        return self.judge(find_candidates(docs, path_column))


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return each ``candidate`` with its ``doc_id``, ``path``, ``start`` and surrounding context.

    ``start`` is a zero-based code point offset. The ``before`` and ``after`` context stops at
    adjacent candidates. Texts are never truncated; null and empty texts yield no candidates. Null
    ids and paths are preserved. Rows are deduplicated on id, path and text. Other columns are
    ignored.
    """
    candidates = regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
    texts = docs.select(
        *document_key(),
        "doc_id",
        col(path_column).alias("path"),
        "text",
        explode(array(candidates)).alias("found"),
    )
    gaps = col("gaps")

    def add_context(candidate: Column, index: Column) -> Column:
        return struct(
            index.alias("number"),
            candidate.alias("candidate"),
            (length(gaps[index]) + length(candidate)).alias("advance"),
            right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    cumulative_window = Window.partitionBy(*KEY, "path").orderBy("number")
    start = F.sum("advance").over(cumulative_window) - length("candidate")
    return (
        texts.where(array_size("found") > 0)
        .withColumn("gaps", split("text", CANDIDATE_PATTERN))
        .select(*KEY, "doc_id", "path", inline(transform("found", add_context)))
        .distinct()
        .select("doc_id", "path", start.alias("start"), "candidate", "before", "after")
    )


def find_frequent_words(
    docs: DataFrame, max_words: int = DICTIONARY_WORDS
) -> list[str]:
    """Return the ``max_words`` most frequent lowercase words of three or more ASCII letters."""
    words = regexp_extract_all("text", lit(r"(?<!\S)[a-z]{3,}+(?!\S)"), 0)
    counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    return [
        row.word
        for row in counts.orderBy(desc("count"), "word").limit(max_words).collect()
    ]


def features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build the classifier's feature columns. A null context or path is treated as empty."""
    candidate = col("candidate")

    def normalize_by_length(count: Column) -> Column:
        return coalesce(try_divide(count, length(candidate)), lit(0))

    def count_matches(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern))

    words_longest_first = sorted(
        {*dictionary, *CODE_WORDS}, key=lambda word: (-len(word), word)
    )
    unmatched_text = regexp_replace(
        lower(candidate), "|".join(map(re.escape, words_longest_first)), ""
    )
    # Strip dotted names so that a nearby example.com address does not mark a value as an example.
    context = regexp_replace(concat_ws(" ", "before", "after"), r"\w+(?:\.\w+)+", "")
    return {
        "length": length(candidate),
        "class_transitions": normalize_by_length(
            count_matches(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1
        ),
        "repeat_transitions": normalize_by_length(count_matches(r"(.)(?=\1)")),
        "digit_share": normalize_by_length(count_matches("[0-9]")),
        "punctuation_share": normalize_by_length(count_matches(r"\p{Punct}")),
        "dictionary_coverage": normalize_by_length(
            length(candidate) - length(unmatched_text)
        ),
        "settings_path": _has_keyword(col("path"), CONFIG_PATH_KEYWORDS),
        "harmless_path": _has_keyword(col("path"), BENIGN_PATH_KEYWORDS),
        "is_assigned": coalesce(
            col("before").rlike("[=:] ?[\"']?\\z").cast("int"), lit(0)
        ),
        "secret_cue": _has_keyword(col("before"), SECRET_KEYWORDS),
        "harmless_cue": _has_keyword(col("before"), BENIGN_KEYWORDS),
        "example_cue": _has_keyword(context, EXAMPLE_KEYWORDS),
    }


def _has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if a word or part of an identifier ends with one of ``keywords``, else 0."""
    pattern = f"(?i:{'|'.join(keywords)})s?(?![a-z])"
    return coalesce(text.rlike(pattern).cast("int"), lit(0))


def _subtree_to_sql(debug_lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Compile the next subtree of a fitted tree's ``toDebugString`` output to a SQL expression."""
    line = next(debug_lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.removeprefix("Predict:"))))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _subtree_to_sql(debug_lines, feature_names)
    next(debug_lines)
    right_sql = _subtree_to_sql(debug_lines, feature_names)
    return f"CASE WHEN {feature_names[int(feature_index)]} <= {threshold}D THEN {left_sql} ELSE {right_sql} END"
