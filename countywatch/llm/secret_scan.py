"""Secret detection: a high-recall regex finds candidates and a random forest drops false positives.

A Spark ML forest is trained on labelled findings, and its trees are converted to SQL. Scanning,
feature extraction and scoring therefore use only built-in expressions, and only candidates are
shuffled.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from countywatch.llm.corpus import (
    ROW_KEY,
    checkpoint,
    draw,
    row_key_columns,
    text_or_empty,
)
from countywatch.llm.secret_examples import generate_synthetic_findings
from countywatch.llm.secret_features import build_finding_features
from countywatch.runtime import new_scratch_path
from countywatch.sources.tables import read_table

MIN_VALUE_CHARS = 8
# A value ends before the host part of a URL or email address.
VALUE_PATTERN = rf"(?!//)(?:[\w!#$%&*+./?^~-]|@(?![\w-]++\.)){{{MIN_VALUE_CHARS},}}+"
LONG_TOKEN_PATTERN = r"(?<![\w+/-])[\w+/-]{16,}+"
# An "=" directly before a value is an assignment, not padding. Before a space it counts as both.
PADDING_PATTERN = rf"""(?:=(?!["']?+{VALUE_PATTERN})){{0,2}}+"""
ASSIGNMENT_PATTERN = r"""(?:[=:]|(?<==)) ?+["']?+"""
CANDIDATE_PATTERN = (
    f"(?:{ASSIGNMENT_PATTERN}{VALUE_PATTERN}|{LONG_TOKEN_PATTERN}){PADDING_PATTERN}"
)
CONTEXT_CHARS = 40
# Every match has at least MIN_VALUE_CHARS characters, so this many always fill the context window.
CONTEXT_MATCHES = math.ceil(CONTEXT_CHARS / MIN_VALUE_CHARS)


def find_candidates(documents: DataFrame, path_column: str | None = None) -> DataFrame:
    """Extract long tokens and assigned values as findings, with ``doc_id``, ``start`` and ``end``.

    Offsets are in code points. Null or empty text has no candidates. Null ids are passed through,
    and candidates from duplicate rows are deduplicated. ``before`` and ``after`` hold the
    surrounding text, including other candidates, since a long key name is itself a candidate.
    """
    text = text_or_empty()
    path = col(path_column) if path_column else lit(None)
    matches_df = documents.select(
        "doc_id",
        *row_key_columns(),
        path.cast("string").alias("path"),
        text.alias("text"),
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0).alias("matches"),
    ).withColumn("gaps", when(size("matches") > 0, split("text", CANDIDATE_PATTERN)))

    def build_context(start_index: Column) -> Column:
        # Slicing by offset instead would rescan the text from the start for every candidate.
        indices = [start_index + offset for offset in range(CONTEXT_MATCHES)]
        return concat_ws(
            "", *(get(name, i) for i in indices for name in ("gaps", "matches"))
        )

    def build_finding(match: Column, index: Column) -> Column:
        gap = get("gaps", index)
        assignment = regexp_extract(match, """^[=: "']*""", 0)
        preceding = concat(build_context(index - CONTEXT_MATCHES), gap)
        following = build_context(index + 1)
        return struct(
            index.alias("number"),
            (length(gap) + length(match)).alias("advance"),
            substr(match, length(assignment) + 1).alias("candidate"),
            concat(F.right(preceding, lit(CONTEXT_CHARS)), assignment).alias("before"),
            F.left(following, lit(CONTEXT_CHARS)).alias("after"),
        )

    document_key = ["doc_id", *ROW_KEY, "path"]
    candidates_df = matches_df.select(
        *document_key, inline(transform("matches", build_finding))
    ).distinct()
    end = F.sum("advance").over(Window.partitionBy(*document_key).orderBy("number"))
    return candidates_df.select(
        "doc_id",
        (end - length("candidate")).alias("start"),
        end.alias("end"),
        "candidate",
        "before",
        "after",
        "path",
    )


def train_random_forest(
    findings: DataFrame,
    max_findings: int = 100_000,
    n_trees: int = 20,
    max_depth: int = 8,
    seed: int = 0,
) -> list[str]:
    """Train a forest on findings labelled with ``is_secret`` and return each tree as SQL.

    At most ``max_findings`` distinct findings are sampled. Unlabelled findings are ignored, and
    ``ValueError`` is raised if none remain.
    """
    features = build_finding_features()
    labelled_df = findings.select("candidate", "before", "after", "path", "is_secret")
    sampled_df = draw(labelled_df.dropna(subset="is_secret"), max_findings).withColumns(
        features | {"label": col("is_secret").cast("double")}
    )
    training_df = checkpoint(sampled_df.select(*features, "label"), "findings")
    if training_df.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=3,
        seed=seed,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model_path = new_scratch_path(findings.sparkSession, "forest")
    classifier.fit(assembler.transform(training_df)).save(model_path)
    node_rows = findings.sparkSession.read.parquet(f"{model_path}/data").take(
        n_trees * 2 ** (max_depth + 1)
    )
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
    }

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            return f"{1 - node['impurityStats'][0] / sum(node['impurityStats'])!r}D"
        feature_name = list(features)[node["split"]["featureIndex"]]
        (threshold,) = node["split"]["leftCategoriesOrThreshold"]
        left, right = (
            node_to_sql(tree_id, node[child]) for child in ("leftChild", "rightChild")
        )
        return f"if({feature_name} <= {threshold!r}D, {left}, {right})"

    return [node_to_sql(tree_id, 0) for tree_id in range(n_trees)]


def score_findings(findings: DataFrame, forest: list[str]) -> DataFrame:
    """Add a ``score`` column: the mean probability across trees that a finding is a real secret."""
    features = (
        feature.alias(name) for name, feature in build_finding_features().items()
    )
    features_df = findings.select(struct("*").alias("row"), *features)
    # A higher-order function forces interpreted evaluation; the trees are too large for codegen.
    total = aggregate(array(*map(expr, forest)), lit(0.0), lambda acc, x: acc + x)
    return features_df.select(
        inline(array(col("row").withField("score", total / len(forest))))
    )


def scan_secrets(
    documents: DataFrame,
    forest: list[str],
    path_column: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return candidates scoring at least ``min_score``, each redacted to a short ``hint``."""
    scored_df = score_findings(find_candidates(documents, path_column), forest)
    return scored_df.filter(col("score") >= min_score).select(
        "doc_id", "start", "end", F.left("candidate", lit(4)).alias("hint"), "score"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the documents for credentials using a forest trained on synthetic findings."""
    forest = train_random_forest(generate_synthetic_findings(spark))
    return scan_secrets(read_table(spark, data_dir, "documents"), forest, "source")
