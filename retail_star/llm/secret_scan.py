"""Detection and redaction of credentials in text.

High-recall regexes extract candidates: long tokens, assigned values, passwords in URLs and private keys. Most are
false positives, such as long words, checksums and placeholders. A random forest classifies them by length,
character class transitions, dictionary word coverage, file path and surrounding context. It is trained on labelled
findings and then compiled to a SQL expression, so scanning is a single projection in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    octet_length,
    split,
    when,
    xxhash64,
)

from retail_star.sources.workspace import cached

REDACTION = "[SECRET]"

# Words common in identifiers and placeholders, regardless of the corpus language.
CODE_WORDS = """
    access account admin api auth bucket change client config data default dummy env example fake file get here host
    insert key local main manager name none null pass password path private project public read replace request sample
    secret server service session settings string test todo token user value with your
""".split()

_SHORTEST_WORD, _LONGEST_WORD = 3, 8
_CONTEXT_CHARS = 48

_CANDIDATE = "(?<![A-Za-z0-9])(?:{})".format(
    "|".join(
        [
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
            r"(?<=[\x22\x27])(?<=[=:] ?.)(?!\w{1,20}://)[^\s\x22\x27]{6,}+(?=[\x22\x27])",
            r"(?<=:)(?<=://[\w.-]{1,40}:)[^\s@/]{6,}+(?=@)",
            r"(?<=[=:] ?)(?<=(?i:pass|passwd|password|pwd|secret|token|key) ?[=:] ?)[^\s\x22\x27&;,]{6,}+",
            r"[\w+/-]{16,}+(?:\.[\w-]{10,}+)*+={0,2}",
        ]
    )
)

# Known credential prefixes, and context keywords that indicate the type of a nearby value.
_ISSUER_PREFIX = r"^(AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|hf_|npm_|-----BEGIN)"
_CREDENTIAL_NAME = r"(?i)(pass|pwd|secret|token|key|auth|bearer|credential)\w*(\W+is)?\W*$|://[\w.-]+:$"
_NON_SECRET_NAME = r"(?i)(sha\d*|md5|hash|checksum|digest|commit|revision|etag|integrity|uuid|(\b|_)id)\W*$"
_EXAMPLE_WORD = r"(?i)example|sample|dummy|placeholder|fake"
_EXAMPLE_PATH = r"(?i)(^|[/_.])(tests?|specs?|examples?|samples?|fixtures?|docs?)([/_.]|$)|\.(lock|sum)$"
_SETTINGS_PATH = (
    r"(?i)\.(env|ini|cfg|conf|ya?ml|toml|properties|pem)$|config|settings|credentials"
)


def frequent_words(docs: DataFrame, n_words: int = 2000) -> list[str]:
    """Return the ``n_words`` most frequent short words in the corpus, for use as a dictionary of its languages."""
    words = docs.select(explode(split("text", " ")).alias("word"))
    counts = (
        words.filter(octet_length("word").between(_SHORTEST_WORD, _LONGEST_WORD))
        .groupBy("word")
        .count()
    )
    # In the sort key, the regex runs once per distinct word; a filter would be pushed down below the aggregation.
    frequency = when(col("word").rlike(r"\A[a-z]+\z"), col("count")).alias("uses")
    return [
        word
        for word, count in counts.select("word", frequency)
        .orderBy(desc("uses"), "word")
        .take(n_words)
        if count
    ]


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest. A candidate is a secret if at least a ``threshold`` fraction of the trees vote for it."""

    dictionary: Sequence[str]
    forest: str
    threshold: float = 0.5

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = (),
        max_findings: int = 100_000,
        n_trees: int = 25,
        max_depth: int = 8,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on findings with ``candidate``, ``before``, ``after``, ``path`` and the label ``is_secret``.

        Findings without a candidate or label are dropped and the rest are deduplicated. At most ``max_findings`` are
        sampled by lowest hash, so the model does not depend on input order or partitioning.
        """
        words = sorted({word for word in [*dictionary, *CODE_WORDS] if word.isalpha()})
        labelled_df = findings.select(
            "candidate", "before", "after", "path", "is_secret"
        ).fillna("", ["before", "after"])
        distinct_df = labelled_df.filter(
            "candidate != '' AND is_secret IS NOT NULL"
        ).distinct()
        features = _feature_expressions(words, "path")
        sample_df = (
            distinct_df.orderBy(xxhash64(*labelled_df.columns))
            .limit(max_findings)
            .selectExpr(
                "struct(candidate, before, after) AS _found", "path", "is_secret"
            )
            .selectExpr(
                "double(is_secret) AS label",
                *(f"double({sql}) AS {name}" for name, sql in features.items()),
            )
        )
        with cached(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                sample_df
            )
        ) as train_df:
            if train_df.select("label").distinct().count() < 2:
                raise ValueError("Training needs both secrets and false positives.")
            model = RandomForestClassifier(
                numTrees=n_trees, maxDepth=max_depth, seed=seed
            ).fit(train_df)
        trees = [
            _tree_sql(_parse_tree_nodes(text), list(features))
            for text in model.toDebugString.split("Tree ")[1:]
        ]
        return cls(words, f"({' + '.join(trees)}) / {len(trees)}")

    def find(self, docs: DataFrame, path_col: str = "source") -> DataFrame:
        """Return one row per candidate in ``text`` for review, with the columns that :meth:`train` expects.

        Also returns ``doc_id``, the zero-based ``start`` and ``length`` in characters, and ``score``. ``path_col``
        names the nullable column holding the document's source path. Null or empty text has no candidates. Duplicate
        rows are dropped, and a null ``doc_id`` passes through. Other columns are ignored.
        """
        doc_keys = ["doc_id", "path", "text_hash"]
        exploded_df = docs.select(
            "doc_id", col(path_col).alias("path"), "text"
        ).selectExpr(
            "doc_id",
            "path",
            "xxhash64(text) AS text_hash",
            f"posexplode({self._scored('path')}) AS (place, found)",
        )
        candidates_df = exploded_df.selectExpr(
            *doc_keys,
            "place",
            *(f"found.{field}" for field in ("candidate", "before", "after", "score")),
            "bigint(length(found.candidate)) AS length",
            "length(found.gap) AS gap",
        )
        end_offset = F.sum(col("gap") + col("length")).over(
            Window.partitionBy(*doc_keys).orderBy("place")
        )
        return (
            candidates_df.filter("candidate IS NOT NULL")
            .distinct()
            .select(
                "doc_id",
                (end_offset - col("length")).alias("start"),
                *("length", "candidate", "before", "after", "path", "score"),
                (col("score") >= self.threshold).alias("is_secret"),
            )
        )

    def redact(self, docs: DataFrame, path_col: str = "source") -> DataFrame:
        """Replace each secret in ``text`` with :data:`REDACTION`. All rows, other columns and null text are preserved."""
        replacement_sql = (
            f"IF(_part.score >= {self.threshold}, '{REDACTION}', _part.candidate)"
        )
        parts_sql = f"transform({self._scored(path_col)}, _part -> concat_ws('', _part.gap, {replacement_sql}))"
        return docs.withColumn("text", expr(f"array_join({parts_sql}, '')"))

    def _scored(self, path_col: str) -> str:
        """Build SQL that splits the text into parts: a ``gap``, then a scored ``candidate`` (null in the last part)."""
        fields = ", ".join(
            f"double({sql}) AS {name}"
            for name, sql in _feature_expressions(self.dictionary, path_col).items()
        )
        # A lambda over a one-element array acts as a let binding, so an expensive expression is evaluated only once.
        parts_sql = f"""
            transform(array(split(text, r'{_CANDIDATE}', -1)), _gaps ->
                zip_with(
                    zip_with(_gaps, slice(_gaps, 2, size(_gaps)), (_gap, _next) -> struct(_gap AS gap, _next AS next)),
                    IF(size(_gaps) > 1, regexp_extract_all(text, r'{_CANDIDATE}', 0), array()),
                    (_around, _candidate) -> struct(
                        _around.gap AS gap,
                        _candidate AS candidate,
                        right(_around.gap, {_CONTEXT_CHARS}) AS before,
                        left(_around.next, {_CONTEXT_CHARS}) AS after)))[0]
        """
        score_sql = f"transform(array(struct({fields})), _features -> {self.forest})[0]"
        return f"""
            transform({parts_sql}, _found -> struct(
                _found.gap AS gap, _found.candidate AS candidate, _found.before AS before, _found.after AS after,
                IF(_found.candidate IS NULL, NULL, {score_sql}) AS score))
        """


def _feature_expressions(dictionary: Sequence[str], path_col: str) -> dict[str, str]:
    """Return the SQL expression for each model feature of the finding struct ``_found``."""
    value = "_found.candidate"
    length = "length(_found.candidate)"
    word_literals = ", ".join(f"'{word}'" for word in dictionary)
    # Extract the letters starting at each position, then find the length of the longest dictionary word there.
    lookaheads = (
        rf"regexp_extract_all(lower({value}), r'(?=([a-z]{{1,{_LONGEST_WORD}}}))', 1)"
    )
    longest_match = f"""
        array_max(filter(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}),
                         _n -> _n <= length(_letters) AND left(_letters, _n) IN ({word_literals})))
    """
    coverage = f"""
        aggregate(transform({lookaheads}, _letters -> {longest_match}), struct(0 AS reach, 0 AS covered),
                  (_so_far, _word) -> struct(greatest(_so_far.reach - 1, _word) AS reach,
                                             _so_far.covered + int(greatest(_so_far.reach - 1, _word) > 0) AS covered))
    """
    return {
        "length": length,
        "transitions": f"(regexp_count({value}, '[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+') - 1) / {length}",
        "repeats": rf"regexp_count({value}, r'(.)(?=\1)') / {length}",
        "digits": f"regexp_count({value}, '[0-9]') / {length}",
        "capitals": f"regexp_count({value}, '[A-Z]') / {length}",
        "separators": f"regexp_count({value}, '[-_./]') / {length}",
        "coverage": f"{coverage}.covered / {length}",
        "issuer_prefix": f"{value} RLIKE r'{_ISSUER_PREFIX}'",
        "assigned": r"_found.before RLIKE r'[=:]\W{0,3}$'",
        "credential_name": f"_found.before RLIKE r'{_CREDENTIAL_NAME}'",
        "harmless_name": f"_found.before RLIKE r'{_NON_SECRET_NAME}'",
        "example_nearby": f"concat_ws(' ', _found.before, {value}, _found.after) RLIKE r'{_EXAMPLE_WORD}'",
        "example_path": f"coalesce(`{path_col}`, '') RLIKE r'{_EXAMPLE_PATH}'",
        "settings_path": f"coalesce(`{path_col}`, '') RLIKE r'{_SETTINGS_PATH}'",
    }


def _parse_tree_nodes(debug_string: str) -> Iterator[tuple[str, str, str]]:
    """Parse a tree's splits and leaves in preorder from its debug string, the only form that PySpark exposes."""
    return iter(
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)
    )


def _tree_sql(
    nodes: Iterator[tuple[str, str, str]], feature_names: Sequence[str]
) -> str:
    feature_idx, threshold, prediction = next(nodes)
    if prediction:
        return f"{prediction}D"
    left_sql = _tree_sql(nodes, feature_names)
    right_sql = _tree_sql(nodes, feature_names)
    return f"IF(_features.{feature_names[int(feature_idx)]} <= {threshold}D, {left_sql}, {right_sql})"
