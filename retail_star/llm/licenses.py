"""Detect each file's licence from its own notice or from the nearest licence file up the directory tree.

For a licence file, the whole text is the notice. For other files, the notice consists of all comment blocks and
sentences that contain legal keywords or distinctive template terms. Each distinct notice, and each of its paragraphs
and sentences, becomes a sparse TF-IDF vector of unigrams and bigrams. Cosine similarity with the templates is computed
by joining on those terms. Everything runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    length,
    lit,
    log,
    log1p,
    lower,
    map_from_arrays,
    regexp_replace,
    sha2,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    when,
)

from retail_star.llm.license_templates import RESERVED, TEMPLATES
from retail_star.operators.joins import lookup_join
from retail_star.operators.ranking import keep_first
from retail_star.sources.workspace import materialize

# A licence file that matches no template still overrides those in ancestor directories.
UNKNOWN = "NOASSERTION"

THRESHOLD = 0.6

# Keyword stems that mark a sentence as part of a notice, even if it matches no template by itself.
_LEGAL_STEMS = [
    *(
        "licens",
        "licenc",
        "copyright",
        "rights reserved",
        "public domain",
        "creative commons",
        "proprietary",
    ),
    *("permission", "redistribut", "warrant", "liabilit", "merchantab"),
]

# Stop words that introduce a licence without identifying it. They are dropped during tokenization.
_LEAD_INS = [
    *(
        "a",
        "the",
        "this",
        "is",
        "are",
        "under",
        "of",
        "terms",
        "work",
        "file",
        "code",
        "project",
        "content",
    ),
    *(
        "licensed",
        "released",
        "distributed",
        "available",
        "spdx",
        "identifier",
        "version",
        "v",
        "only",
    ),
]

_LICENSE_FILE = r"^([a-z0-9]+[-_])?(licen[cs]e|copying|unlicense)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?$"
_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\r?\n?)++"
_SENTENCE_BREAK = r'(?<=[\pL0-9)"]{2}[.!?]|[0-9]\.)\s+(?![0-9])'
_BIGRAMS_SQL = "array_compact(zip_with(words, slice(words, 2, size(words)), (one, next) -> one || ' ' || next))"
_NOTICE_KEY = ["notice_id", "is_license_file"]


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = THRESHOLD,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols``, ``path``, ``license`` and match details for each row of ``files`` (``path``, ``text``).

    ``origin`` is ``notice``, ``license_file``, ``inherited`` (with the directory in ``inherited_from``) or ``none``.
    ``similarity`` is the cosine similarity, at least ``threshold``. Named licences take precedence over "all rights
    reserved", and ties are broken by identifier. Multiple notices in a file, or licence files in a directory, all
    apply: their licences are joined with ``AND`` and the lowest similarity is reported.
    A null or empty text has no notice, and a null path inherits no licence. Each input row produces one output row,
    including duplicates. Other columns are ignored.
    """
    template_vectors = materialize(
        _template_vectors(files.sparkSession, templates), "license-templates"
    )
    file_texts = files.select(struct(*keep_cols, "path").alias("file"), "path", "text")
    file_notices = materialize(
        _with_notices(file_texts, _LicensePrefilter(template_vectors, threshold)),
        "notices",
    )
    notices = (
        file_notices.filter("notice IS NOT NULL")
        .select(*_NOTICE_KEY, "notice")
        .distinct()
    )
    passage_matches = _best_matches(
        notices, template_vectors, len(templates), threshold
    )
    notice_matches = materialize(_combine_licenses(passage_matches), "license-matches")
    file_licenses = lookup_join(
        file_notices.drop("notice"), notice_matches, _NOTICE_KEY
    ).withColumn("license", coalesce("license", when(col("is_license_file"), UNKNOWN)))
    distinct_licenses = array_distinct(flatten(collect_set(split("license", " AND "))))
    dir_licenses = (
        file_licenses.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            array_join(sort_array(distinct_licenses), " AND ").alias("inherited"),
            F.min("similarity").alias("inherited_similarity"),
        )
    )
    ancestors = (
        file_notices.select("directory")
        .distinct()
        .selectExpr(
            "directory",
            """posexplode(transform(sequence(1, size(split(directory, '/'))), n -> substring_index(directory, '/', n)))
           AS (depth, ancestor)""",
        )
    )
    nearest = keep_first(
        lookup_join(ancestors, dir_licenses, "ancestor", "inner"),
        ["directory"],
        [desc("depth")],
    )
    resolved = lookup_join(file_licenses, nearest, "directory").selectExpr(
        "file",
        "coalesce(license, inherited) AS license",
        "IF(license IS NULL, inherited_similarity, similarity) AS similarity",
        """CASE WHEN is_license_file THEN 'license_file'
                WHEN license IS NOT NULL THEN 'notice'
                WHEN inherited IS NOT NULL THEN 'inherited'
                ELSE 'none' END AS origin""",
        "IF(license IS NULL, ancestor || '/', NULL) AS inherited_from",
    )
    return resolved.select("file.*", *resolved.columns[1:])


class _LicensePrefilter:
    """SQL predicates that filter out text with no legal keyword that cannot reach ``threshold`` with any template.

    Cosine similarity is bounded by the norm of either unit vector restricted to the shared terms. Each template's
    shortest terms, which are common in unrelated text, can therefore be ignored as long as their combined norm stays
    below the threshold. A match must contain one of the remaining, distinctive terms.
    """

    def __init__(self, vectors: DataFrame, threshold: float):
        # Allow for similarities being rounded to six decimal places.
        self.least = max(threshold - 1e-6, 0)
        shortest_first = Window.partitionBy("license", "wording").orderBy(
            length("term"), "expected", "term"
        )
        terms = vectors.withColumn(
            "bound", sqrt(F.sum(col("expected") ** 2).over(shortest_first))
        ).collect()
        self.known = _to_sql_list(row.term for row in terms)
        self.telling = _to_sql_list(
            row.term for row in terms if row.bound >= self.least
        )
        self.whole = _to_sql_list(
            row.term for row in terms if round(row.expected, 6) == 1
        )

    def may_hold_notice(self, text_sql: str) -> str:
        return self._passes(text_sql, "true")

    def may_be_notice(self, text_sql: str) -> str:
        """Build a stricter predicate that also bounds similarity using the text's own vector.

        The bound holds because out-of-vocabulary (OOV) terms have the highest IDF and (1 + ln n)^2 < 1.5 n.
        A single word, such as the German ``Mit.``, identifies a licence only if it matches an entire template.
        """
        n_known = f"1.5 * size(filter(terms, term -> term IN ({self.known})))"
        n_oov = (
            f"size(array_distinct(filter(terms, term -> term NOT IN ({self.known}))))"
        )
        is_phrase = rf"size(array_distinct(regexp_extract_all({text_sql}, r'\pL+|[0-9]+', 0))) > 1"
        eligible = f"({is_phrase} OR get(terms, 0) IN ({self.whole}))"
        return self._passes(
            text_sql,
            f"{n_known} * {1 - self.least**2}D >= {n_oov} * {self.least**2}D AND {eligible}",
        )

    def _passes(self, text_sql: str, condition: str) -> str:
        stems = " OR ".join(f"contains({text_sql}, '{stem}')" for stem in _LEGAL_STEMS)
        terms = f"transform(array({_tokenize_sql(text_sql)}), words -> concat(words, {_BIGRAMS_SQL}))"
        return f"({stems} OR exists({terms}, terms -> exists(terms, term -> term IN ({self.telling})) AND {condition}))"


def _to_sql_list(terms: Iterable[str]) -> str:
    return ", ".join(f"'{term}'" for term in sorted(set(terms))) or "''"


def _with_notices(files: DataFrame, prefilter: _LicensePrefilter) -> DataFrame:
    """Extract each file's notice and ``directory``, formatted as ``/a/b`` (the empty string for the root)."""
    headers = f"filter(regexp_extract_all(text, r'{_COMMENT_BLOCK}', 0), block -> {prefilter.may_be_notice('block')})"
    sentences = rf"""
        flatten(transform(filter(split(text, '\n'), line -> {prefilter.may_hold_notice("line")}),
                          line -> filter(split(line, r'{_SENTENCE_BREAK}'), part -> {prefilter.may_be_notice("part")})))
    """
    joined = rf"array_join(concat({headers}, {sentences}), '\n\n')"
    excerpts = f"get(array_remove(array({joined}), ''), 0)"
    return (
        files.selectExpr(
            "file",
            r"regexp_replace('/' || path, r'[/\\](\.?[/\\])*+', '/') path",
            "lower(text) text",
        )
        .withColumn("directory", regexp_replace("path", r"/[^/]*\z", ""))
        .withColumn(
            "is_license_file",
            lower(substring_index("path", "/", -1)).rlike(_LICENSE_FILE),
        )
        .selectExpr(
            "file",
            "directory",
            "is_license_file",
            f"IF(is_license_file, text, {excerpts}) AS notice",
        )
        .withColumn("notice_id", sha2("notice", 256))
    )


def _template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build template TF-IDF vectors. IDF is computed over licences, so matches are independent of the corpus."""
    counts = _term_counts(_template_rows(spark, templates), ["license", "wording"])
    idf = counts.groupBy("term").agg(
        log1p(len(templates) / count_distinct("license")).alias("rarity")
    )
    return _normalize_vectors(
        counts.join(broadcast(idf), "term"), ["license", "wording"], "expected"
    )


def _normalize_vectors(
    counts: DataFrame, key_cols: list[str], output_col: str
) -> DataFrame:
    weight = (1 + log("count")) * col("rarity")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*key_cols)))
    return counts.select(*key_cols, "term", "rarity", (weight / norm).alias(output_col))


def _best_matches(
    notices: DataFrame, vectors: DataFrame, n_licenses: int, threshold: float
) -> DataFrame:
    """Return each passage's best-matching licence, with the terms it shares with the template as ``evidence``."""
    key_cols = [*_NOTICE_KEY, "passage"]
    paragraphs = r"split(notice, r'\n\s*\n')"
    sentences = f"flatten(transform({paragraphs}, paragraph -> split(paragraph, r'{_SENTENCE_BREAK}')))"
    passages = f"posexplode(array_distinct(concat(array(notice), {paragraphs}, {sentences}))) AS (passage, text)"
    # Templates are safe to broadcast: they are configuration and do not grow with the corpus.
    idf = broadcast(vectors.select("term", "rarity").distinct())
    template_weights = broadcast(vectors.drop("rarity"))
    counts = _term_counts(notices.selectExpr(*_NOTICE_KEY, passages), key_cols).join(
        idf, "term", "left"
    )
    similarities = (
        _normalize_vectors(
            counts.withColumn("rarity", coalesce("rarity", log1p(lit(n_licenses)))),
            key_cols,
            "found",
        )
        .join(template_weights, "term")
        .groupBy(*key_cols, "license", "wording")
        .agg(
            expr("round(sum(found * expected), 6) AS similarity"),
            expr("sort_array(collect_list(term)) evidence"),
        )
        .filter(col("similarity") >= threshold)
    )
    return keep_first(
        similarities,
        key_cols,
        [col("license") == RESERVED, desc("similarity"), "license"],
    )


def _combine_licenses(passage_matches: DataFrame) -> DataFrame:
    """Combine the licences that have independent evidence into one row per notice.

    Passages overlap, so a fragment of one licence, or a mix of two, can match a related licence. These false positives
    are dropped when their evidence is a proper subset of another match's or is covered by higher-scoring matches.
    Licence texts also mention each other by name, so in a licence file a fully specified licence takes precedence over
    an unversioned name.
    """
    unversioned = "is_license_file AND license RLIKE '-[0-9.]+$' AND NOT exists(evidence, term -> term RLIKE '^[0-9]')"
    priority = f"CASE WHEN license = '{RESERVED}' THEN 2 WHEN {unversioned} THEN 1 ELSE 0 END AS vagueness"
    is_subset = "size(one.evidence) < size(other.evidence) AND size(array_except(one.evidence, other.evidence)) = 0"
    adds_terms = (
        "size(array_except(one.evidence, flatten(slice(found.evidence, 1, i)))) > 0"
    )
    neg_scores = "transform(licenses, name -> array_min(filter(every, one -> one.license = name).negated))"
    return (
        passage_matches.groupBy(*_NOTICE_KEY, "license", "evidence")
        .agg((-F.max("similarity")).alias("negated"))
        .groupBy(*_NOTICE_KEY)
        .agg(
            expr(
                f"sort_array(collect_list(struct({priority}, negated, license, evidence))) AS every"
            )
        )
        .withColumn(
            "found", expr("filter(every, one -> one.vagueness = every[0].vagueness)")
        )
        .withColumn(
            "found",
            expr(f"filter(found, one -> NOT exists(found, other -> {is_subset}))"),
        )
        .withColumn(
            "licenses",
            expr(
                f"sort_array(array_distinct(filter(found, (one, i) -> {adds_terms}).license))"
            ),
        )
        .selectExpr(
            *_NOTICE_KEY,
            "array_join(licenses, ' AND ') AS license",
            f"-array_max({neg_scores}) AS similarity",
        )
    )


def _template_rows(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per template, including each licence's SPDX tag as an additional template."""
    variants = [
        lit([f"SPDX-License-Identifier: {spdx_id}", *texts])
        for spdx_id, texts in templates.items()
    ]
    by_license = explode(map_from_arrays(lit(list(templates)), array(*variants))).alias(
        "license", "texts"
    )
    return (
        spark.sql("SELECT 1")
        .select(by_license)
        .selectExpr("license", "posexplode(texts) AS (wording, text)")
    )


def _tokenize_sql(text_sql: str) -> str:
    """Build SQL that splits lowercase text into words and version numbers, normalizing ``licence`` and ``2.0``."""
    cleaned = rf"regexp_replace(replace({text_sql}, 'licenc', 'licens'), r'\.0(?<=[0-9]\.0)(?![0-9])', '')"
    stop_words = _to_sql_list(_LEAD_INS)
    return rf"filter(regexp_extract_all({cleaned}, r'\pL+|[0-9]+(?:\.[0-9]+)?', 0), word -> word NOT IN ({stop_words}))"


def _term_counts(texts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Count unigrams and bigrams per key."""
    tokenized = texts.selectExpr(*key_cols, f"{_tokenize_sql('lower(text)')} AS words")
    terms = tokenized.selectExpr(
        *key_cols, f"explode(concat(words, {_BIGRAMS_SQL})) AS term"
    )
    return terms.groupBy(*key_cols, "term").count()
