"""Synthetic labelled findings for bootstrapping a secret scanner before reviewed findings are available.

A library cannot ship real credentials, so this module generates random strings in credential formats along with
common false positives, each in a typical context. None of the values is a valid credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, lit, pmod, size, when, xxhash64

from retail_star.llm.secret_scan import CODE_WORDS

# Context that precedes a candidate value.
_CREDENTIAL_CONTEXTS = [
    *(
        'token = "',
        'TOKEN = "',
        "api_key: ",
        "SECRET_KEY=",
        '"client_secret": "',
        "Authorization: Bearer ",
    ),
    *("access_token='", "the key is "),
]
_PASSWORD_CONTEXTS = [
    'password = "',
    "DB_PASSWORD=",
    "passwd: ",
    '"pwd": "',
    "postgres://app:",
]
_NON_SECRET_CONTEXTS = [
    "commit ",
    "sha256: ",
    'checksum = "',
    '"id": "',
    "request_id=",
    'integrity="',
    "ETag: ",
]
_SETTING_CONTEXTS = ['name = "', 'class="', '"path": "', "title: '"]
_PROSE_CONTEXTS = ["", "and the ", "see ", "then.\n", "of (", "!! "]

_USUAL_PATHS = [
    None,
    "web",
    "web",
    "forum",
    "src/app.py",
    "deploy/.env",
    "config/settings.yml",
]
_EXAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "package.lock",
]

_ISSUER = "elt(1 + n % 6, 'ghp_', 'glpat-', 'sk_live_', 'sk-', 'AIza', 'xoxb-')"
_KEY_BLOCK = r"-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----"
_PLACEHOLDER = "elt(1 + n % 3, '<%s>', '$' || '{%s}', '%s')"

# One template per finding type: (label, preceding contexts, SQL expression over the random columns generated below).
_FINDING_TEMPLATES = [
    (True, _CREDENTIAL_CONTEXTS, "left(hex, 32 + 8 * (n % 5))"),
    (True, _CREDENTIAL_CONTEXTS, "upper(left(hex, 32 + 8 * (n % 5)))"),
    (True, _CREDENTIAL_CONTEXTS, "left(mixed, 16 + n % 48)"),
    (True, _CREDENTIAL_CONTEXTS, "left(encoded, 22 + n % 44) || '='"),
    (True, _PASSWORD_CONTEXTS, "left(mixed, 8 + n % 16)"),
    (
        True,
        _PASSWORD_CONTEXTS,
        "initcap(left(letters, 4 + n % 6)) || left(digits, 1 + n % 4) || substring('!#$%*', n % 7, 1)",
    ),
    (True, _CREDENTIAL_CONTEXTS + _PROSE_CONTEXTS, "'AKIA' || upper(left(mixed, 16))"),
    (True, _CREDENTIAL_CONTEXTS + _PROSE_CONTEXTS, f"{_ISSUER} || left(mixed, 36)"),
    (
        True,
        _CREDENTIAL_CONTEXTS + _PROSE_CONTEXTS,
        "concat_ws('.', 'eyJ' || left(mixed, 33), 'eyJ' || mixed, right(mixed, 43))",
    ),
    (
        True,
        _PROSE_CONTEXTS,
        f"format_string('{_KEY_BLOCK}', repeat(encoded, 1 + n % 20))",
    ),
    (
        False,
        _NON_SECRET_CONTEXTS + _PROSE_CONTEXTS,
        "IF(n % 4 = 0, upper(left(hex, 40)), left(hex, 32 + 8 * (n % 5)))",
    ),
    (
        False,
        _NON_SECRET_CONTEXTS + _PROSE_CONTEXTS,
        "regexp_replace(hex, '(.{8})(.{4})(.{4})(.{4})(.{12}).*', '$1-$2-$3-$4-$5')",
    ),
    (False, _NON_SECRET_CONTEXTS, "left(encoded, 22 + n % 44) || '='"),
    (
        False,
        _PROSE_CONTEXTS + _NON_SECRET_CONTEXTS,
        "regexp_replace(left(digits, 14 + n % 7), '(....)', IF(n % 2 = 0, '$1', '$1-'))",
    ),
    (
        False,
        _PROSE_CONTEXTS + _SETTING_CONTEXTS,
        "left(elt(1 + n % 3, letters, initcap(letters), upper(letters)), 16 + n % 23)",
    ),
    (
        False,
        _PROSE_CONTEXTS,
        "elt(1 + n % 3, compound, initcap(compound), upper(compound)) || left(letters, n % 7)",
    ),
    (
        False,
        _PROSE_CONTEXTS + _SETTING_CONTEXTS,
        "array_join(words, elt(1 + n % 3, '/', '_', '-')) || '/' || left(digits, n % 5)",
    ),
    (
        False,
        _PROSE_CONTEXTS + _SETTING_CONTEXTS,
        "concat_ws('/', left(letters, 3), right(letters, 6 + n % 9), left(digits, n % 7))",
    ),
    (
        False,
        _CREDENTIAL_CONTEXTS + _PASSWORD_CONTEXTS + _SETTING_CONTEXTS,
        "array_join(words, elt(1 + n % 4, '_', '-', '.', ''))",
    ),
    (
        False,
        _CREDENTIAL_CONTEXTS + _PASSWORD_CONTEXTS + _SETTING_CONTEXTS,
        "array_join(transform(words, word -> initcap(word)), '')",
    ),
    (
        False,
        _CREDENTIAL_CONTEXTS + _PASSWORD_CONTEXTS,
        f"format_string({_PLACEHOLDER}, upper(array_join(words, '_')))",
    ),
    (
        False,
        _CREDENTIAL_CONTEXTS + _PASSWORD_CONTEXTS,
        "IF(n % 3 = 0, 'ghp_', '') || repeat(substr('x0*X', 1 + n % 4, 1), 6 + n % 35)",
    ),
    (
        False,
        _CREDENTIAL_CONTEXTS + _PROSE_CONTEXTS,
        "'AKIA' || upper(left(mixed, 9)) || 'EXAMPLE'",
    ),
]


def generate_starter_findings(
    spark: SparkSession, per_kind: int = 200, seed: int = 0
) -> DataFrame:
    """Generate ``per_kind`` findings per template, with the schema expected by :meth:`SecretScanner.train`."""

    def random_choice(options: list | Column, salt: str) -> Column:
        options_col = lit(options)
        return get(
            options_col,
            pmod(xxhash64("id", lit(f"{seed}/{salt}")), size(options_col)).cast("int"),
        )

    def select_by_template(values: list) -> Column:
        return get(
            array(*map(lit, values)), (col("id") % len(_FINDING_TEMPLATES)).cast("int")
        )

    random_df = (
        spark.range(per_kind * len(_FINDING_TEMPLATES), numPartitions=1)
        .withColumn(
            "words", array(*(random_choice(CODE_WORDS, f"word {i}") for i in range(4)))
        )
        .selectExpr(
            "*",
            f"int(pmod(xxhash64(id, {seed}), 1000003)) AS n",
            f"sha2(id || '/{seed}', 512) AS hex",
        )
        .withColumn("words", expr("slice(words, 1, 2 + n DIV 12 % 3)"))
        .withColumn("encoded", expr(r"regexp_replace(base64(unhex(hex)), r'\s|=', '')"))
        .selectExpr(
            "*",
            "array_join(words, '') AS compound",
            "regexp_replace(encoded, '[+/]', '') AS mixed",
            "lower(regexp_replace(encoded, '[^A-Za-z]', '')) AS letters",
            "regexp_replace(hex, '[a-f]', '') AS digits",
        )
    )
    labels, contexts, value_exprs = zip(*_FINDING_TEMPLATES)
    is_secret = select_by_template(labels)
    # Credentials do leak through tests and documentation, but placeholders are far more common there.
    paths = when(is_secret, lit(_USUAL_PATHS * 3 + _EXAMPLE_PATHS)).otherwise(
        lit(_USUAL_PATHS + _EXAMPLE_PATHS)
    )
    return random_df.select(
        select_by_template([expr(value_expr) for value_expr in value_exprs]).alias(
            "candidate"
        ),
        random_choice(select_by_template(contexts), "before").alias("before"),
        random_choice(['"\n', " and then", "", ";"], "after").alias("after"),
        random_choice(paths, "path").alias("path"),
        is_secret.alias("is_secret"),
    )
