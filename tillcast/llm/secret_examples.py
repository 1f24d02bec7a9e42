"""Synthetic labelled findings to bootstrap training until enough reviewed findings are available.

Every value is generated from a hash of its row number; none is a real credential.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    initcap,
    inline,
    left,
    lit,
    pmod,
    regexp_replace,
    repeat,
    sha2,
    struct,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tillcast.llm.secret_features import VENDOR_PREFIXES, DICTIONARY

# Context that can precede a finding, grouped by the type of value it indicates.
_KEY_PREFIXES = (
    'token = "',
    "API_KEY=",
    '"client_secret": "',
    "Authorization: Bearer ",
    "access_key: ",
    'AUTH_TOKEN = "',
    "?apikey=",
    "the secret is ",
    "SECRET_KEY = '",
)
_PASSWORD_PREFIXES = (
    'password = "',
    "DB_PASSWORD=",
    '"passwd": "',
    "pwd='",
    "postgres://admin:",
)
_IDENTIFIER_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    '"integrity": "',
    'id = "',
    "request_id=",
    'ETag: "',
    "md5 ",
    "uuid: ",
    'hash = "',
)
_OTHER_PREFIXES = (
    "",
    "and so it was ",
    "see ",
    "the end. ",
    "call\n",
    'name = "',
    "class=",
    "(",
)
# Context that can follow a finding.
_SUFFIXES = ("", '"', '" and then', "\n", "', timeout=5)", " for more", ". The")
_EXAMPLE_SUFFIXES = ('"  # dummy value', " (example only)", '" is a placeholder')
# Source paths to assign to findings.
_PRODUCTION_PATHS = (
    "",
    "web",
    "forum",
    "src/main.py",
    "config/prod.yaml",
    ".env",
    "deploy/run.sh",
)
_HARMLESS_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "fixtures/users.json",
    "yarn.lock",
)


def generate_seed_findings(
    spark: SparkSession, rows_per_category: int = 400
) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    row_hash = sha2(col("id").cast("string"), 512)
    base64 = regexp_replace(F.base64(unhex(row_hash)), r"\s", "")
    alnum = translate(base64, "+/=", "")
    length = _random_choice("size", 16, 20, 24, 32, 36, 40, 40, 48, 64)
    words = [_random_choice(f"word {i}", *DICTIONARY) for i in range(3)]
    digits = regexp_replace(row_hash, "[a-f]", "")
    values_df = spark.range(rows_per_category, numPartitions=1).withColumns(
        {
            "digest": _random_choice(
                "digest",
                left(row_hash, length),
                upper(left(row_hash, length)),
                regexp_replace(
                    row_hash, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
                ),
            ),
            "random": left(_random_choice("random", alnum, base64), length),
            "branded": _random_choice(
                "branded",
                concat(_random_choice("brand", *VENDOR_PREFIXES), left(alnum, length)),
                concat(
                    _random_choice("brand", *VENDOR_PREFIXES),
                    upper(alnum).substr(1, 16),
                ),
                concat(lit("-----BEGIN PRIVATE KEY-----\n"), repeat(base64, 8)),
            ),
            "password": _random_choice(
                "password",
                alnum.substr(1, 12),
                concat(initcap(alnum.substr(1, 6)), digits.substr(1, 3), lit("!")),
                concat(
                    translate(row_hash, "0123456789", "ghilmnorst").substr(1, 7),
                    lit("7"),
                ),
            ),
            "number": _random_choice(
                "number",
                left(digits, _random_choice("digits", 16, 16, 19, 24)),
                regexp_replace(digits, "(.)(.{3})(.{4})(.{4}).*", "+$1-$2-$3-$4"),
            ),
            "wordy": _random_choice(
                "wordy",
                concat(*map(initcap, words)),
                concat_ws("_", *words),
                concat_ws("/", *words),
                concat(lit("${"), upper(concat_ws("_", *words[:2])), lit("}")),
                upper(regexp_replace(alnum, "[0-9]", "")).substr(1, 17),
                repeat(
                    _random_choice("filler", "x", "X", "*", "0"),
                    _random_choice("fill", 8, 12, 16, 32, 40),
                ),
                words[0],
            ),
        }
    )
    opaque_token = _random_choice("opaque", col("digest"), col("random"))
    secret_prefixes = _KEY_PREFIXES + _PASSWORD_PREFIXES
    benign_prefixes = _IDENTIFIER_PREFIXES + _OTHER_PREFIXES
    categories = (
        _build_finding(True, opaque_token, _KEY_PREFIXES),
        _build_finding(True, col("digest"), secret_prefixes),
        _build_finding(True, left(digits, length), secret_prefixes),
        _build_finding(True, col("branded"), _KEY_PREFIXES + _OTHER_PREFIXES),
        _build_finding(
            True, col("password"), _PASSWORD_PREFIXES, paths=_PRODUCTION_PATHS
        ),
        _build_finding(
            False, col("password"), _PASSWORD_PREFIXES, paths=_HARMLESS_PATHS
        ),
        _build_finding(False, col("password"), benign_prefixes),
        _build_finding(
            False,
            opaque_token,
            secret_prefixes,
            tails=_EXAMPLE_SUFFIXES,
            paths=_HARMLESS_PATHS,
        ),
        _build_finding(False, opaque_token, benign_prefixes),
        _build_finding(False, col("number"), benign_prefixes),
        _build_finding(False, col("wordy"), secret_prefixes + benign_prefixes),
    )
    return values_df.select(inline(array(*categories)))


def _build_finding(
    is_secret: bool,
    value: Column,
    prefixes: tuple[str, ...],
    tails: tuple[str, ...] = _SUFFIXES,
    paths: tuple[str, ...] = _PRODUCTION_PATHS + _HARMLESS_PATHS,
) -> Column:
    return struct(
        value.alias("value"),
        _random_choice("before", *prefixes).alias("before"),
        _random_choice("after", *tails).alias("after"),
        _random_choice("path", *paths).alias("path"),
        lit(is_secret).alias("is_secret"),
    )


def _random_choice(salt: str, *options) -> Column:
    """Pick one option per row by hashing its id. Different salts give independent choices."""
    return array(*map(lit, options))[pmod(xxhash64(lit(salt), "id"), len(options))]
