"""Regex patterns for candidate secrets, and the features used to filter out false positives."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
    size,
    split,
)

# Number of context characters on each side of a candidate.
CONTEXT = 48

_TOKEN = "[A-Za-z0-9+/_-]"
_PLAIN_WORD = f"[A-Za-z][a-z]*+(?!{_TOKEN})"
# In order: a private key block, a quoted or unquoted assigned value, a password in a URL, a signed
# JWT, any long token that is not a plain word, and an unquoted value that contains a digit and
# ends a config line.
_CANDIDATE_PATTERNS = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:\r?\n[\w-]++: .*+){0,8}"
    r"[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z ]{0,32}-----)?",
    r"""(?<=["'])(?<=[=:] {0,8}.|=> {0,8}.)[^\s"']{6,}+(?=["'])""",
    r"""(?<=\w=)[^\s"'&;,<>=]{6,}+=*""",
    r"(?<=:)(?<=://[\w.-]{0,64}:)[^\s@/]{4,}+(?=@)",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    rf"(?={_TOKEN}{{16}})(?!{_PLAIN_WORD}){_TOKEN}++(?:={{1,2}}(?![\w\"'$]))?",
    r"""(?<=[=:] )(?=[^\s\d]*+\d)[^\s"':=,;()<>]{6,}+(?= *+(?:[\r\n]|\z))""",
)
CANDIDATE = f"(?<!{_TOKEN})(?:{'|'.join(_CANDIDATE_PATTERNS)})"

# Credential prefixes used by well-known services.
VENDOR_PREFIXES = tuple(
    "AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-".split()
)
# Words that are common in identifiers and placeholders but not in random keys.
DICTIONARY = tuple(
    """access account admin application base buffer build cache change class client code config
    content context controller create data default delete dummy element error event example factory
    fake field file format function handler header here image index input insert interface item
    library list local manager message model module name none null number object option output
    package page password path placeholder private public query redacted replace request resource
    response result sample secret server service session setting source string system table test
    text token type undefined update user value version view window your""".split()
)
# Context keywords that indicate a credential, a benign identifier, or an example value.
_SECRET_WORDS = r"auth(?!ors?\b)|bearer|credential|key|pass|pwd|secret|token"
_IDENTIFIER_WORDS = (
    r"checksum|commit|digest|etag|hash|(\b|_|uu)id\b|integrity|md5|public|\bsha"
)
_EXAMPLE_WORDS = r"\b(dummy|example|fake|placeholder|sample)\b(?!\.\w)"
# Path patterns where findings are usually false positives or real secrets, respectively.
_HARMLESS_PATHS = (
    r"(\b|_)(docs?|examples?|fixtures?|lock|mocks?|readme|spec|tests?)(\b|_)"
)
_SETTINGS_PATHS = (
    r"conf|credential|deploy|\.env|\.ini|\.properties|secret|settings|\.ya?ml"
)


def candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build a feature array of doubles from a candidate's value, context and source path."""
    before = lower(right(before, lit(CONTEXT)))
    after = lower(left(after, lit(CONTEXT)))
    path = lower(path)
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def follows_keyword(keywords: str) -> Column:
        return before.rlike(rf"({keywords})\w*(\W{{0,5}}(is )?|\W? *(=>?|:) *\W?)$")

    features = (
        length,
        # Character class transition rate and distinct character count.
        regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / length,
        size(array_distinct(split(value, ""))),
        match_ratio("[0-9]"),
        match_ratio("[^A-Za-z0-9]"),
        match_ratio("|".join(DICTIONARY), lower(value)),
        value.rlike("^[0-9A-Fa-f-]+$"),
        value.rlike(f"^({'|'.join(VENDOR_PREFIXES)}|-----BEGIN)"),
        path.rlike(_HARMLESS_PATHS),
        path.rlike(_SETTINGS_PATHS),
        follows_keyword(_SECRET_WORDS) | before.rlike(r"://[\w.-]*:$"),
        follows_keyword(_IDENTIFIER_WORDS),
        concat_ws(" ", before, after).rlike(_EXAMPLE_WORDS),
    )
    return array(*(feature.cast("double") for feature in features))
