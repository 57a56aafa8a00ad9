"""PII detection using Spark's built-in regular expression functions.

A mention has up to three parts: a preserved prefix (``lead``, such as a country code or
``password=``), the sensitive ``body``, and a preserved suffix (``tail``, a surname's gendered
ending). ``identity`` is the normalized body, used to match mentions of an entity across formats.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat,
    concat_ws,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    when,
)

from tillway.llm.names import GIVEN_NAMES, SURNAME_ENDINGS, TITLES

EMAIL = "email"
SECRET = "secret"
IP_ADDRESS = "ip_address"
CARD = "card"
PHONE = "phone"
NATIONAL_ID = "national_id"
ACCOUNT = "account"
GIVEN_NAME = "given_name"
SURNAME = "surname"
IPV6_ADDRESS = "ipv6_address"
NUMBER_KINDS = (CARD, PHONE, NATIONAL_ID, ACCOUNT)
CASELESS_KINDS = (EMAIL, IPV6_ADDRESS)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"(?::\p{XDigit}{1,4})"
_CAPITALISED_WORD = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]{0,40}(?:-\p{Lu}\p{Ll}{1,40})?"
)


@dataclass(frozen=True)
class _EntityFormat:
    kind: str
    lead: str
    body: str


# PII formats, ordered from most to least specific.
_ENTITY_FORMATS = (
    _EntityFormat(
        EMAIL, "", r"[\p{L}\p{N}_.%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"
    ),
    _EntityFormat(
        SECRET,
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?:=["']?| ?[=:] ?["'])""",
        r"""(?=[^\s"']{0,64}[A-Za-z0-9])[^\s"']{6,}+""",
    ),
    _EntityFormat(SECRET, "AKIA|ASIA", "[A-Z0-9]{16}"),
    _EntityFormat(
        SECRET, "gh[pousr]_|sk_live_|xox[abp]-", "[A-Za-z0-9][A-Za-z0-9-]{19,}+"
    ),
    _EntityFormat(
        ACCOUNT, r"[A-Z]{2}", r"\d{2}(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    _EntityFormat(IP_ADDRESS, "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    _EntityFormat(
        IPV6_ADDRESS,
        "[23]",
        rf"\p{{XDigit}}{{3}}(?:{_HEXTET}{{7}}|{_HEXTET}{{1,5}}:{_HEXTET}{{1,5}})",
    ),
    _EntityFormat(
        CARD,
        "",
        r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    ),
    _EntityFormat(NATIONAL_ID, "", r"\d{3}-\d{2}-\d{4}"),
    _EntityFormat(
        PHONE, r"(?:\+\d{1,3}[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    ),
    _EntityFormat(PHONE, r"\+\d{1,3}[ .-]|\+[17]|\+\d\d", r"\d(?:[ .-]?\d){6,11}"),
)


def _regex_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


_FORMATTED_ENTITY_PATTERN = _regex_alternation(
    f"(?:{fmt.lead}){fmt.body}" for fmt in _ENTITY_FORMATS
)
_GIVEN_NAME_PATTERN = _regex_alternation(GIVEN_NAMES)
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}){_START}(?:(?:{_regex_alternation(TITLES)}\.? ){{1,3}}|{_GIVEN_NAME_PATTERN} )(?:{_GIVEN_NAME_PATTERN} ){{0,3}}"
    rf"(?:{_CAPITALISED_WORD} )?(?:\p{{Lu}}\. ){{0,2}}{_CAPITALISED_WORD}{_END}"
)
_SURNAME_ENDING_PATTERN = rf"(?<=..){_regex_alternation(ending for pair in SURNAME_ENDINGS for ending in pair)}\z"


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches every PII mention in ``text``.

    A person's name is matched as titles or known given names followed by one or two capitalised
    words, so the surname is still detected after an unknown first or middle name. Each part of a
    detected name then matches anywhere in the same text, including on its own.
    """
    full_names = array_join(regexp_extract_all(text, lit(_PERSON_PATTERN), 0), " ")
    name_parts = array_except(
        regexp_extract_all(full_names, lit(_CAPITALISED_WORD), 0), lit(TITLES)
    )
    # Sort descending so that a hyphenated name is tried before its first part.
    alternatives = concat_ws(
        "|", lit(_FORMATTED_ENTITY_PATTERN), sort_array(name_parts, asc=False)
    )
    return concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}"))


def parse_mentions(mentions: DataFrame) -> DataFrame:
    """Parse ``mention`` into ``kind``, ``lead``, ``body``, ``tail`` and ``identity`` columns."""
    mention = col("mention")

    def build_match(kind: Column, lead: Column) -> Column:
        return struct(kind.alias("kind"), lead.alias("lead"))

    def prepend_case(fallback: Column, fmt: _EntityFormat) -> Column:
        anchored_pattern = rf"\A({fmt.lead}){fmt.body}\z"
        format_match = build_match(
            lit(fmt.kind), regexp_extract(mention, anchored_pattern, 1)
        )
        return when(mention.rlike(anchored_pattern), format_match).otherwise(fallback)

    name_match = build_match(
        when(mention.isin(GIVEN_NAMES), GIVEN_NAME).otherwise(SURNAME), lit("")
    )
    kind, lead, tail, body = (
        col(column) for column in ("kind", "lead", "tail", "body")
    )
    body_length = length(mention) - length(lead) - length(tail)
    identity = (
        when(kind.isin(*NUMBER_KINDS), regexp_replace(body, r"\D", ""))
        .when(kind.isin(*CASELESS_KINDS), lower(body))
        .otherwise(body)
    )
    return (
        mentions.select(
            "*",
            inline(array(reduce(prepend_case, reversed(_ENTITY_FORMATS), name_match))),
        )
        .withColumn(
            "tail",
            when(kind == SURNAME, regexp_extract(mention, _SURNAME_ENDING_PATTERN, 0)),
        )
        .fillna("", "tail")
        .withColumn("body", substring(mention, length(lead) + 1, body_length))
        .withColumn("identity", identity)
    )
